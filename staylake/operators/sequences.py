"""Skew-aware running aggregates that spread each hot key across multiple tasks."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.skew import find_hot_keys
from staylake.scratch import materialize


@dataclasses.dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by keys and ordered by a numeric column that is unique per key.

    Non-skewed keys use a plain window. Hot keys are split into range buckets on the order column.
    Each bucket runs its own window and merges in the aggregate of the preceding buckets, so only
    one summary row per bucket is sent to a single task. Both paths produce the same results.
    """

    keys: Sequence[str]
    order: str
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        sized_by: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Build a window over ``df``. If aggregated from ``sized_by``, detect hot keys there."""
        hot_keys = find_hot_keys(df if sized_by is None else sized_by, keys)
        if not hot_keys:
            return cls(keys, order_col, df)
        hot, ordinary = hot_keys.split(materialize(df))
        bucketed = _assign_range_buckets(hot, order_col, hot_keys.total_pieces())
        return cls(
            keys, order_col, ordinary, bucketed.withColumn("_key", F.struct(*keys))
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the aggregate columns added so far."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop("_key", "_piece"))

    def where(self, condition: str | Column) -> SkewAwareWindow:
        """Filter by ``condition``; subsequent aggregates use only the matching rows."""
        hot = None if self.hot is None else self.hot.where(condition)
        return dataclasses.replace(
            self, ordinary=self.ordinary.where(condition), hot=hot
        )

    def max_before(self, output_col: str, value: str | Column) -> SkewAwareWindow:
        """Add the maximum ``value`` over the key's preceding rows; null for its first row."""
        return self._fold(output_col, value, F.max, F.greatest, F.asc)

    def min_after(self, output_col: str, value: str | Column) -> SkewAwareWindow:
        """Add the minimum ``value`` over the key's following rows; null for its last row."""
        return self._fold(output_col, value, F.min, F.least, F.desc)

    def sum_before(self, output_col: str, value: str | Column) -> SkewAwareWindow:
        """Add the sum of ``value`` over the key's preceding rows; null for its first row."""
        return self._fold(output_col, value, F.sum, _null_safe_add, F.asc)

    def sum_after(self, output_col: str, value: str | Column) -> SkewAwareWindow:
        """Add the sum of ``value`` over the key's following rows; null for its last row."""
        return self._fold(output_col, value, F.sum, _null_safe_add, F.desc)

    def _fold(
        self,
        output_col: str,
        value: str | Column,
        agg_func: Callable[[str | Column], Column],
        merge_func: Callable[[Column, Column], Column],
        sort_direction: Callable[[str], Column],
    ) -> SkewAwareWindow:
        def running_agg(
            column: str | Column, partition_cols: Sequence[str], order_col: str
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                sort_direction(order_col)
            )
            return agg_func(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        ordinary = self.ordinary.withColumn(
            output_col, running_agg(value, self.keys, self.order)
        )
        if self.hot is None:
            return dataclasses.replace(self, ordinary=ordinary)

        bucket_keys = ["_key", "_piece"]
        totals = self.hot.groupBy(*bucket_keys).agg(agg_func(value).alias("_total"))
        prefix_aggs = totals.select(
            *bucket_keys, running_agg("_total", ["_key"], "_piece").alias("_carried")
        )
        hot = self.hot.join(prefix_aggs, bucket_keys).withColumn(
            output_col,
            merge_func(F.col("_carried"), running_agg(value, bucket_keys, self.order)),
        )
        return dataclasses.replace(
            self, ordinary=ordinary, hot=materialize(hot.drop("_carried"))
        )


def _assign_range_buckets(df: DataFrame, order_col: str, num_buckets: int) -> DataFrame:
    """Add ``_piece``, the index of roughly equal-sized buckets in ascending ``order_col`` order."""
    numeric_df = df.withColumn("_at", F.col(order_col).cast("double"))
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = sorted(
        set(numeric_df.approxQuantile("_at", probabilities, 0.1 / num_buckets))
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_at", outputCol="_bucket")
    bucketed = bucketizer.transform(numeric_df).withColumn(
        "_piece", F.col("_bucket").cast("int")
    )
    return bucketed.drop("_at", "_bucket")


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
