"""Select the first, last or top-k rows per group, reducing within each task before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key; ``dropDuplicates`` would keep any row."""
    return _select_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key."""
    return _select_per_key(df, keys, order_by, F.max_by)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    For ``k`` up to 1,000 Spark applies the limit before the shuffle as well (``WindowGroupLimit``
    in the plan), so each task shuffles at most ``k`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    ranked = df.withColumn("position", F.row_number().over(window)).where(
        f"position <= {k}"
    )
    return ranked.withColumn("position", F.expr("cast(position AS bigint)"))


def head(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """Return the first ``k`` rows overall by ascending ``order_by``, with a 1-based ``position``."""
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    collected = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("rows"))
    )
    return collected.selectExpr("posexplode(rows.row) AS (place, row)").selectExpr(
        "row.*", "cast(place + 1 AS bigint) AS position"
    )


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), order_by).alias("_row")
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
