"""Assign consecutive row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively by ``order_by``, like ``row_number()`` over a global window.

    Rows are range-partitioned, sorted and numbered within each partition. The partitions are
    materialized first because Spark samples the range bounds, which could change on recomputation.
    """
    # Use the source partition id as a tiebreaker so that rows with equal keys can span partitions.
    partitioned = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    return number_across_ranges(
        materialize(partitioned), "_range", "_place", output_col, start
    )


def number_across_ranges(
    df: DataFrame, range_col: str, pos_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Replace range ids and consecutive positions within each range with a global row number.

    Collects and broadcasts one row per range, which is at most one per partition of the upstream
    sort.
    """
    ranges = (
        df.groupBy(range_col)
        .agg(F.min(pos_col), F.count("*"))
        .toArrow()
        .sort_by(range_col)
    )
    range_ids, min_positions, sizes = (column.to_numpy() for column in ranges.columns)
    offsets = start + sizes.cumsum() - sizes - min_positions
    if len(offsets) > 1:
        table = df.sparkSession.createDataFrame(
            pa.table({range_col: range_ids, "_shift": offsets})
        )
        shifted = df.join(F.broadcast(table), range_col)
    else:
        shifted = df.withColumn("_shift", F.lit(int(offsets.sum())))
    return shifted.withColumn(output_col, F.col(pos_col) + F.col("_shift")).drop(
        range_col, pos_col, "_shift"
    )
