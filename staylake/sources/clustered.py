"""Parquet tables clustered by sort key, using data skipping in place of an index.

When each file holds one key range, Parquet's min/max statistics per row group and page let a
filtered scan skip nearly all non-matching data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.ordering import sort_order
from staylake.operators.numbering import number_across_ranges, number_rows
from staylake.session import choose_task_count

PAGES_PER_VOLUME = 10_000


def cluster_by_range(
    rows: DataFrame, keys: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that a write produces ``files`` files, one per key range.

    ``keys`` uses the ``sort_order`` format. Rows with equal keys may span adjacent files.
    """
    sort_columns = sort_order(rows, keys)
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(files or choose_task_count(rows), *sort_columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_columns)
    )


def write_clustered(
    rows: DataFrame, path: str, keys: Sequence[str], files: int | None = None
) -> DataFrame:
    """Write the rows, unchanged, to a new folder in key order and read them back."""
    cluster_by_range(rows, keys, files).write.option("maxRecordsPerFile", 0).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_stored_position(stored: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based row number in physical file order to a scan from ``write_clustered``."""
    with_metadata = stored.selectExpr(
        "*",
        "cast(split_part(_metadata.file_name, '-', 2) AS int) AS _file_no",
        "_metadata.row_index AS _row_no",
    )
    return number_across_ranges(with_metadata, "_file_no", "_row_no", name)


def write_pages(
    rows: DataFrame, path: str, keys: Sequence[str], page_size: int
) -> DataFrame:
    """Write the rows in key order with 1-based ``position`` and ``page`` columns.

    Partitioning by page would create billions of small files, so pages are grouped into ``volume``
    partitions. ``read_page`` prunes to one partition and skips within it using Parquet statistics.
    """
    paginated = number_rows(rows, sort_order(rows, keys), "position").selectExpr(
        "position", f"(position - 1) div {page_size} + 1 AS page", *rows.columns
    )
    with_volume = paginated.selectExpr(
        "*", f"(page - 1) div {PAGES_PER_VOLUME} AS volume"
    )
    with_volume.sortWithinPartitions("volume", "position").write.partitionBy(
        "volume"
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(with_volume.schema).parquet(path).drop("volume")
    )


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """Read one page written by ``write_pages``, ordered by position."""
    predicate = f"volume = {(page - 1) // PAGES_PER_VOLUME} AND page = {page}"
    return spark.read.parquet(path).where(predicate).drop("volume").orderBy("position")
