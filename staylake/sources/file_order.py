"""Assign row numbers to a text or CSV scan in source file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import lookup
from staylake.operators.numbering import number_rows
from staylake.operators.sequences import SkewAwareWindow
from staylake.scratch import materialize

_SPLIT_KEYS = ["_file", "_offset"]


def add_row_number_in_file_order(scan: DataFrame, name: str) -> DataFrame:
    """Add a consecutive 1-based row number, ordered by file name and position within the file.

    Spark preserves row order within a split but not across splits, so only splits need sorting.
    """
    df = materialize(
        scan.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _place",
        )
    )
    split_stats = df.groupBy(*_SPLIT_KEYS).agg(
        F.expr("count(*) AS size"),
        F.expr("min(_place) AS first_place"),
        F.expr("1 AS scan"),
    )
    window = SkewAwareWindow.of(
        number_rows(split_stats, _SPLIT_KEYS, "split_no"), ["scan"], "split_no"
    )
    running_totals = window.sum_before("earlier", "size").rows()
    row_offsets = running_totals.selectExpr(
        *_SPLIT_KEYS, "coalesce(earlier, 0) + 1 - first_place AS _shift"
    )
    numbered = lookup(df, row_offsets, _SPLIT_KEYS, "inner").withColumn(
        name, F.expr("_place + _shift")
    )
    return numbered.drop(*_SPLIT_KEYS, "_place", "_shift")
