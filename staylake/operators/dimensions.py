"""Build dimension tables and resolve their surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import nan_to_null
from staylake.functions.predicates import all_not_null
from staylake.operators.joins import prefilter
from staylake.operators.numbering import number_rows
from staylake.operators.selection import first_per_key


def next_key(dimension: DataFrame, key_col: str) -> int:
    """Return the maximum existing key plus one, or 1 if the table is empty."""
    max_key = dimension.agg(F.max(key_col)).first()[0]
    return 1 if max_key is None else max_key + 1


def build_dimension(
    df: DataFrame,
    value_cols: Sequence[str],
    key_col: str,
    order_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign a surrogate key to each distinct ``value_cols`` tuple, in order of first appearance.

    Nulls compare as equal.
    """
    distinct = df.groupBy(*value_cols).agg(F.min(order_col).alias("_first_seen"))
    return number_rows(distinct, ["_first_seen"], key_col, start).select(
        key_col, *value_cols
    )


def find_rows_to_insert(
    df: DataFrame, target: DataFrame, key_col: str, order_col: str
) -> DataFrame:
    """Return the first row for each key missing from ``target``, for an insert-only merge."""
    existing_keys = prefilter(target.select(key_col), df.select(key_col))
    return first_per_key(df, [key_col], order_col).join(
        existing_keys, key_col, "left_anti"
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every top-level double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def deduplicate_dimension(dimension: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a dimension on its non-key columns, keeping the lowest key."""
    value_cols = [name for name in dimension.columns if name != key_col]
    return (
        replace_nan_with_null(dimension)
        .groupBy(*value_cols)
        .agg(F.min(key_col).alias(key_col))
    )


def split_unresolved(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into resolved rows (all keys non-null) and unresolved rows."""
    is_resolved = all_not_null(key_cols)
    return df.where(is_resolved), df.where(~is_resolved)
