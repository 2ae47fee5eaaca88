"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.skew import HotKeys, find_hot_keys_per_key_set
from staylake.session import fits_broadcast

JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row, or a small bounded number, per key.

    If the table is within the session's broadcast threshold, Spark broadcasts it and skew is not
    a concern. Otherwise, one pass over the join keys of ``df`` detects hot keys. Their rows are
    salted across several tasks, and the matching lookup rows are replicated for each salt.

    With ``null_safe``, null keys match each other. Join keys must have the same types on both
    sides. The result has the columns of ``df``, followed by the table's non-key columns.
    """
    return lookup_each(df, [(table, on)], how, null_safe)


def lookup_each(
    df: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Apply ``lookup`` to several tables, detecting all hot keys in a single pass over ``df``."""
    if how not in JOIN_TYPES:
        raise ValueError(f"A lookup is one of {JOIN_TYPES}, not {how!r}")
    for table, on in tables:
        _require_hashable_keys(df, table, on)
    shuffle_keys = {
        index: on
        for index, (table, on) in enumerate(tables)
        if not fits_broadcast(table)
    }
    hot_keys = dict(
        zip(shuffle_keys, find_hot_keys_per_key_set(df, list(shuffle_keys.values())))
    )

    joined = df
    for index, (table, on) in enumerate(tables):
        if join_hot_keys := hot_keys.get(index):
            joined = _salted_join(joined, table, on, join_hot_keys, how, null_safe)
        else:
            joined = _join(joined, table, on, how, null_safe)
    return joined


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a semi join on ``keys``, if they are small enough to broadcast.

    This avoids shuffling a large table for a small batch. Above the broadcast threshold, ``df``
    is returned unfiltered, so use this only where unmatched rows don't affect the result.
    """
    return lookup(df, keys, keys.columns, "left_semi") if fits_broadcast(keys) else df


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    how: str,
    null_safe: bool,
) -> DataFrame:
    # Salt with the source partition id. This also spreads exact duplicates and, unlike a random
    # salt, is deterministic across task retries.
    salt = "spark_partition_id() % _pieces"
    all_salts = "explode(sequence(0, _pieces - 1))"
    salted = hot_keys.with_pieces(df).withColumn("_salt", F.expr(salt)).drop("_pieces")
    replicated = (
        hot_keys.with_pieces(table)
        .withColumn("_salt", F.expr(all_salts))
        .drop("_pieces")
    )
    return _join(salted, replicated, [*on, "_salt"], how, null_safe).drop("_salt")


def _join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_their_{key}" for key in on}
    operator = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"{key} {operator} {alias}" for key, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _require_hashable_keys(df: DataFrame, table: DataFrame, on: Sequence[str]) -> None:
    """Validate that equal join keys hash identically, or a salted join would drop matches."""
    left, right = dict(df.dtypes), dict(table.dtypes)
    for key in on:
        if left[key] != right[key]:
            raise TypeError(
                f"Key {key} is {left[key]} in the rows but {right[key]} in the table"
            )
        if "collate" in left[key]:
            raise TypeError(
                f"Key {key} has a collation, which Spark's hash functions ignore"
            )
