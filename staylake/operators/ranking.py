"""Exact quantiles and ranks per group, computed from distinct value counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import lookup
from staylake.operators.sequences import SkewAwareWindow
from staylake.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with its finite values at ranks ``ceil(q * n)``, for 0 < q <= 1."""
    counts = _value_counts(df, group_cols, value_col)
    cumulative = (
        counts.sum_before("_below", "count").sum_after("_above", "count").rows()
    )
    running_count = "(coalesce(_below, 0) + count)"
    total = f"({running_count} + coalesce(_above, 0))"

    def quantile(q: Fraction) -> Column:
        reaches_rank = f"{running_count} * {q.denominator} >= {total} * {q.numerator}"
        return F.expr(f"min({value_col}) FILTER (WHERE {reaches_rank})")

    return cumulative.groupBy(*group_cols).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, with the same tie handling as ``rank()``."""
    cumulative = (
        _value_counts(df, group_cols, value_col).sum_after("_above", "count").rows()
    )
    ranks = cumulative.selectExpr(
        *group_cols, value_col, f"coalesce(_above, 0) + 1 AS {output_col}"
    )
    return lookup(df, ranks, [*group_cols, value_col], "inner", null_safe=True)


def _value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> SkewAwareWindow:
    return SkewAwareWindow.of(
        materialize(df.groupBy(*group_cols, value_col).count()), group_cols, value_col
    )
