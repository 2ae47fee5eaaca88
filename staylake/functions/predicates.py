"""Predicates that treat NaN as missing and support Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_above(column: str, threshold: float) -> Column:
    """Check that the value is strictly above the threshold. A plain ``>`` would also match NaN."""
    return (F.col(column) > threshold) & ~F.isnan(column)


def is_valid_price(price_col: str = "price") -> Column:
    """Check that the price is finite and positive, excluding placeholders and invalid values."""
    return F.expr(f"{price_col} > 0 AND {price_col} < double('inf')")


def has_coordinates() -> Column:
    """Check that neither ``latitude`` nor ``longitude`` is null or NaN."""
    return F.expr(
        "nanvl(latitude, NULL) IS NOT NULL AND nanvl(longitude, NULL) IS NOT NULL"
    )


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are present and within their valid ranges."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that none of the columns is null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def first_failed_check(checks: Mapping[str, str]) -> Column:
    """Return the label of the first SQL failure condition that is true, or null if none is."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in checks.items()
    )
    return F.expr(f"CASE {branches} END")


def first_null_column(columns: Iterable[str]) -> Column:
    """Return the name of the first null column, or null if there is none."""
    return first_failed_check({name: f"{name} IS NULL" for name in columns})
