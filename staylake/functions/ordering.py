"""Sort key expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import nan_to_null


def sort_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Turn keys such as ``"location.city"`` or ``"-price"`` (descending) into sort columns.

    Null is the lowest value and NaN counts as null.
    """
    paths = [key.removeprefix("-") for key in keys]
    sort_cols = []
    for key, path, (_, dtype) in zip(keys, paths, df.select(*paths).dtypes):
        column = nan_to_null(path) if dtype in ("double", "float") else F.col(path)
        sort_cols.append(column.desc() if key.startswith("-") else column.asc())
    return sort_cols


def recency_key(*payload_cols: str | Column) -> Column:
    """Build a struct that orders records by export time (null is oldest), then by arrival order.

    ``payload_cols`` are appended, so ``max`` of the struct also returns the latest record's values.
    """
    return F.struct("exported_at", "src_order", *payload_cols)


def microseconds(timestamp: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone.

    Spark's built-in timestamp differences use that zone, so they mishandle the hour skipped by DST.
    """
    minutes = f"unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    return F.expr(
        f"({minutes}) * 60000000 + bigint(extract(SECOND FROM {timestamp}) * 1000000)"
    )


def z_order(latitude: str, longitude: str) -> Column:
    """Compute a point's Z-order (Morton) code. Close codes indicate nearby points."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return (
            f"cast(conv(bin(cast(({degrees} + 180) * 2e6 AS bigint)), 4, 10) AS bigint)"
        )

    return F.expr(f"{spread_bits(latitude)} * 2 + {spread_bits(longitude)}")
