"""Row hashing, to compare rows without shuffling or storing their full content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import nan_to_null
from staylake.functions.ordering import microseconds


def content_digest(df: DataFrame, *exclude: str) -> Column:
    """Return the SHA-256 hash of a flat row, ignoring the ``exclude`` columns.

    NaN is normalised to null and -0.0 to 0.0 before hashing.
    """
    casts = {
        "double": lambda name: nan_to_null(name) + 0.0,
        "timestamp_ntz": microseconds,
    }
    values = (
        casts.get(dtype, F.col)(name).alias(name)
        for name, dtype in df.drop(*exclude).dtypes
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
