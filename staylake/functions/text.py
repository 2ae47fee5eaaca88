"""Column expressions for free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: str) -> Column:
    """Lowercase A-Z only, leaving other characters and the string length unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: str) -> Column:
    """Split text into ASCII-lowercased alphanumeric tokens. Return an empty array for null."""
    lowered = F.coalesce(ascii_lower(text), F.lit(""))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]+"), 0)


def month_of_date(text: str) -> Column:
    """Return ``yyyy-MM`` for a valid, strict ``yyyy-MM-dd`` date in year 1 or later, else null."""
    is_iso = rf"{text} RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'"
    return F.expr(
        f"if({is_iso} AND try_cast({text} AS date) IS NOT NULL, left({text}, 7), NULL)"
    )
