"""Cast string columns to typed values and fill missing values.

Each function takes a column name or nested field path. None of them raises on invalid data,
regardless of ANSI mode: unparseable values become null, and the load jobs decide how to handle it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that both data models store for missing strings.
MISSING_TEXT = "nan"

# Tokens that spreadsheets and DataFrame libraries write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def missing_to_null(column: str) -> Column:
    """Replace missing-value tokens with null."""
    return F.expr(f"if({column} IN {MISSING_TOKENS}, NULL, {column})")


def to_number(text: str) -> Column:
    """Parse a decimal string as a finite double. Spark's cast also accepts ``12d`` and ``inf``."""
    return F.expr(f"if({_is_number(text)}, try_cast({text} AS double), NULL)")


def to_integer(text: str) -> Column:
    """Parse a number as a 64-bit integer, truncating toward zero. Return null on overflow.

    Truncation is done on the string: a double would lose precision on 18-digit ids, and a decimal
    would round a long run of nines up to the next integer.
    """
    return F.expr(_to_integer_sql(text))


def to_integers(*columns: str) -> Column:
    """Apply ``to_integer`` to several columns and return the results as an array.

    With one expression per column, the generated code exceeds the JIT limit and runs 3x slower.
    """
    return F.expr(
        f"transform(array({', '.join(columns)}), text -> {_to_integer_sql('text')})"
    )


def to_int32(text: str) -> Column:
    """Truncate to a 32-bit integer. Return null on overflow, as wrapping could merge two hosts."""
    return to_integer(text).try_cast("int")


def has_fraction(text: str) -> Column:
    """Check whether the string is a number with a non-zero fractional part."""
    digit_count = f"length(trim(TRAILING '0' FROM {_significant_digits(text)}))"
    return F.expr(f"""
        NOT {_is_plain_integer(text)} AND {_is_number(text)}
        AND {digit_count} > greatest(0, {_integer_digit_count(text)})""")


def to_text(column: str) -> Column:
    """Cast to string, replacing null with ``MISSING_TEXT``."""
    return F.expr(f"coalesce(cast({column} AS string), '{MISSING_TEXT}')")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. NaN means "missing" here, but Spark sorts it above every number."""
    return F.expr(f"nanvl({column}, NULL)")


def zero_if_missing(column: str) -> Column:
    """Replace null and NaN with zero in a double column."""
    return F.expr(f"coalesce(nanvl({column}, NULL), 0)")


def _to_integer_sql(text: str) -> str:
    width = f"cast(greatest(0, least(20, {_integer_digit_count(text)})) AS int)"
    sign = f"if(startswith(ltrim({text}), '-'), '-0', '0')"
    return f"""
        CASE WHEN {_is_plain_integer(text)} THEN try_cast({text} AS bigint)
             WHEN {_is_number(text)}
             THEN try_cast(concat({sign}, rpad({_significant_digits(text)}, {width}, '0')) AS bigint)
        END"""


def _is_plain_integer(text: str) -> str:
    return rf"({text} RLIKE r'^-?[0-9]{{1,18}}\z')"


def _is_number(text: str) -> str:
    return f"({text} RLIKE r'{_NUMBER}' AND abs(try_cast({text} AS double)) < double('inf'))"


def _significant_digits(text: str) -> str:
    """Return SQL for the mantissa's digits, without the decimal point or leading zeros."""
    return f"trim(LEADING '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', ''))"


def _integer_digit_count(text: str) -> str:
    """Return SQL counting ``_significant_digits`` left of the point, with the exponent applied."""
    scale = f"length(regexp_extract({text}, '[.]([0-9]*)'))"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)') AS double), 0)"
    return f"(length({_significant_digits(text)}) - {scale} + {exponent})"
