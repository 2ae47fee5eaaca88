"""SQL expressions that parse the exports' CSV dialect, shared by all readers.

Commas separate cells, records end in LF or CRLF, and empty lines are skipped. A leading ``"``
opens a quoted cell, in which quotes are escaped by doubling. Other quotes and all backslashes
are literal. Quoting is malformed if a cell is never closed or has text after its closing quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from staylake.functions.casts import missing_to_null
from staylake.schemas import LISTING_COLUMNS

# Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
_QUOTED_CELL_PREFIX = r'"(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_CELL_PREFIX}"?|"|\r(?!\n))++'
_CELL = rf'(?:{_QUOTED_CELL_PREFIX}"|(?!")[^,]*+)'
_VALID_RECORD = rf"^{_CELL}(?:,{_CELL})*+\z"
_UNCLOSED_QUOTE = (
    rf'^(?:(?:{_QUOTED_CELL_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_CELL_PREFIX}\z'
)


def split_records_sql(content: str) -> str:
    """Return SQL that splits file content into an array of records without line endings."""
    return f"regexp_extract_all({content}, r'{_RECORD}', 0)"


def ends_inside_quotes_sql(text: str) -> str:
    """Return SQL that checks whether the record prefix ``text`` ends inside a quoted cell."""
    return f"({text} RLIKE r'{_UNCLOSED_QUOTE}')"


def parse_cells_sql(record: str) -> str:
    """Return SQL that parses a record into unquoted cells, or null if its quoting is malformed."""
    raw_cells = f"regexp_extract_all(concat({record}, ','), r'({_CELL}),', 1)"
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
             WHEN {record} RLIKE r'{_VALID_RECORD}'
             THEN transform({raw_cells}, cell -> if(startswith(cell, '"'), {unquoted}, cell))
        END"""


def record_error_sql(cells: str) -> str:
    """Return SQL for a record's parse error message, which is null for a well-formed record."""
    return f"""
        CASE WHEN {cells} IS NULL THEN 'broken quoting'
             WHEN size({cells}) != width THEN concat(size({cells}), ' cells instead of ', width)
        END"""


def with_header_layout(files: DataFrame) -> DataFrame:
    """Parse and validate each file's header from its ``readable`` and ``first_record`` columns.

    Adds ``width`` (column count), ``places`` (listing column indexes) and ``header_fault``.
    """
    required_columns = "array({})".format(
        ", ".join(f"'{name}'" for name in LISTING_COLUMNS)
    )
    header = f"transform({parse_cells_sql('first_record')}, h -> if(h = 'accommodation_id', 'id', h))"
    return (
        files.selectExpr("*", f"{header} AS header")
        .selectExpr(
            "*",
            f"filter({required_columns}, c -> size(filter(header, h -> h = c)) != 1) AS unclear",
        )
        .selectExpr(
            *files.columns,
            "size(header) AS width",
            f"transform({required_columns}, c -> cast(array_position(header, c) - 1 AS int)) AS places",
            """CASE WHEN NOT readable THEN 'no readable content'
                    WHEN first_record IS NULL THEN 'no header'
                    WHEN header IS NULL THEN 'broken quoting'
                    WHEN size(unclear) > 0
                    THEN concat('header lacks or repeats ', array_join(unclear, ', '))
               END AS header_fault""",
        )
    )


def extract_listing_columns(cells: str) -> list[Column]:
    """Extract the 17 listing columns using the indexes in ``places``; missing values are null."""
    return [
        missing_to_null(f"get({cells}, places[{index}])").alias(name)
        for index, name in enumerate(LISTING_COLUMNS)
    ]
