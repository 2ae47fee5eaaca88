"""Read JSON Lines with strict per-field type validation against a declared schema.

Spark's JSON reader is too lenient for a restore: it coerces between numbers and strings,
rejects ``3.0`` as an integer, and ignores trailing content after the first object on a line.
Reading every leaf as a variant preserves its JSON type, so each field can be validated separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from staylake.session import leaves_cores_idle, choose_task_count
from staylake.sources.file_order import add_row_number_in_file_order

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_EXACT_DECIMAL_TYPE = "decimal(38, 19)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as rows of ``line_no`` and ``body``."""
    numbered = add_row_number_in_file_order(spark.read.text(path), "line_no")
    return numbered.selectExpr("line_no", "value AS body")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``readable`` and the fields of ``schema`` to rows of ``line_no`` and ``body``.

    A line is readable if it is exactly one JSON object; unquoted NaN values are allowed. A field
    is null if it is missing, NaN or of the wrong JSON type, or if its line is unreadable.
    """
    if leaves_cores_idle(lines):
        lines = lines.repartition(choose_task_count(lines), "line_no")
    # The hash is a sentinel: it comes second in [line, hash] only if the line is one JSON value.
    with_sentinel = (
        """concat('[', replace(body, 'NaN', ' 0 '), ',"', md5(body), '"]')"""
    )
    is_single_value = f"get(from_json({with_sentinel}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) = md5(body)"
    parsed = lines.selectExpr(
        "*",
        rf"coalesce(body RLIKE r'^\s*\{{' AND {is_single_value}, false) AS readable",
    ).selectExpr(
        "*",
        f"from_json(if(readable, body, NULL), '{_to_variant_schema(schema)}') AS _json",
    )
    return parsed.selectExpr(
        *lines.columns,
        "readable",
        *(
            f"{_typed_value_sql([field.name], field.dataType)} AS {field.name}"
            for field in schema
        ),
    )


def _to_variant_schema(data_type: DataType) -> str:
    if not isinstance(data_type, StructType):
        return "variant"
    fields = ", ".join(
        f"{field.name}: {_to_variant_schema(field.dataType)}" for field in data_type
    )
    return f"struct<{fields}>"


def _typed_value_sql(field_path: list[str], data_type: DataType) -> str:
    """Return SQL that casts a field to ``data_type``, or null if its JSON type is incompatible."""
    value = ".".join(["_json", *field_path])
    if isinstance(data_type, StructType):
        fields = (
            f"{_typed_value_sql([*field_path, f.name], f.dataType)} AS {f.name}"
            for f in data_type
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"

    json_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    if isinstance(data_type, StringType):
        return f"if({json_type} = 'STRING', try_cast({value} AS string), NULL)"
    if isinstance(data_type, DoubleType):
        is_number = f"{json_type} IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        return f"if({is_number}, nanvl(try_cast({value} AS double), NULL), NULL)"
    if isinstance(data_type, LongType):
        return f"""
            CASE {json_type}
                 WHEN 'BIGINT' THEN try_cast({value} AS bigint)
                 WHEN 'DECIMAL' THEN try_cast(to_json({value}) AS bigint)
                 WHEN 'DOUBLE' THEN {_exponent_integer_sql(field_path, value)}
            END"""
    raise TypeError(
        f"Field {'.'.join(field_path)} has the unsupported type {data_type.simpleString()}"
    )


def _exponent_integer_sql(field_path: list[str], value: str) -> str:
    """Return SQL that parses an integer in scientific notation without losing precision.

    A variant stores ``5.1e17`` as a double, so this rare form is reparsed as a decimal.
    """
    schema_ddl = _EXACT_DECIMAL_TYPE
    for field_name in reversed(field_path):
        schema_ddl = f"struct<{field_name}: {schema_ddl}>"
    decimal_value = f"from_json(body, '{schema_ddl}').{'.'.join(field_path)}"
    is_integer = f"{decimal_value} % 1 = 0 AND try_cast({value} AS double) % 1 = 0"
    return f"if({is_integer}, try_cast({decimal_value} AS bigint), NULL)"
