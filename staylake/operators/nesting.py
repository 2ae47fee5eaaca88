"""Convert between flat rows and nested documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, StructType


def nest(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Nest each group of columns in a struct named after the group. Other columns come first."""
    nested_cols = {name for fields in groups.values() for name in fields}
    return df.selectExpr(
        *(f"`{name}`" for name in df.columns if name not in nested_cols),
        *(f"struct({', '.join(fields)}) AS {name}" for name, fields in groups.items()),
    )


def flatten(df: DataFrame) -> DataFrame:
    """Flatten to one column per leaf field. NaN values and fields of null structs become null."""
    types = field_types(df.schema)
    leaf_paths = [
        path for path, dtype in types.items() if not isinstance(dtype, StructType)
    ]
    return project(df, leaf_paths)


def project(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Select dotted paths, replacing NaN with null and skipping paths missing from the schema.

    Each column is named after the last part of its path, or after all parts joined by underscores
    if names would collide.
    """
    types = field_types(df.schema)
    parts_by_path = {path: path.split(".") for path in paths if path in types}
    counts = Counter(parts[-1] for parts in parts_by_path.values())
    columns = []
    for path, parts in parts_by_path.items():
        field = ".".join(f"`{part}`" for part in parts)
        value = (
            f"nanvl({field}, NULL)" if isinstance(types[path], DoubleType) else field
        )
        columns.append(
            f"{value} AS `{parts[-1] if counts[parts[-1]] == 1 else '_'.join(parts)}`"
        )
    return df.selectExpr(*columns)


def field_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Map every dotted path in a schema to its data type, including intermediate structs."""
    types = {}
    for field in schema:
        types[prefix + field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            types |= field_types(field.dataType, f"{prefix}{field.name}.")
    return types
