"""Read CSV exports that differ in column order, extra columns, quoting and line endings.

An export is a row of ``schemas.EXPORT_FILES``: a file id and the file's text. Spark's CSV reader
is unsuitable because it matches columns across files by position and silently repairs broken
quoting. Exports are parsed with the built-in string functions in ``csv_grammar`` instead, so all
processing stays in the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.joins import lookup
from staylake.operators.numbering import number_rows
from staylake.session import leaves_cores_idle, choose_task_count
from staylake.sources import csv_grammar as grammar
from staylake.sources.table import Table


class StagingResult(NamedTuple):
    """Raw string records from well-formed files, and the first error in each malformed file."""

    records: DataFrame
    malformed: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame) -> StagingResult:
        """Split the output of ``parse_exports`` into records and malformed files."""
        records = parsed.where("record_no > 0 AND fault IS NULL").drop("fault")
        malformed = parsed.where("fault IS NOT NULL").select(
            "file_id", "record_no", "fault"
        )
        return cls(records, malformed)


def list_exports(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """List the files at a path, folder or glob as ``file_id, file_name, arrived_at``.

    Ids are assigned by modification time, then name. Spark does not scan zero-byte files, so
    those have a null ``arrived_at`` and sort last.
    """
    files = spark.read.load(path, "binaryFile")
    file_names = spark.createDataFrame(zip(files.inputFiles()), "file_name string")
    file_names = file_names.selectExpr("replace(file_name, ':///', ':/') AS file_name")
    mtimes = files.selectExpr("_metadata.file_path AS file_name", "modificationTime")
    sort_columns = [F.asc_nulls_last("modificationTime"), "file_name"]
    numbered = number_rows(
        file_names.join(mtimes, "file_name", "left"), sort_columns, "file_id", first_id
    )
    arrived_at = "cast(modificationTime AS timestamp_ntz) AS arrived_at"
    return numbered.selectExpr("file_id", "file_name", arrived_at)


def read_exports(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """Read the files from ``list_exports`` with their content, which is null for invalid UTF-8.

    Each file is loaded into memory as a single value; above roughly 100 MB, see ``large_csv``.
    """
    file_metadata = list_exports(spark, path, first_id)
    content_sql = r"regexp_replace(try_validate_utf8(string(content)), r'^\x{FEFF}', '') AS content"
    files = spark.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS file_name", content_sql
    )
    non_empty_files = lookup(files, file_metadata, ["file_name"])
    return (
        file_metadata.where("arrived_at IS NULL")
        .withColumn("content", F.lit(""))
        .unionByName(non_empty_files)
    )


def parse_exports(exports: DataFrame, *passthrough: str) -> DataFrame:
    """Parse exports into ``file_id, record_no, fault`` and the 17 listing columns as strings.

    Columns are matched by header name; missing values are null and others keep their exact text.
    A well-formed file also yields a header row (``record_no`` 0, null cells), so files without
    records still appear. A malformed file yields a single row with its first ``fault``. Validation
    runs before the explode, so no join is needed. ``passthrough`` columns are copied to the output.
    """
    files = exports.select("file_id", "content", *passthrough)
    if leaves_cores_idle(exports):
        files = files.repartition(choose_task_count(exports), "file_id")
    files = files.selectExpr(
        "file_id", *passthrough, f"{grammar.split_records_sql('content')} AS records"
    )
    files = files.selectExpr(
        "*", "records IS NOT NULL AS readable", "get(records, 0) first_record"
    )

    first_invalid_index = "array_position(transform(grid, cells -> array_size(cells) <=> width), false) - 1"
    error_sql = f"if(bad_record > 0, {grammar.record_error_sql('grid[int(bad_record)]')}, header_fault)"
    retained_columns = ("file_id", *passthrough, "places", "grid")
    return (
        grammar.with_header_layout(files)
        .selectExpr(
            "*",
            f"transform(records, record -> {grammar.parse_cells_sql('record')}) AS grid",
        )
        .selectExpr(
            "*", f"if(header_fault IS NULL, {first_invalid_index}, 0) AS bad_record"
        )
        # The generator blocks predicate pushdown, so these are computed once per file. If Spark
        # inlined them into a caller's filter, each record's width check would reparse the file.
        .selectExpr(
            *retained_columns,
            f"inline(array(struct(bad_record, {error_sql} AS fault)))",
        )
        .selectExpr(
            "*", "posexplode_outer(if(fault IS NULL, grid, NULL)) AS (place, cells)"
        )
        .select(
            "file_id",
            F.expr("coalesce(place, bad_record) AS record_no"),
            "fault",
            *grammar.extract_listing_columns("if(place > 0, cells, NULL)"),
            *passthrough,
        )
    )


def write_staging(exports: DataFrame, path: str) -> StagingResult:
    """Append the exports to the staging table at ``path`` in one write and return the new rows."""
    parsed = parse_exports(exports)
    return StagingResult.of(
        Table(exports.sparkSession, path, parsed.schema).append(parsed)
    )
