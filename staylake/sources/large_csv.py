"""Parse CSV exports of any size in parallel, using the same grammar as for small files.

A task can't tell from its own lines whether they start inside a quoted field. Each line containing
a quote therefore gets an end state for both possible start states, and running aggregates over only
those states determine which lines belong to the same record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.joins import lookup
from staylake.operators.numbering import number_across_ranges
from staylake.operators.selection import first_per_key
from staylake.operators.sequences import SkewAwareWindow
from staylake.scratch import materialize
from staylake.session import get_shuffle_partitions
from staylake.sources import csv_grammar as grammar
from staylake.sources.csv_exports import list_exports
from staylake.sources.file_order import add_row_number_in_file_order

_BYTE_ORDER_MARK_BYTES = 3
# Blocks of consecutive lines are hash-partitioned, so many are needed to balance the partitions.
_BLOCKS_PER_PARTITION = 32


def split_large_export(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """Parse like ``parse_exports(read_exports(...))``, without holding a whole file in memory."""
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS text", "_metadata.file_path AS file_name", "_metadata.file_size"
    )
    lines = add_row_number_in_file_order(raw_lines, "line_no")
    spans = materialize(_find_multiline_spans(lines))
    files = materialize(
        _describe_files(list_exports(spark, path, first_id), lines, spans)
    )
    records = _assemble_records(
        materialize(_assign_lines_to_records(lines, spans, files))
    )
    layouts = materialize(_parse_header_layouts(files, records))

    parsed = lookup(
        records, layouts.where("header_fault IS NULL"), ["file_id"], "inner"
    ).selectExpr(
        "*",
        "position - header_position AS record_no",
        f"{grammar.parse_cells_sql('text')} AS cells",
    )
    errors = parsed.selectExpr(
        "file_id", "record_no", f"{grammar.record_error_sql('cells')} AS fault"
    )
    errors = errors.union(layouts.selectExpr("file_id", "0L", "header_fault"))
    malformed_files = materialize(
        first_per_key(errors.dropna(), ["file_id"], "record_no")
    )
    valid_records = lookup(
        parsed, malformed_files.select("file_id"), ["file_id"], "left_anti"
    )
    listing_cols = grammar.extract_listing_columns("if(record_no > 0, cells, NULL)")
    listings = valid_records.select("file_id", "record_no", *listing_cols)
    return malformed_files.unionByName(listings, allowMissingColumns=True)


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return each multiline record's ``first_line`` and ``last_line`` (null if unterminated).

    A line either resets the quote state to a fixed value, preserves it, or toggles it. The state
    before a line is therefore determined by the last reset and the number of toggles since.
    """
    quote_states = lines.where("contains(text, '\"')").selectExpr(
        "file_name",
        "line_no",
        f"{grammar.ends_inside_quotes_sql('text')} AS from_outside",
        f"""{grammar.ends_inside_quotes_sql("concat(chr(34), text)")} AS from_inside""",
    )
    phase_sql = "int(from_outside) + coalesce(turns, 0) AS phase"
    reset_sql = f"if(from_outside = from_inside, struct(line_no, {phase_sql}), NULL)"
    in_quotes_sql = "(coalesce(turns, 0) + coalesce(fixed.phase, 0)) % 2 = 1"
    return (
        SkewAwareWindow.of(materialize(quote_states), ["file_name"], "line_no")
        .sum_before("turns", F.expr("int(from_outside AND NOT from_inside)"))
        .max_before("fixed", F.expr(reset_sql))
        .where(f"if({in_quotes_sql}, NOT from_inside, from_outside)")
        .min_after("last_line", "line_no")
        .where(f"NOT {in_quotes_sql}")
        .rows()
        .selectExpr("file_name", "line_no AS first_line", "last_line")
    )


def _describe_files(
    export_files: DataFrame, lines: DataFrame, spans: DataFrame
) -> DataFrame:
    """Add each file's UTF-8 validity, any line without a line feed, and any unclosed quote's line."""
    all_terminated_sql = (
        f"max(file_size) - sum(octet_length(text) + 1) IN (0, {_BYTE_ORDER_MARK_BYTES})"
    )
    file_stats = lines.groupBy("file_name").agg(
        F.expr("every(is_valid_utf8(text)) AS readable"),
        F.expr(f"if({all_terminated_sql}, NULL, max(line_no)) AS unended_line"),
    )
    unclosed = spans.where("last_line IS NULL").selectExpr(
        "file_name", "first_line AS open_line"
    )
    file_info = export_files.join(file_stats, "file_name", "left").join(
        unclosed, "file_name", "left"
    )
    return file_info.fillna({"readable": True})


def _assign_lines_to_records(
    lines: DataFrame, spans: DataFrame, files: DataFrame
) -> DataFrame:
    """Tag each line with its span's ``first_line`` and ``place``, a running record count per block.

    This is the only shuffle of the full text. An unterminated record keeps only its first line.
    """
    block_size = (
        lines.count()
        // (_BLOCKS_PER_PARTITION * get_shuffle_partitions(lines.sparkSession))
        + 1
    )
    restore_newline_sql = (
        r"if(line_no <=> unended_line, text, concat(text, '\n')) AS text"
    )
    span_markers = spans.selectExpr(
        f"explode(sequence(first_line div {block_size}, last_line div {block_size})) AS block",
        "first_line AS line_no",
        "first_line",
        "last_line",
    )
    window_sql = (
        "OVER (PARTITION BY block ORDER BY line_no, file_id ROWS UNBOUNDED PRECEDING)"
    )
    span_start_sql = f"if(line_no <= max(last_line) {window_sql}, max(first_line) {window_sql}, NULL)"
    return (
        lookup(lines, files, ["file_name"], "inner")
        .where("open_line IS NULL OR line_no <= open_line")
        .selectExpr(
            f"line_no div {block_size} AS block",
            "line_no",
            "file_id",
            restore_newline_sql,
        )
        .unionByName(span_markers, allowMissingColumns=True)
        .selectExpr(
            "block", "line_no", "file_id", "text", f"{span_start_sql} AS first_line"
        )
        .where(
            r"text IS NOT NULL AND (first_line IS NOT NULL OR text NOT IN ('', '\n', '\r\n'))"
        )
        .selectExpr(
            "*",
            f"count_if(line_no = coalesce(first_line, line_no)) {window_sql} AS place",
        )
    )


def _assemble_records(assigned_lines: DataFrame) -> DataFrame:
    """Combine lines into records, each with its ``text`` and its ``position`` across all files."""
    single_line = assigned_lines.where("first_line IS NULL").select(
        "file_id", "block", "place", "text"
    )
    start_cols = (F.min_by(name, "line_no") for name in ("block", "place"))
    joined_text = F.expr(
        "array_join(sort_array(collect_list(struct(line_no, text))).text, '')"
    )
    multiline = assigned_lines.where("first_line IS NOT NULL").groupBy(
        "file_id", "first_line"
    )
    multiline = (
        multiline.agg(*start_cols, joined_text)
        .drop("first_line")
        .toDF(*single_line.columns)
    )
    records = single_line.union(materialize(multiline))
    newline_length_sql = r"if(endswith(text, '\r\n'), 2, int(endswith(text, '\n')))"
    stripped_text = F.expr(f"left(text, length(text) - {newline_length_sql})")
    return number_across_ranges(records, "block", "place", "position").withColumn(
        "text", stripped_text
    )


def _parse_header_layouts(files: DataFrame, records: DataFrame) -> DataFrame:
    header_positions = materialize(
        records.groupBy("file_id").agg(F.min("position").alias("position"))
    )
    headers = records.join(
        header_positions, ["file_id", "position"], "left_semi"
    ).selectExpr("file_id", "position AS header_position", "text AS first_record")
    files_with_headers = files.select("file_id", "readable").join(
        headers, "file_id", "left"
    )
    return grammar.with_header_layout(files_with_headers).drop(
        "readable", "first_record"
    )
