"""Validate CSV exports against each data model before anything is written.

A file is accepted or rejected as a whole. Exports are parsed once into staged records, which are
reused to validate both models and to extract the records of the accepted files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import (
    has_fraction,
    to_integer,
    to_integers,
    to_number,
    to_text,
)
from staylake.functions.predicates import first_failed_check
from staylake.operators.joins import lookup, prefilter
from staylake.operators.numbering import number_rows
from staylake.plans.cleaning import DOCUMENT_REQUIRED, STAR_REQUIRED
from staylake.schemas import LISTING_COLUMNS, LISTING_TYPES, LONG
from staylake.scratch import materialize
from staylake.sources.csv_exports import parse_exports

INTEGER_COLUMNS = tuple(name for name, dtype in LISTING_TYPES.items() if dtype == LONG)
# Price is excluded because an invalid price does not cause a rejection.
DOUBLE_COLUMNS = ("latitude", "longitude", "reviews_per_month")

# The ids and sequence numbers of this many files take 32 MB.
FILES_PER_BROADCAST = 2_000_000


def stage_records(exports: DataFrame, *carried: str) -> DataFrame:
    """Parse, cast and materialize the exports in scratch, keeping the ``carried`` columns."""
    return stage_cells(parse_exports(exports, *carried), *carried)


def stage_cells(cells: DataFrame, *carried: str) -> DataFrame:
    """Cast the output of ``parse_exports`` or ``split_large_export`` and materialize it in scratch.

    Adds ``id_text``, the raw id string, and ``document_fault`` and ``star_fault``, which name the
    first column of a record that fails validation for that model.
    """
    validated_columns = INTEGER_COLUMNS + DOUBLE_COLUMNS
    parsed = cells.withColumns(
        {
            "integers": to_integers(*INTEGER_COLUMNS),
            **{name: to_number(name) for name in DOUBLE_COLUMNS},
            **{f"{name}_cell": F.expr(name) for name in validated_columns},
        }
    )
    typed = parsed.withColumns(
        {
            name: F.expr(f"integers[{index}]")
            for index, name in enumerate(INTEGER_COLUMNS)
        }
    )

    def find_invalid_column(required: Sequence[str], ignored: str) -> Column:
        failure_conditions = {name: f"{name} IS NULL" for name in required}
        for name in validated_columns:
            failure_conditions.setdefault(
                name, f"{name} IS NULL AND {name}_cell IS NOT NULL"
            )
        failure_conditions["host_id"] = "try_cast(host_id AS int) IS NULL"
        del failure_conditions[ignored]
        return F.when(F.expr("record_no > 0"), first_failed_check(failure_conditions))

    return materialize(
        typed.select(
            "file_id",
            "record_no",
            *LISTING_COLUMNS,
            to_text("id_cell").alias("id_text"),
            "fault",
            find_invalid_column(DOCUMENT_REQUIRED, ignored="host_id").alias(
                "document_fault"
            ),
            find_invalid_column(STAR_REQUIRED, ignored="id").alias("star_fault"),
            *carried,
        )
    )


def validate_for_documents(staged: DataFrame) -> DataFrame:
    """Mark each file 'ok', 'malformed' or 'bad_value', with any failing record and the reason."""
    return _validate_file_values(staged, "document_fault")


def validate_for_star(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Like ``validate_for_documents``, but a file can also be rejected for a 'duplicate_id'.

    An id is a duplicate if it exists in ``facts`` or in an earlier record of any file that passes
    value validation.
    """
    verdicts = materialize(_validate_file_values(staged, "star_fault"))
    ids = staged.where("record_no > 0").select("id_text", "file_id", "record_no")
    ids = lookup(
        ids,
        verdicts.where("verdict != 'ok'").select("file_id"),
        ["file_id"],
        "left_anti",
    )
    existing_ids = prefilter(
        facts.selectExpr("accommodation_id AS id_text"), ids.select("id_text")
    )
    # Existing ids take precedence: their file_id and record_no are null, and nulls sort first.
    duplicate_ids = (
        ids.unionByName(existing_ids, allowMissingColumns=True)
        .groupBy("id_text")
        .agg(
            F.expr("min(struct(file_id, record_no)) AS holder"),
            F.expr("count(*) > 1 AND count(file_id) > 0 AS contested"),
        )
        .where("contested")
    )
    first_duplicates = (
        lookup(ids, materialize(duplicate_ids), ["id_text"], "inner")
        .where("struct(file_id, record_no) > holder")
        .groupBy("file_id")
        .agg(F.expr("min(struct(record_no, id_text)) AS repeat"))
    )
    return verdicts.join(first_duplicates, "file_id", "left").selectExpr(
        "file_id",
        "n_records",
        "if(repeat IS NULL, verdict, 'duplicate_id') AS verdict",
        "coalesce(repeat.record_no, record_no) AS record_no",
        "coalesce(concat('id ', repeat.id_text, ' is taken'), reason) AS reason",
    )


def get_accepted_records(staged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the records of the 'ok' files, with ``src_order`` increasing by file, then record.

    To avoid shuffling the records, the accepted files' sequence numbers are broadcast in ranges of
    at most ``FILES_PER_BROADCAST``. Each range uses a separate scan filtered by file id.
    """
    accepted = verdicts.where("verdict = 'ok'").select("file_id", "n_records")
    files = number_rows(accepted, ["file_id"], "file_no", start=0)
    ranges = files.groupBy(F.expr(f"file_no div {FILES_PER_BROADCAST}"))
    ranges = ranges.agg(
        F.min("file_id"), F.max("file_id"), F.max("n_records")
    ).collect()

    file_numbers = files.select("file_id", "file_no")
    filters = [F.col("file_id").between(low, high) for _, low, high, _ in ranges] or [
        F.lit(False)
    ]
    batches = (
        staged.where(cond).join(F.broadcast(file_numbers.where(cond)), "file_id")
        for cond in filters
    )
    max_records = max((n_records for *_, n_records in ranges), default=0)
    records = reduce(DataFrame.union, batches).where("record_no > 0")
    return records.selectExpr(
        "*", f"file_no * {max_records} + record_no AS src_order"
    ).drop("file_no")


def dry_run(exports: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each export's verdict and failing record for both models without modifying tables."""
    staged = stage_records(exports)
    record_no_sql = "if(verdict = 'malformed', NULL, record_no)"
    document_verdicts = validate_for_documents(staged).selectExpr(
        "file_id",
        "n_records",
        "verdict AS doc_verdict",
        f"{record_no_sql} AS doc_record_no",
    )
    star_verdicts = validate_for_star(staged, facts).selectExpr(
        "file_id", "verdict AS star_verdict", f"{record_no_sql} AS star_record_no"
    )
    return document_verdicts.join(star_verdicts, "file_id")


def audit_casts(exports: DataFrame) -> DataFrame:
    """Count the missing, non-numeric, truncated and overflowing values in each listing column.

    Counts are aggregated per file first, so malformed files can be filtered out without a join.
    """
    names_sql = ", ".join(f"'{name}'" for name in LISTING_COLUMNS)
    integer_columns = INTEGER_COLUMNS
    numeric_columns = (*INTEGER_COLUMNS, *DOUBLE_COLUMNS, "price")
    cells = parse_exports(exports).selectExpr(
        "file_id",
        "fault",
        "record_no > 0 AS is_data",
        f"posexplode(array({', '.join(LISTING_COLUMNS)})) AS (place, cell)",
    )
    parsed = cells.withColumn(
        "column_name", F.expr(f"array({names_sql})[place]")
    ).withColumns(
        {
            "is_number": F.when(
                F.expr(f"column_name IN {numeric_columns}"),
                to_number("cell").isNotNull(),
            ),
            "is_cut": F.when(
                F.expr(f"column_name IN {integer_columns}"), has_fraction("cell")
            ),
            "whole": F.when(
                F.expr(f"column_name IN {integer_columns}"), to_integer("cell")
            ),
        }
    )
    in_range = "if(column_name = 'host_id', try_cast(whole AS int), whole) IS NOT NULL"
    metrics = {
        "n_cells": "true",
        "n_missing": "cell IS NULL",
        "n_not_number": "cell IS NOT NULL AND NOT is_number",
        "n_truncated": "is_cut",
        "n_overflow": f"column_name IN {integer_columns} AND is_number AND NOT {in_range}",
    }
    per_file = parsed.groupBy("file_id", "column_name").agg(
        F.expr("count(fault) AS faults"),
        *(
            F.expr(f"count_if(is_data AND {cond}) AS {name}")
            for name, cond in metrics.items()
        ),
    )
    zero_counts = exports.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({names_sql})) AS column_name",
        *(f"0L AS {name}" for name in metrics),
    )
    return (
        per_file.where("faults = 0")
        .select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("column_name")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _validate_file_values(staged: DataFrame, model_fault_column: str) -> DataFrame:
    def get_first_fault(column: str) -> Column:
        return F.expr(
            f"min(struct(record_no, {column} AS why)) FILTER (WHERE {column} IS NOT NULL)"
        )

    # Aggregate only numeric values first, so Spark uses a hash aggregate instead of a sort.
    fault_groups = staged.groupBy("file_id", "fault", model_fault_column).agg(
        F.expr("min(record_no) AS record_no"), F.expr("max(record_no) AS last_record")
    )
    per_file = fault_groups.groupBy("file_id").agg(
        F.expr("max(last_record) AS last_record"),
        get_first_fault("fault").alias("broken"),
        get_first_fault(model_fault_column).alias("bad"),
    )
    return per_file.selectExpr(
        "file_id",
        "if(broken IS NULL, last_record, NULL) AS n_records",
        """CASE WHEN broken IS NOT NULL THEN 'malformed'
                WHEN bad IS NOT NULL THEN 'bad_value'
                ELSE 'ok' END AS verdict""",
        "coalesce(broken.record_no, bad.record_no) AS record_no",
        "coalesce(broken.why, concat(bad.why, ' is missing or unreadable')) AS reason",
    )
