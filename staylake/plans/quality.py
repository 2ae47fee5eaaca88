"""Data quality checks beyond load validation: corrections, value ranges and spelling variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import to_text
from staylake.functions.text import month_of_date
from staylake.operators.joins import lookup
from staylake.operators.nesting import project
from staylake.operators.sequences import SkewAwareWindow
from staylake.plans.cleaning import clean_for_documents
from staylake.schemas import LISTING_COLUMNS
from staylake.scratch import materialize, new_scratch_folder
from staylake.sources.csv_exports import write_staging

# Predicates that flag values with the right type that are invalid for a listing.
RANGE_RULES = {
    "price_not_positive": "price <= 0",
    "nights_out_of_range": "minimum_nights NOT BETWEEN 1 AND 365",
    "days_out_of_range": "availability_365 NOT BETWEEN 0 AND 365",
    "off_the_globe": "abs(latitude) > 90 OR abs(longitude) > 180",
    "at_zero_zero": "latitude = 0 AND longitude = 0",
    "host_id_beyond_32_bits": "host_id IS NOT NULL AND try_cast(host_id AS int) IS NULL",
    "recent_reviews_exceed_all": "number_of_reviews_ltm > number_of_reviews",
    "last_review_is_no_date": "last_review != '' AND review_month IS NULL",
    "last_review_without_reviews": "last_review != '' AND number_of_reviews = 0",
}


def audit_ranges(records: DataFrame) -> DataFrame:
    """Return the count, share and first ``src_order`` of violations per city and rule."""
    cleaned_df = clean_for_documents(records).withColumn(
        "review_month", month_of_date("last_review")
    )
    violation_exprs = (
        f"struct(count_if({predicate}) AS n, min(if({predicate}, src_order, NULL)) AS first) AS {rule}"
        for rule, predicate in RANGE_RULES.items()
    )
    city_stats = cleaned_df.groupBy("city").agg(
        F.expr("count(*) AS in_city"), *map(F.expr, violation_exprs)
    )
    return (
        city_stats.unpivot(["city", "in_city"], None, "rule", "found")
        .where("found.n > 0")
        .selectExpr(
            "city",
            "rule",
            "found.n AS n_records",
            "found.n / in_city AS share",
            "found.first AS first_src_order",
        )
    )


def find_spelling_variants(
    documents: DataFrame, field_paths: Sequence[str]
) -> DataFrame:
    """Find spellings that differ from a more frequent one only in case, spacing or Unicode form.

    Queries compare text exactly, so each variant splits a group. The result maps each variant to
    the most frequent equivalent spelling in its field, ``usual``.
    """
    fields_df = project(documents, field_paths)
    normalize_expr = (
        r"collate(trim(regexp_replace(spelling, r'\s+', ' ')), 'UNICODE_CI')"
    )
    spelling_counts = materialize(
        fields_df.unpivot([], None, "field", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("field", "spelling")
        .agg(F.count("*").alias("n_documents"))
    ).withColumn("folded", F.expr(normalize_expr))
    canonical_spellings = (
        spelling_counts.groupBy("field", "folded")
        .agg(
            F.expr("min(struct(-n_documents, spelling)).spelling AS usual"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        spelling_counts.join(canonical_spellings, ["field", "folded"])
        .where("spelling != usual")
        .select("field", "spelling", "usual", "n_documents")
    )


def compute_key_selectivity(
    documents: DataFrame, sort_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the selectivity of each candidate sort key, given as a list of field paths.

    ``lookup_share`` is the expected fraction of documents that match a random document's key.
    The lower it is, the more data a lookup can skip in a copy sorted by that key.
    """
    fields_df = project(documents, sorted({path for key in sort_keys for path in key}))
    stack_args = ", ".join(
        "'{}', to_json(struct({}))".format(
            ",".join(key), ", ".join(p.split(".")[-1] for p in key)
        )
        for key in sort_keys
    )
    key_values = fields_df.selectExpr(
        f"stack({len(sort_keys)}, {stack_args}) AS (sort_key, value)"
    )
    return (
        key_values.groupBy("sort_key", "value")
        .count()
        .groupBy("sort_key")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("max(count) / sum(count) AS top_share"),
            F.expr("sum(pow(count, 2)) / pow(sum(count), 2) AS lookup_share"),
        )
    )


def diff_export_versions(exports: DataFrame) -> DataFrame:
    """Diff each well-formed export against the previous well-formed one with the same file name.

    Returns one row per 'added', 'removed' or 'changed' listing id, with the columns that differ.
    Raw values are compared, and the last record is used when an id is duplicated within a file.
    """
    file_names = exports.select("file_id", "file_name")
    duplicate_names = materialize(
        file_names.groupBy("file_name").count().where("count > 1")
    )
    versioned_exports = lookup(exports, duplicate_names, ["file_name"], "left_semi")
    staging = write_staging(versioned_exports, new_scratch_folder(exports.sparkSession))
    valid_files = materialize(
        versioned_exports.select(*file_names.columns).join(
            staging.malformed, "file_id", "left_anti"
        )
    )

    version_pairs = (
        SkewAwareWindow.of(valid_files, ["file_name"], "file_id")
        .max_before("previous", "file_id")
        .rows()
    )
    pair_files = version_pairs.where("previous IS NOT NULL").selectExpr(
        "file_id AS later", "previous", "explode(array(file_id, previous)) AS file_id"
    )
    record_struct = f"struct({', '.join(LISTING_COLUMNS)})"
    versions = (
        lookup(staging.records, materialize(pair_files), ["file_id"], "inner")
        .groupBy("later", "previous", to_text("id").alias("listing_id"))
        .agg(
            F.expr(
                f"max_by({record_struct}, record_no) FILTER (WHERE file_id = previous) AS old"
            ),
            F.expr(
                f"max_by({record_struct}, record_no) FILTER (WHERE file_id = later) AS new"
            ),
        )
    )
    changed_cols_sql = ", ".join(
        f"if(old.{c} <=> new.{c}, NULL, '{c}')" for c in LISTING_COLUMNS
    )
    return versions.where("NOT old <=> new").selectExpr(
        "later AS file_id",
        "previous AS previous_file_id",
        "listing_id",
        "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
        f"if(old != new, concat_ws(',', {changed_cols_sql}), NULL) AS differing_columns",
    )
