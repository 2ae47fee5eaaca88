"""Data quality audits of the exports and the collection that help explain unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import quality
from staylake.queries.shared_sql import CLEANED, DOCS, RAW, is_date
from staylake.schemas import LISTING_COLUMNS
from staylake.sources.catalog import read_table

GROUPING_TEXT_FIELDS = (
    "room_type",
    "location.city",
    "location.neighbourhood",
    "host.host_name",
)

# The fields and pairs of fields that the five questions filter, group or sort by.
CANDIDATE_SORT_KEYS = (
    ("location.neighbourhood",),
    ("minimum_nights",),
    ("price",),
    ("room_type",),
    ("review.number_of_reviews",),
    ("availability_365",),
    ("host.host_name",),
    ("location.neighbourhood", "minimum_nights"),
    ("availability_365", "price"),
)


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass cleaning but violate a range rule, per city and rule."""
    return quality.audit_ranges(read_table(spark, data_dir, "listing_rows"))


RANGE_AUDIT_SQL = f"""
WITH {CLEANED}, checked AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS in_city,
           CASE WHEN {is_date("last_review")} THEN last_review[:7] END AS review_month
    FROM cleaned)
""" + " UNION ALL ".join(
    f"""SELECT city, '{rule}' AS rule, count(*) AS n_records, count(*) / in_city AS share,
               min(src_order) AS first_src_order
        FROM checked WHERE {violation_condition} GROUP BY city, in_city"""
    for rule, violation_condition in quality.RANGE_RULES.items()
)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case, whitespace and Unicode variants of grouping keys to their most common spelling."""
    return quality.find_spelling_variants(
        read_table(spark, data_dir, "listing_docs"), GROUPING_TEXT_FIELDS
    )


SPELLING_VARIANTS_SQL = rf"""
WITH {DOCS}, spellings AS (
    SELECT field, spelling, count(*) AS n_documents
    FROM docs UNPIVOT (spelling FOR field IN (room_type, city, neighbourhood, host_name))
    GROUP BY 1, 2)
SELECT field, spelling, first_value(spelling) OVER (
           PARTITION BY field, lower(nfc_normalize(trim(regexp_replace(spelling, '\s+', ' ', 'g'))))
           ORDER BY n_documents DESC, spelling) AS usual,
       n_documents
FROM spellings QUALIFY spelling <> usual"""


def key_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate sort key's selectivity, to choose the collection's sorted copies."""
    return quality.compute_key_selectivity(
        read_table(spark, data_dir, "listing_docs"), CANDIDATE_SORT_KEYS
    )


KEY_SELECTIVITY_SQL = f"WITH {DOCS} " + " UNION ALL ".join(
    f"""SELECT '{",".join(key)}' AS sort_key, count(*) AS n_values, max(n) / sum(n) AS top_share,
               sum(n * n) / sum(n) / sum(n) AS lookup_share
        FROM (SELECT count(*) AS n FROM docs
              GROUP BY {", ".join(path.split(".")[-1] for path in key)})
        HAVING count(*) > 0"""
    for key in CANDIDATE_SORT_KEYS
)


def export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed by each redelivered export."""
    return quality.diff_export_versions(
        read_table(spark, data_dir, "export_deliveries")
    )


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in LISTING_COLUMNS
)

EXPORT_CORRECTIONS_SQL = f"""
WITH listing_files AS (FROM export_deliveries), {RAW}, pairs AS (
    SELECT file_id AS later, lag(file_id) OVER (PARTITION BY file_name ORDER BY file_id) AS previous
    FROM listing_files JOIN sound USING (file_id) QUALIFY previous IS NOT NULL
), listings AS (
    SELECT *, coalesce(id, 'nan') AS listing_id FROM raw
    QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, id))
SELECT later AS file_id, previous AS previous_file_id, listing_id,
       CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS differing_columns
FROM (FROM pairs JOIN listings ON file_id = previous) o
FULL JOIN (FROM pairs JOIN listings ON file_id = later) n USING (later, previous, listing_id)
WHERE differing_columns IS DISTINCT FROM ''
"""
