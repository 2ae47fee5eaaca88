"""Build, look up and validate the star schema's dimensions and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.predicates import all_not_null
from staylake.plans import hosts, integrity, star_load
from staylake.plans.cleaning import clean_for_tables
from staylake.queries.shared_sql import (
    CLEANED,
    HOST_COUNT,
    NEWEST_FIRST,
    LOCATION_FIELDS,
    REVIEW_FIELDS,
    new_dimension,
)
from staylake.sources.catalog import read_star, read_table, create_scratch_star

HOST_RECORDS = f"""host_records AS (
    SELECT src_order, exported_at, host_id, coalesce(host_name, 'nan') AS host_name, {HOST_COUNT}
    FROM listing_rows WHERE host_id IS NOT NULL AND {HOST_COUNT} IS NOT NULL)"""

MERGED_HOSTS = f"""{HOST_RECORDS}, merged_hosts AS (
    SELECT *, NULL::BIGINT AS first_src_order FROM dim_host
    UNION ALL
    SELECT host_id, host_name, {HOST_COUNT}, src_order
    FROM host_records ANTI JOIN dim_host USING (host_id)
    QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY src_order) = 1)"""


def merge_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the export's new hosts into the host dimension and return the updated table."""
    table = create_scratch_star(spark, copy_of=data_dir).hosts
    hosts.merge_hosts(read_table(spark, data_dir, "listing_rows"), table)
    merged = hosts.with_lineage(table).read()
    return merged.selectExpr(
        *table.schema.names, "first_src_order IS NOT NULL AS inserted"
    )


MERGE_HOSTS_SQL = f"""
WITH {MERGED_HOSTS}
SELECT host_id, host_name, {HOST_COUNT}, first_src_order IS NOT NULL AS inserted
FROM merged_hosts"""


def upsert_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each host from its latest record and return the updated table."""
    table = create_scratch_star(spark, copy_of=data_dir).hosts
    return hosts.upsert_hosts(read_table(spark, data_dir, "listing_rows"), table)


UPSERT_HOSTS_SQL = f"""
WITH {HOST_RECORDS}, latest AS (
    SELECT host_id, host_name, {HOST_COUNT} FROM host_records
    QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT l.*, CASE WHEN h.host_id IS NULL THEN 'inserted'
                 WHEN l.host_name = h.host_name AND l.{HOST_COUNT} = h.{HOST_COUNT} THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM latest l LEFT JOIN dim_host h ON l.host_id = h.host_id
UNION ALL SELECT *, 'unchanged' FROM dim_host ANTI JOIN latest USING (host_id)"""


def host_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts with conflicting records, along with the values from their first record."""
    return hosts.find_host_conflicts(read_table(spark, data_dir, "listing_rows"))


HOST_CONFLICTS_SQL = f"""
WITH {HOST_RECORDS}, kept AS (
    SELECT *, first_value(host_name) OVER w AS kept_name,
           first_value({HOST_COUNT}) OVER w AS kept_count
    FROM host_records WINDOW w AS (PARTITION BY host_id ORDER BY src_order))
SELECT host_id, count(*) AS n_rows, count(DISTINCT host_name) AS n_names,
       count(DISTINCT {HOST_COUNT}) AS n_counts, kept_name, kept_count,
       count(*) FILTER (host_name <> kept_name OR {HOST_COUNT} <> kept_count) AS n_overruled
FROM kept GROUP BY host_id, kept_name, kept_count HAVING n_overruled > 0"""


def host_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's stored listing count with its count in the fact table."""
    return hosts.audit_host_counts(read_star(spark, data_dir))


HOST_COUNT_AUDIT_SQL = f"""
SELECT host_id, {HOST_COUNT} AS stored_count, count(DISTINCT accommodation_id) AS n_listings,
       count(DISTINCT city) AS n_cities,
       CASE WHEN stored_count IS NULL THEN 'unknown_host' WHEN n_listings = 0 THEN 'no_listings'
            WHEN stored_count = n_listings THEN 'match'
            WHEN stored_count > n_listings THEN 'stored_higher' ELSE 'stored_lower' END AS status
FROM fact_accommodation LEFT JOIN dim_location USING (location_id)
FULL JOIN dim_host USING (host_id)
GROUP BY 1, 2"""


def shared_host_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple hosts, which the document model's ranking by name conflates."""
    return hosts.find_shared_host_names(read_star(spark, data_dir))


SHARED_HOST_NAMES_SQL = """
SELECT host_name, count(*) AS n_hosts, sum(n)::BIGINT AS n_listings,
       first(host_id ORDER BY n DESC, host_id) AS top_host_id, max(n) AS top_host_listings
FROM (SELECT host_id, host_name, count(accommodation_id) AS n
      FROM dim_host LEFT JOIN fact_accommodation USING (host_id) GROUP BY ALL)
GROUP BY host_name HAVING count(*) > 1"""


def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a new surrogate key to each distinct location in the export, in first-seen order."""
    records = clean_for_tables(read_table(spark, data_dir, "listing_rows"))
    return star_load.extend_dimension(
        create_scratch_star(spark, copy_of=data_dir).locations, records
    )


BUILD_LOCATION_DIMENSION_SQL = f"""
WITH {CLEANED} {new_dimension("cleaned", LOCATION_FIELDS, "location_id", "dim_location", stored=True)}"""


def build_reviews_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a new surrogate key to each distinct set of review statistics, in first-seen order."""
    has_review_counts = all_not_null(["number_of_reviews", "number_of_reviews_ltm"])
    records = clean_for_tables(
        read_table(spark, data_dir, "listing_rows").where(has_review_counts)
    )
    return star_load.extend_dimension(
        create_scratch_star(spark, copy_of=data_dir).reviews, records
    )


BUILD_REVIEWS_DIMENSION_SQL = f"""
WITH {CLEANED}, counted AS (
    FROM cleaned WHERE number_of_reviews IS NOT NULL AND number_of_reviews_ltm IS NOT NULL)
{new_dimension("counted", REVIEW_FIELDS, "review_id", "dim_reviews", stored=True)}"""


def resolve_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up existing location and review keys, marking records that lack either as skipped."""
    records = read_table(spark, data_dir, "listing_rows")
    resolved, skipped = star_load.split_by_stored_keys(
        records, read_star(spark, data_dir)
    )
    output_columns = ("src_order", "id", "location_id", "review_id")
    return resolved.selectExpr(*output_columns, "'resolved' AS status").union(
        skipped.selectExpr(*output_columns, "'skipped'")
    )


RESOLVE_STORED_KEYS_SQL = f"""
WITH {CLEANED}
SELECT src_order, id, location_id, review_id,
       CASE WHEN location_id IS NULL OR review_id IS NULL THEN 'skipped' ELSE 'resolved' END
           AS status
FROM cleaned
LEFT JOIN (SELECT min(location_id) AS location_id, {LOCATION_FIELDS} FROM dim_location GROUP BY ALL)
     USING ({LOCATION_FIELDS})
LEFT JOIN (SELECT min(review_id) AS review_id, {REVIEW_FIELDS} FROM dim_reviews GROUP BY ALL)
     USING ({REVIEW_FIELDS})"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, null and orphaned keys in the star schema and the incoming export."""
    incoming = read_table(spark, data_dir, "listing_rows")
    return integrity.find_constraint_violations(read_star(spark, data_dir), incoming)


CHECK_CONSTRAINTS_SQL = """
SELECT 'duplicate_id' AS rule, accommodation_id AS key_value, count(*) AS n_rows
FROM fact_accommodation GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'orphan_host', host_id::VARCHAR, count(*)
FROM fact_accommodation ANTI JOIN dim_host USING (host_id) GROUP BY 2
UNION ALL SELECT 'orphan_location', location_id::VARCHAR, count(*)
FROM fact_accommodation ANTI JOIN dim_location USING (location_id) GROUP BY 2
UNION ALL SELECT 'orphan_review', review_id::VARCHAR, count(*)
FROM fact_accommodation ANTI JOIN dim_reviews USING (review_id) GROUP BY 2
UNION ALL SELECT 'incoming_null_id', NULL, count(*) FROM listing_rows
WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'incoming_null_host', NULL, count(*) FROM listing_rows
WHERE host_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'incoming_duplicate_id', held, count(*)
FROM (SELECT id::VARCHAR AS held FROM listing_rows
      UNION ALL SELECT accommodation_id FROM fact_accommodation)
WHERE held IN (SELECT id::VARCHAR FROM listing_rows) GROUP BY 2 HAVING count(*) > 1"""
