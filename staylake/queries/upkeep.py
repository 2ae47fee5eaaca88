"""Queries that update, maintain, migrate and reconcile the stored data models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.nesting import flatten
from staylake.plans import history, integrity, maintenance, migration
from staylake.queries.shared_sql import (
    CLEANED,
    DOCS,
    DOCUMENT_FIELDS,
    FACTS,
    VALID_FOR_DOCUMENTS,
    VALID_FOR_STAR,
    NEWEST_FIRST,
    WIDE_FACT_FIELDS,
    new_star,
    number,
    nan_to_null,
)
from staylake.schemas import FACT_VALUES
from staylake.scratch import new_scratch_folder
from staylake.sources.catalog import (
    read_star,
    read_table,
    create_scratch_collection,
    create_scratch_star,
)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the collection by id, leaving one current document per listing."""
    store = create_scratch_collection(spark, copy_of=data_dir)
    merged = maintenance.upsert_documents(
        read_table(spark, data_dir, "listing_rows"), store
    )
    return flatten(merged.drop("doc_no"))


UPSERT_DOCUMENTS_SQL = f"""
WITH {CLEANED}, {DOCS}, latest AS (
    SELECT * REPLACE (coalesce(number_of_reviews_ltm, 0) AS number_of_reviews_ltm)
    FROM cleaned WHERE {VALID_FOR_DOCUMENTS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1)
SELECT {DOCUMENT_FIELDS},
       CASE WHEN id IN (SELECT id FROM docs) THEN 'replaced' ELSE 'inserted' END AS action
FROM latest
UNION ALL SELECT {DOCUMENT_FIELDS}, 'kept' FROM docs ANTI JOIN latest USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_no DESC) = 1"""


def dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by repeated loads, keeping the latest document per listing."""
    collection = create_scratch_collection(spark, copy_of=data_dir).documents
    return flatten(maintenance.dedupe_documents(collection))


DEDUPE_DOCUMENTS_SQL = f"""
WITH {DOCS}
SELECT docs.*, n_copies, n_versions FROM docs
JOIN (SELECT max(doc_no) AS doc_no, count(*) AS n_copies FROM docs GROUP BY id) USING (doc_no)
JOIN (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT {DOCUMENT_FIELDS} FROM docs)
      GROUP BY id) USING (id)"""


def refresh_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the values of stored facts from their latest exported records."""
    facts = create_scratch_star(spark, copy_of=data_dir).facts
    return maintenance.refresh_facts(read_table(spark, data_dir, "listing_rows"), facts)


REFRESH_FACTS_SQL = f"""
WITH {CLEANED}, {FACTS}, latest AS (
    SELECT id::VARCHAR AS accommodation_id, name, room_type, coalesce(price, 0) AS price,
           minimum_nights, availability_365
    FROM cleaned
    WHERE id IS NOT NULL AND minimum_nights IS NOT NULL AND availability_365 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1)
SELECT *, false AS changed FROM facts ANTI JOIN latest USING (accommodation_id)
UNION ALL BY NAME
SELECT l.*, host_id, location_id, review_id,
       {" OR ".join(f"l.{name} IS DISTINCT FROM f.{name}" for name in FACT_VALUES)} AS changed
FROM facts f JOIN latest l ON f.accommodation_id = l.accommodation_id"""


def compact_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the location and review dimensions and remap the facts' foreign keys."""
    return maintenance.compact_dimensions(create_scratch_star(spark, copy_of=data_dir))


COMPACT_DIMENSIONS_SQL = f"""
WITH mapping AS (
    SELECT 'location' AS dimension, location_id AS old_id, min(location_id) OVER (
        PARTITION BY neighbourhood, {nan_to_null("latitude")}, {nan_to_null("longitude")}, city) AS new_id
    FROM dim_location
    UNION ALL SELECT 'reviews', review_id, min(review_id) OVER (
        PARTITION BY number_of_reviews, number_of_reviews_ltm, {nan_to_null("reviews_per_month")})
    FROM dim_reviews
), held(dimension, old_id) AS (
    SELECT 'location', location_id FROM fact_accommodation
    UNION ALL SELECT 'reviews', review_id FROM fact_accommodation
), repointed(dimension, old_id, n) AS (
    SELECT dimension, new_id, count(*) FROM held JOIN mapping USING (dimension, old_id)
    GROUP BY 1, 2)
SELECT mapping.*, coalesce(n, 0) AS n_facts FROM mapping
LEFT JOIN repointed USING (dimension, old_id)"""


def prune_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the host, location and review rows that no fact references, and return their ids."""
    return maintenance.prune_dimensions(create_scratch_star(spark, copy_of=data_dir))


PRUNE_DIMENSIONS_SQL = """
SELECT 'host' AS dimension, host_id AS row_id FROM dim_host
ANTI JOIN fact_accommodation USING (host_id)
UNION ALL SELECT 'location', location_id FROM dim_location
ANTI JOIN fact_accommodation USING (location_id)
UNION ALL SELECT 'reviews', review_id FROM dim_reviews
ANTI JOIN fact_accommodation USING (review_id)"""


def repair_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing dimension rows of orphaned facts from the export."""
    store = create_scratch_star(spark, copy_of=data_dir)
    return maintenance.repair_orphans(
        read_table(spark, data_dir, "listing_rows"), store
    )


REPAIR_ORPHANS_SQL = f"""
WITH {CLEANED}, complete AS (
    SELECT *, id::VARCHAR AS accommodation_id FROM cleaned
    WHERE {VALID_FOR_STAR} AND latitude IS NOT NULL AND longitude IS NOT NULL
), dated AS (
    FROM fact_accommodation
    LEFT JOIN (SELECT host_id, min(src_order) AS of_host FROM complete GROUP BY 1) USING (host_id)
    LEFT JOIN (SELECT accommodation_id, min(src_order) AS of_listing FROM complete GROUP BY 1)
         USING (accommodation_id))
SELECT 'host' AS dimension, host_id AS row_id, count(*) AS n_facts, min(of_host) AS src_order
FROM dated ANTI JOIN dim_host USING (host_id) GROUP BY 2
UNION ALL SELECT 'location', location_id, count(*), min(of_listing)
FROM dated ANTI JOIN dim_location USING (location_id) GROUP BY 2
UNION ALL SELECT 'reviews', review_id, count(*), min(of_listing)
FROM dated ANTI JOIN dim_reviews USING (review_id) GROUP BY 2"""


def star_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored star schema to a new document collection."""
    load_result = migration.star_to_documents(
        read_star(spark, data_dir), create_scratch_collection(spark)
    )
    return flatten(load_result.documents.drop("doc_no"))


STAR_TO_DOCUMENTS_SQL = f"""
WITH {FACTS}
SELECT {DOCUMENT_FIELDS} FROM (
    SELECT * REPLACE ({nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude,
                      {nan_to_null("reviews_per_month")} AS reviews_per_month),
           try_cast(accommodation_id AS BIGINT) AS id, '' AS last_review
    FROM facts JOIN dim_host USING (host_id) JOIN dim_location USING (location_id)
    JOIN dim_reviews USING (review_id)
    WHERE regexp_full_match(accommodation_id, '[0-9]{{1,18}}'))"""


def documents_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the collection to a new star schema, using host name as the hosts' natural key."""
    store = create_scratch_star(spark)
    migration.documents_to_star(read_table(spark, data_dir, "listing_docs"), store)
    return store.read().joined()


DOCUMENTS_TO_STAR_SQL = f"""
WITH {DOCS}, remaining AS (
    SELECT * REPLACE (coalesce(name, 'nan') AS name, coalesce(room_type, 'nan') AS room_type,
                      coalesce(host_name, 'nan') AS host_name, coalesce(city, 'nan') AS city,
                      coalesce(neighbourhood, 'nan') AS neighbourhood,
                      coalesce(reviews_per_month, 0) AS reviews_per_month),
           doc_no AS src_order, id::VARCHAR AS accommodation_id
    FROM (FROM docs QUALIFY doc_no = max(doc_no) OVER (PARTITION BY id))
    WHERE {VALID_FOR_DOCUMENTS} AND number_of_reviews_ltm IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
), accepted AS (
    FROM remaining JOIN (SELECT host_name, row_number() OVER (ORDER BY min(doc_no)) AS host_id
                         FROM remaining GROUP BY host_name) USING (host_name)
), {new_star(stored=False)}
SELECT {WIDE_FACT_FIELDS} FROM new_facts"""


def reconcile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the document collection with the fact table by listing id."""
    documents = read_table(spark, data_dir, "listing_docs")
    return integrity.reconcile_models(
        documents, read_table(spark, data_dir, "fact_accommodation")
    )


_MISMATCHED_COLUMNS = ", ".join(
    f"CASE WHEN d.{name} IS DISTINCT FROM f.{name} THEN '{name}' END"
    for name in FACT_VALUES
)

RECONCILE_MODELS_SQL = f"""
WITH {DOCS}, {FACTS}, d AS (
    SELECT DISTINCT ON (id) * REPLACE (coalesce(price, 0) AS price), id::VARCHAR AS listing_id,
           count(*) OVER (PARTITION BY id) AS n
    FROM docs
), f AS (
    SELECT DISTINCT ON (accommodation_id) * REPLACE (coalesce(price, 0) AS price),
           accommodation_id AS listing_id, count(*) OVER (PARTITION BY accommodation_id) AS n
    FROM facts)
SELECT listing_id, coalesce(d.n, 0) AS n_documents, coalesce(f.n, 0) AS n_facts,
       CASE WHEN f.n IS NULL THEN 'documents_only' WHEN d.n IS NULL THEN 'star_only'
            WHEN d.n > 1 OR f.n > 1 THEN 'repeated'
            WHEN concat_ws(',', {_MISMATCHED_COLUMNS}) <> '' THEN 'different' ELSE 'same' END AS status,
       CASE WHEN status = 'different' THEN concat_ws(',', {_MISMATCHED_COLUMNS}) END AS differing_fields
FROM d FULL JOIN f USING (listing_id)"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 listing history of host, room type, price, minimum stay and availability."""
    records = read_table(spark, data_dir, "listing_rows")
    return history.write_history(records, new_scratch_folder(spark, "history"))


_HAS_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in history.TRACKED_COLUMNS
)

LISTING_HISTORY_SQL = f"""
WITH captures AS (
    SELECT * REPLACE ({number("price")} AS price) FROM listing_rows
    WHERE id IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY src_order = max(src_order) OVER (PARTITION BY id, exported_at)
), starts AS (
    FROM captures WINDOW w AS (PARTITION BY id ORDER BY exported_at)
    QUALIFY row_number() OVER w = 1 OR {_HAS_CHANGED})
SELECT id, row_number() OVER w AS version, {", ".join(history.TRACKED_COLUMNS)}, exported_at AS valid_from,
       lead(exported_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY exported_at)"""


def weekly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply and prices per room type as of each of the last 13 weeks."""
    return history.summarize_weekly_market(read_table(spark, data_dir, "listing_rows"))


WEEKLY_MARKET_SQL = f"""
WITH {CLEANED}, days AS (
    SELECT (SELECT max(exported_at)::DATE FROM cleaned) + 1 - 7 * range::INT AS as_of FROM range(13)
), in_force AS (
    FROM cleaned JOIN days ON exported_at <= as_of WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY {NEWEST_FIRST}) = 1)
SELECT as_of, room_type, count(*) AS n_listings,
       count(*) FILTER (availability_365 > 0) AS n_available,
       count(*) FILTER (price > 300) AS n_premium, avg(price) AS avg_price
FROM in_force GROUP BY 1, 2"""
