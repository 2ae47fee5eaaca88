"""Individual load and query steps, exposed separately so each stage can be inspected."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions import casts
from staylake.functions.ordering import sort_order
from staylake.functions.predicates import is_above, all_not_null
from staylake.operators import dimensions, selection
from staylake.operators.nesting import flatten, project
from staylake.plans import cleaning, document_load, document_questions, hosts, star_load
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.queries.dimensions import HOST_RECORDS, MERGED_HOSTS
from staylake.queries.shared_sql import (
    CLEANED,
    DOCS,
    DOCUMENT_FIELDS,
    FACTS,
    VALID_FOR_DOCUMENTS,
    VALID_FOR_STAR,
    HOST_COUNT,
    LOCATION_FIELDS,
    RAW,
    REVIEW_FIELDS,
    try_cast_integer,
    number,
    nan_to_null,
)
from staylake.schemas import DOCUMENT, HOST_VALUES, SUB_DOCUMENTS
from staylake.sources.catalog import (
    read_star,
    read_table,
    create_scratch_collection,
    create_scratch_star,
)
from staylake.sources.csv_exports import StagingResult, parse_exports

_VALID_DOCUMENTS = f"""{CLEANED}, valid AS (
    SELECT * REPLACE (coalesce(number_of_reviews_ltm, 0) AS number_of_reviews_ltm)
    FROM cleaned WHERE {VALID_FOR_DOCUMENTS})"""

_KEYED = f"""{CLEANED}, keyed AS (
    SELECT * REPLACE (coalesce(price, 0) AS price), id::VARCHAR AS accommodation_id FROM cleaned
    LEFT JOIN (SELECT min(location_id) AS location_id, {LOCATION_FIELDS} FROM dim_location GROUP BY ALL)
         USING ({LOCATION_FIELDS})
    LEFT JOIN (SELECT min(review_id) AS review_id, {REVIEW_FIELDS} FROM dim_reviews
               GROUP BY ALL)
         USING ({REVIEW_FIELDS})
    WHERE {VALID_FOR_STAR})"""


def _read_complete_records(
    spark: SparkSession, data_dir: str, required_columns: tuple[str, ...]
) -> DataFrame:
    return read_table(spark, data_dir, "listing_rows").where(
        all_not_null(["id", *required_columns])
    )


def _cast_cells(
    spark: SparkSession, data_dir: str, cast_fn: Callable[[str], Column], *columns: str
) -> DataFrame:
    exports = read_table(spark, data_dir, "listing_files")
    raw_records = StagingResult.of(parse_exports(exports)).records
    cast_columns = (cast_fn(name).alias(f"{name}_value") for name in columns)
    return raw_records.select("file_id", "record_no", *columns, *cast_columns)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and numeric price; invalid values such as '$90' become null."""
    records = read_table(spark, data_dir, "listing_rows")
    return records.select(
        "src_order", "price", casts.to_number("price").alias("price_value")
    )


COERCE_NUMERIC_SQL = (
    f"SELECT src_order, price, {number('price')} AS price_value FROM listing_rows"
)


def cast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw ids and minimum stays with their 64-bit integer casts, truncated toward zero."""
    return _cast_cells(spark, data_dir, casts.to_integer, "id", "minimum_nights")


CAST_LONG_SQL = f"""
WITH {RAW} SELECT file_id, record_no, id, minimum_nights, {try_cast_integer("id")} AS id_value,
                  {try_cast_integer("minimum_nights")} AS minimum_nights_value FROM raw"""


def cast_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw host ids with their 32-bit integer casts, which are null on overflow."""
    return _cast_cells(spark, data_dir, casts.to_int32, "host_id")


CAST_INT32_SQL = f"""
WITH {RAW} SELECT file_id, record_no, host_id, {try_cast_integer("host_id", "INT")} AS host_id_value
FROM raw"""


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw coordinates with their values cast to double."""
    return _cast_cells(spark, data_dir, casts.to_number, "latitude", "longitude")


CAST_DOUBLE_SQL = f"""
WITH {RAW} SELECT file_id, record_no, latitude, longitude, {number("latitude")} AS latitude_value,
                  {number("longitude")} AS longitude_value FROM raw"""


def cast_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the id and text columns to strings for the star schema, filling nulls with 'nan'."""
    text_columns = (
        casts.to_text(name).alias(name) for name in ("id", *cleaning.TEXT_COLUMNS)
    )
    return read_table(spark, data_dir, "listing_rows").select(
        "src_order", *text_columns
    )


CAST_TEXT_SQL = f"""
WITH {CLEANED}
SELECT src_order, coalesce(id::VARCHAR, 'nan') AS id, {", ".join(cleaning.TEXT_COLUMNS)}
FROM cleaned"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional review columns, filling missing values with the document defaults."""
    cleaned = cleaning.clean_for_documents(read_table(spark, data_dir, "listing_rows"))
    return cleaned.select(
        "src_order", "last_review", "reviews_per_month", "number_of_reviews_ltm"
    )


FILL_MISSING_SQL = f"""
WITH {CLEANED} SELECT src_order, last_review, reviews_per_month,
                      coalesce(number_of_reviews_ltm, 0) AS number_of_reviews_ltm FROM cleaned"""


def clean_for_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the document cleaning rules to records that have all required values."""
    cleaned = cleaning.clean_for_documents(
        _read_complete_records(spark, data_dir, cleaning.DOCUMENT_REQUIRED)
    )
    return cleaned.drop("exported_at", "host_id")


CLEAN_FOR_DOCUMENTS_SQL = f"""
WITH {_VALID_DOCUMENTS} SELECT * EXCLUDE (exported_at, host_id) FROM valid"""


def clean_for_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the star schema cleaning rules to records that have all required values."""
    records = _read_complete_records(spark, data_dir, cleaning.STAR_REQUIRED)
    return cleaning.clean_for_tables(records).drop("exported_at", "id", "last_review")


CLEAN_FOR_TABLES_SQL = f"""
WITH {CLEANED}
SELECT * EXCLUDE (exported_at, id, last_review) REPLACE (coalesce(price, 0) AS price),
       id::VARCHAR AS accommodation_id
FROM cleaned WHERE {VALID_FOR_STAR}"""


def nest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid records to nested documents, with each sub-document serialized as JSON."""
    documents = document_load.to_documents(
        _read_complete_records(spark, data_dir, cleaning.DOCUMENT_REQUIRED)
    )
    json_columns = {
        name: F.to_json(name, {"ignoreNullFields": "false"}) for name in SUB_DOCUMENTS
    }
    return documents.select("src_order", *DOCUMENT.names).withColumns(json_columns)


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid records to a copy of the stored collection and return all its documents."""
    collection = create_scratch_collection(spark, copy_of=data_dir).documents
    documents = document_load.to_documents(
        _read_complete_records(spark, data_dir, cleaning.DOCUMENT_REQUIRED)
    )
    document_load.append_documents(collection, documents, "src_order")
    return flatten(collection.read().drop("doc_no"))


APPEND_DOCUMENTS_SQL = f"""
WITH {_VALID_DOCUMENTS}, {DOCS}
SELECT {DOCUMENT_FIELDS} FROM docs UNION ALL SELECT {DOCUMENT_FIELDS} FROM valid"""


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored location and review keys for records valid for the star schema."""
    star = read_star(spark, data_dir)
    records = cleaning.clean_for_tables(
        _read_complete_records(spark, data_dir, cleaning.STAR_REQUIRED)
    )
    records_with_keys = star_load.resolve_keys(records, star.locations, star.reviews)
    return records_with_keys.select(
        "src_order", "accommodation_id", "location_id", "review_id"
    )


LOOKUP_KEYS_SQL = f"""
WITH {_KEYED} SELECT src_order, accommodation_id, location_id, review_id FROM keyed"""


def split_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail a dimension lookup, flagging which keys are missing."""
    records = _read_complete_records(spark, data_dir, cleaning.STAR_REQUIRED)
    _, unresolved = star_load.split_by_stored_keys(records, read_star(spark, data_dir))
    return unresolved.selectExpr(
        "src_order",
        "accommodation_id",
        "location_id IS NULL AS lacks_location",
        "review_id IS NULL AS lacks_reviews",
    )


SPLIT_UNRESOLVED_SQL = f"""
WITH {_KEYED} SELECT src_order, accommodation_id, location_id IS NULL AS lacks_location,
                     review_id IS NULL AS lacks_reviews
FROM keyed WHERE lacks_location OR lacks_reviews"""


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records with both dimension keys resolved to a fact table copy and return it."""
    store = create_scratch_star(spark, copy_of=data_dir)
    records = _read_complete_records(spark, data_dir, cleaning.STAR_REQUIRED)
    resolved, _ = star_load.split_by_stored_keys(records, store.read())
    store.facts.append(resolved)
    return dimensions.replace_nan_with_null(store.facts.read())


APPEND_TABLE_SQL = f"""
WITH {_KEYED}, {FACTS} SELECT * FROM facts
UNION ALL SELECT accommodation_id, host_id, name, room_type, price, minimum_nights,
                 availability_365, location_id, review_id
FROM keyed WHERE location_id IS NOT NULL AND review_id IS NOT NULL"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of host id, name and listing count in the export."""
    host_records = hosts.host_records(read_table(spark, data_dir, "listing_rows"))
    return host_records.select("host_id", *HOST_VALUES).distinct()


DISTINCT_ROWS_SQL = f"""
WITH {HOST_RECORDS} SELECT DISTINCT host_id, host_name, {HOST_COUNT} FROM host_records"""


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export's hosts, keeping the first record per host as the loads do."""
    host_records = hosts.host_records(read_table(spark, data_dir, "listing_rows"))
    return selection.first_per_key(host_records, ["host_id"], "src_order")


FIRST_PER_KEY_SQL = f"""
WITH {HOST_RECORDS} FROM host_records
QUALIFY src_order = min(src_order) OVER (PARTITION BY host_id)"""


def merge_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export's hosts into a copy of the host table and return only the inserted rows."""
    table = create_scratch_star(spark, copy_of=data_dir).hosts
    return hosts.merge_hosts(read_table(spark, data_dir, "listing_rows"), table)


MERGE_INSERT_MISSING_SQL = f"""
WITH {MERGED_HOSTS} FROM merged_hosts WHERE first_src_order IS NOT NULL"""


def build_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a (city, neighbourhood) dimension with surrogate keys in order of first appearance."""
    records = cleaning.clean_for_tables(read_table(spark, data_dir, "listing_rows"))
    return dimensions.build_dimension(
        records, ["city", "neighbourhood"], "area_id", "src_order"
    )


BUILD_DIMENSION_SQL = f"""
WITH {CLEANED} SELECT row_number() OVER (ORDER BY min(src_order)) AS area_id, city, neighbourhood
FROM cleaned GROUP BY city, neighbourhood"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fact row's id, room type and price, pruning the other columns from the scan."""
    facts = read_table(spark, data_dir, "fact_accommodation")
    return project(facts, ["accommodation_id", "room_type", "price"]).toDF(
        "listing_id", "room_type", "nightly_price"
    )


PROJECT_COLUMNS_SQL = f"""
WITH {FACTS} SELECT accommodation_id AS listing_id, room_type, price AS nightly_price FROM facts"""


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nested fields that the questions group and sort by from every document."""
    paths = [
        "doc_no",
        "location.neighbourhood",
        "host.host_name",
        "review.number_of_reviews",
    ]
    return project(read_table(spark, data_dir, "listing_docs"), paths)


NESTED_FIELD_SQL = f"""
WITH {DOCS} SELECT doc_no, neighbourhood, host_name, number_of_reviews FROM docs"""


def filter_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows priced strictly above 300."""
    return read_table(spark, data_dir, "fact_accommodation").where(
        is_above("price", PREMIUM_PRICE)
    )


FILTER_GREATER_SQL = f"WITH {FACTS} FROM facts WHERE price > 300"


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the fact table to the location dimension."""
    return dimensions.replace_nan_with_null(
        read_star(spark, data_dir).joined("location_id")
    )


JOIN_DIMENSION_SQL = f"""
WITH {FACTS} SELECT * REPLACE ({nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude)
FROM facts JOIN dim_location USING (location_id)"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per room type and minimum stay."""
    documents = read_table(spark, data_dir, "listing_docs")
    return documents.groupBy("room_type", "minimum_nights").agg(
        F.count("*").alias("n_listings")
    )


GROUP_COUNT_SQL = """
SELECT room_type, minimum_nights, count(*) AS n_listings FROM listing_docs GROUP BY 1, 2"""


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the documents' prices per city and neighbourhood, ignoring missing prices."""
    documents = read_table(spark, data_dir, "listing_docs")
    avg_price = F.avg(casts.nan_to_null("price")).alias("avg_price")
    return documents.groupBy("location.city", "location.neighbourhood").agg(avg_price)


GROUP_AVG_SQL = f"""
WITH {DOCS} SELECT city, neighbourhood, avg(price) AS avg_price FROM docs GROUP BY 1, 2"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all documents by price descending, with missing prices last."""
    listings = project(
        read_table(spark, data_dir, "listing_docs"), ["doc_no", "id", "name", "price"]
    )
    return listings.orderBy(*sort_order(listings, ["-price", "doc_no"]))


SORT_ROWS_SQL = f"""
WITH {DOCS} SELECT doc_no, id, name, price FROM docs ORDER BY price DESC NULLS LAST, doc_no"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced documents in full. A per-task top ten avoids a global sort."""
    documents = read_table(spark, data_dir, "listing_docs")
    return flatten(
        documents.orderBy(*sort_order(documents, ["-price", "doc_no"])).limit(10)
    )


TOP_K_SQL = f"WITH {DOCS} FROM docs ORDER BY price DESC NULLS LAST, doc_no LIMIT 10"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the host ranking. Lazy evaluation avoids a global sort."""
    return document_questions.active_hosts(
        read_table(spark, data_dir, "listing_docs")
    ).limit(5)


PREVIEW_SQL = f"""
SELECT host.host_name, count(*) AS {HOST_COUNT} FROM listing_docs
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5"""
