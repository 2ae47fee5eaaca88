"""Write tables in clustered layouts that enable data skipping on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.predicates import all_not_null
from staylake.operators.nesting import flatten, project
from staylake.plans import reports, star_questions
from staylake.plans.cleaning import DOCUMENT_REQUIRED
from staylake.plans.document_load import to_documents
from staylake.plans.prepared import PreparedCollection
from staylake.queries.shared_sql import (
    CLEANED,
    DOCS,
    DOCUMENT_FIELDS,
    FACTS,
    VALID_FOR_DOCUMENTS,
)
from staylake.scratch import new_scratch_folder
from staylake.sources import clustered
from staylake.sources.catalog import read_table, create_scratch_collection


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the collection by descending availability, then price, and return row positions."""
    stored = clustered.write_clustered(
        read_table(spark, data_dir, "listing_docs"),
        new_scratch_folder(spark, "by-availability"),
        ["-availability_365", "price", "doc_no"],
    )
    with_position = clustered.with_stored_position(stored)
    return project(with_position, ["doc_no", "position", "availability_365", "price"])


WRITE_CLUSTERED_SQL = f"""
WITH {DOCS}
SELECT doc_no,
       row_number() OVER (ORDER BY availability_365 DESC NULLS LAST, price NULLS FIRST, doc_no)
           AS position,
       availability_365, price
FROM docs"""


def clustered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Downtown stays of 2 to 7 nights in a copy clustered by neighbourhood and minimum stay."""
    prepared = PreparedCollection(
        create_scratch_collection(spark, copy_of=data_dir)
    ).prepare("by_place")
    return flatten(prepared.find_stays("Downtown", nights=(2, 7)))


CLUSTERED_LOOKUP_SQL = f"""
WITH {DOCS} SELECT * FROM docs
WHERE neighbourhood = 'Downtown' AND minimum_nights BETWEEN 2 AND 7"""


def serve_growing_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the collection, append valid ``listing_rows`` and return each query's full result."""
    prepared = PreparedCollection(
        create_scratch_collection(spark, copy_of=data_dir)
    ).prepare()
    valid = read_table(spark, data_dir, "listing_rows").where(
        all_not_null(DOCUMENT_REQUIRED)
    )
    prepared.append(to_documents(valid), "src_order")
    return reports.get_full_answers(prepared, "Downtown", nights=(2, 7))


_LISTING_FIELDS = "name, minimum_nights, doc_no, id"

SERVE_GROWING_COLLECTION_SQL = f"""
WITH {DOCS}, {CLEANED}, grown AS (
    FROM docs UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY src_order) + (SELECT coalesce(max(doc_no), 0) FROM docs)
               AS doc_no, {DOCUMENT_FIELDS}
    FROM cleaned WHERE {VALID_FOR_DOCUMENTS}
), reviewed AS (
    SELECT {_LISTING_FIELDS}, number_of_reviews, price FROM grown WHERE number_of_reviews IS NOT NULL)
SELECT 'a' AS question, neighbourhood AS label, minimum_nights, NULL::BIGINT AS doc_no,
       NULL::BIGINT AS id, count(*) AS amount, avg(price) AS price
FROM grown WHERE grown.price > 300 GROUP BY neighbourhood, minimum_nights
UNION ALL SELECT 'b', room_type, NULL, NULL, NULL, count(*), NULL FROM grown GROUP BY room_type
UNION ALL (SELECT 'c_high', * FROM reviewed ORDER BY number_of_reviews DESC, id, doc_no LIMIT 1)
UNION ALL (SELECT 'c_low', * FROM reviewed ORDER BY number_of_reviews, id, doc_no LIMIT 1)
UNION ALL SELECT 'd', {_LISTING_FIELDS}, availability_365, price FROM grown WHERE availability_365 > 0
UNION ALL SELECT 'e', host_name, NULL, NULL, NULL, count(*), NULL FROM grown GROUP BY host_name
UNION ALL SELECT 'lookup', {_LISTING_FIELDS}, availability_365, price FROM grown
          WHERE neighbourhood = 'Downtown' AND minimum_nights BETWEEN 2 AND 7"""


def available_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all available listings as numbered pages of 1,000 rows, in a deterministic order."""
    listings = star_questions.get_available_listings(
        read_table(spark, data_dir, "fact_accommodation")
    )
    sort_keys = ["-availability_365", "price", "accommodation_id", "name"]
    return clustered.write_pages(
        listings, new_scratch_folder(spark, "pages"), sort_keys, page_size=1000
    )


AVAILABLE_PAGES_SQL = f"""
WITH {FACTS}
SELECT row_number() OVER (ORDER BY availability_365 DESC, price NULLS FIRST, accommodation_id,
                          name NULLS FIRST) AS position,
       (position + 999) // 1000 AS page, accommodation_id, name, availability_365, price
FROM facts WHERE availability_365 > 0"""
