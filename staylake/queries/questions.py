"""Queries and summary reports for the five market questions on the star and document models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import document_questions, reports, star_questions
from staylake.queries.shared_sql import (
    DOCS,
    DOCUMENT_FIELDS,
    FACTS,
    HOST_COUNT,
    nan_to_null,
)
from staylake.sources.catalog import read_star, read_table, create_scratch_collection


def star_popular_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fact rows priced above 300 by neighbourhood and minimum stay."""
    return star_questions.popular_neighbourhoods(read_star(spark, data_dir))


STAR_POPULAR_NEIGHBOURHOODS_SQL = f"""
WITH {FACTS}
SELECT neighbourhood, minimum_nights, count(*) AS total_listings, avg(price) AS avg_price
FROM facts JOIN dim_location USING (location_id) WHERE price > 300
GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST"""


def doc_popular_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate documents priced above 300 by neighbourhood and minimum stay."""
    return document_questions.popular_neighbourhoods(
        read_table(spark, data_dir, "listing_docs")
    )


DOC_POPULAR_NEIGHBOURHOODS_SQL = f"""
WITH {DOCS}
SELECT neighbourhood, minimum_nights, count(*) AS total_listings, avg(price) AS avg_price
FROM docs WHERE price > 300 GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST"""


def star_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per room type, most common first."""
    return star_questions.room_types(read_table(spark, data_dir, "fact_accommodation"))


STAR_ROOM_TYPES_SQL = """
SELECT room_type, count(*) AS total_bookings FROM fact_accommodation
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""


def doc_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per room type, commonest first."""
    return document_questions.room_types(read_table(spark, data_dir, "listing_docs"))


DOC_ROOM_TYPES_SQL = """
SELECT room_type, count(*) AS total_bookings FROM listing_docs
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""


def star_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review dimension row with the highest review count."""
    return star_questions.most_reviewed(read_table(spark, data_dir, "dim_reviews"))


STAR_MOST_REVIEWED_SQL = f"""
SELECT * REPLACE ({nan_to_null("reviews_per_month")} AS reviews_per_month) FROM dim_reviews
ORDER BY number_of_reviews DESC, review_id LIMIT 1"""


def doc_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full document with the highest review count."""
    return document_questions.most_reviewed(read_table(spark, data_dir, "listing_docs"))


DOC_MOST_REVIEWED_SQL = f"""
WITH {DOCS} SELECT {DOCUMENT_FIELDS} FROM docs WHERE number_of_reviews IS NOT NULL
ORDER BY number_of_reviews DESC, id, doc_no LIMIT 1"""


def star_least_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review dimension row with the lowest review count."""
    return star_questions.least_reviewed(read_table(spark, data_dir, "dim_reviews"))


STAR_LEAST_REVIEWED_SQL = f"""
SELECT * REPLACE ({nan_to_null("reviews_per_month")} AS reviews_per_month) FROM dim_reviews
ORDER BY number_of_reviews, review_id LIMIT 1"""


def doc_least_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full document with the lowest review count."""
    return document_questions.least_reviewed(
        read_table(spark, data_dir, "listing_docs")
    )


DOC_LEAST_REVIEWED_SQL = f"""
WITH {DOCS} SELECT {DOCUMENT_FIELDS} FROM docs WHERE number_of_reviews IS NOT NULL
ORDER BY number_of_reviews, id, doc_no LIMIT 1"""


def star_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with at least one available day, highest availability first."""
    return star_questions.available(read_table(spark, data_dir, "fact_accommodation"))


STAR_AVAILABLE_SQL = f"""
WITH {FACTS} SELECT accommodation_id, name, availability_365, price FROM facts
WHERE availability_365 > 0 ORDER BY availability_365 DESC, accommodation_id"""


def doc_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with at least one available day, highest availability first."""
    return document_questions.available(read_table(spark, data_dir, "listing_docs"))


DOC_AVAILABLE_SQL = f"""
WITH {DOCS} SELECT name, availability_365, price FROM docs
WHERE availability_365 > 0 ORDER BY availability_365 DESC, id, doc_no"""


def star_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by their stored listing count."""
    return star_questions.active_hosts(read_table(spark, data_dir, "dim_host"))


STAR_ACTIVE_HOSTS_SQL = (
    f"SELECT host_name, {HOST_COUNT} FROM dim_host ORDER BY 2 DESC, host_id"
)


def doc_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank host names by a listing count recomputed from their documents."""
    return document_questions.active_hosts(read_table(spark, data_dir, "listing_docs"))


DOC_ACTIVE_HOSTS_SQL = f"""
SELECT host.host_name, count(*) AS {HOST_COUNT} FROM listing_docs
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""


def document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the collection for querying and report the first row of each question's result."""
    return reports.document_report(create_scratch_collection(spark, copy_of=data_dir))


DOCUMENT_REPORT_SQL = f"""
SELECT 'a' AS question, neighbourhood AS label, minimum_nights, total_listings AS amount,
       avg_price AS price
FROM ({DOC_POPULAR_NEIGHBOURHOODS_SQL} LIMIT 1)
UNION ALL SELECT 'b', room_type, NULL, total_bookings, NULL FROM ({DOC_ROOM_TYPES_SQL} LIMIT 1)
UNION ALL SELECT 'c_high', name, NULL, number_of_reviews, price FROM ({DOC_MOST_REVIEWED_SQL})
UNION ALL SELECT 'c_low', name, NULL, number_of_reviews, price FROM ({DOC_LEAST_REVIEWED_SQL})
UNION ALL SELECT 'd', name, NULL, availability_365, price FROM ({DOC_AVAILABLE_SQL} LIMIT 1)
UNION ALL SELECT 'e', host_name, NULL, {HOST_COUNT}, NULL FROM ({DOC_ACTIVE_HOSTS_SQL} LIMIT 1)"""


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five questions on the star schema and report the first five rows of each result."""
    return reports.star_report(read_star(spark, data_dir))


STAR_REPORT_SQL = f"""
WITH answers(question, label, minimum_nights, amount, price, tie) AS (
    SELECT 'a', *, 0 FROM ({STAR_POPULAR_NEIGHBOURHOODS_SQL})
    UNION ALL SELECT 'b', room_type, NULL, total_bookings, NULL, 0 FROM ({STAR_ROOM_TYPES_SQL})
    UNION ALL SELECT 'c_high', review_id::VARCHAR, NULL, number_of_reviews, NULL, 0
              FROM ({STAR_MOST_REVIEWED_SQL})
    UNION ALL SELECT 'c_low', review_id::VARCHAR, NULL, number_of_reviews, NULL, 0
              FROM ({STAR_LEAST_REVIEWED_SQL})
    UNION ALL SELECT 'd', accommodation_id, NULL, availability_365, price, 0
              FROM ({STAR_AVAILABLE_SQL})
    UNION ALL SELECT 'e', host_name, NULL, {HOST_COUNT}, NULL, host_id FROM dim_host)
SELECT question,
       row_number() OVER (PARTITION BY question ORDER BY amount DESC, tie, label NULLS FIRST,
                          minimum_nights NULLS FIRST, price NULLS FIRST) AS position,
       label, minimum_nights, amount, price
FROM answers QUALIFY position <= 5"""


def salted_join_sql(fact_table: str, dim_table: str, join_key: str) -> str:
    """Build SQL for a join that salts hot keys (over 1/500 of fact rows, so at most 499 keys)."""
    salt_count_sql = (
        "int(ceil(500 * count(*) / (SELECT count(*) FROM accommodation))) AS pieces"
    )
    hot_keys_sql = f"(SELECT {join_key} AS key, {salt_count_sql} FROM accommodation GROUP BY key HAVING pieces > 1) c"
    return f"""
        (SELECT /*+ BROADCAST(c) */ r.*, spark_partition_id() % coalesce(pieces, 1) AS salt
         FROM {fact_table} r LEFT JOIN {hot_keys_sql} ON {join_key} = key)
        JOIN (SELECT /*+ BROADCAST(c) */ d.*, explode(sequence(0, coalesce(pieces, 1) - 1)) AS salt
              FROM {dim_table} d LEFT JOIN {hot_keys_sql} ON {join_key} = key)
        USING ({join_key}, salt)"""


# Salt the skewed location and review keys, and join hosts after aggregating the facts.
MARKET_SUMMARY = f"""
WITH placed AS (
    SELECT city, room_type, host_id, review_id, nanvl(price, NULL) AS price
    FROM {salted_join_sql("accommodation", "location", "location_id")}
), per_host AS (
    SELECT city, room_type, host_id, count(*) AS n, sum(number_of_reviews) AS n_reviews,
           sum(price) AS prices, count(price) AS n_prices
    FROM {salted_join_sql("placed", "reviews", "review_id")}
    GROUP BY city, room_type, host_id
)
SELECT city, room_type, sum(n) AS n_listings, count(*) AS n_hosts,
       sum(CASE WHEN {HOST_COUNT} > 1 THEN n ELSE 0 END) AS n_multi_listing_host,
       sum(n_reviews) AS total_reviews, try_divide(sum(prices), sum(n_prices)) AS avg_price
FROM per_host JOIN host USING (host_id)
GROUP BY city, room_type"""


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Spark SQL against the star schema tables to build a summary per city and room type."""
    return star_questions.run_sql(read_star(spark, data_dir), MARKET_SUMMARY)


SQL_OVER_TABLES_SQL = f"""
WITH {FACTS}
SELECT city, room_type, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
       count(*) FILTER ({HOST_COUNT} > 1) AS n_multi_listing_host,
       sum(number_of_reviews)::BIGINT AS total_reviews, avg(price) AS avg_price
FROM facts JOIN dim_host USING (host_id) JOIN dim_location USING (location_id)
JOIN dim_reviews USING (review_id) GROUP BY city, room_type"""

PROJECTED_FIELDS = (
    "id",
    "accommodation_id",
    "name",
    "price",
    "location.city",
    "review.number_of_reviews",
    "host.host_id",
)


def project_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``PROJECTED_FIELDS`` for available listings, skipping fields not in the schema."""
    documents = read_table(spark, data_dir, "listing_docs")
    return document_questions.find_available(documents, PROJECTED_FIELDS)


PROJECT_DOCUMENTS_SQL = f"""
WITH {DOCS} SELECT id, name, price, city, number_of_reviews FROM docs WHERE availability_365 > 0"""
