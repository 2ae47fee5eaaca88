"""Exact and approximate market analytics beyond the five core questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import estimates, market
from staylake.queries.shared_sql import DOCS, FACTS, is_date
from staylake.sources.catalog import read_star, read_table

PRICE_THRESHOLDS = (0, 100, 200, 300, 500, 1000)


def price_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods at several price thresholds to show how the ranking changes."""
    documents = read_table(spark, data_dir, "listing_docs")
    return market.sweep_price_thresholds(documents, PRICE_THRESHOLDS)


PRICE_THRESHOLD_SWEEP_SQL = f"""
WITH {DOCS}
SELECT min_price, neighbourhood, minimum_nights, count(*) AS total_listings,
       avg(price) AS avg_price,
       rank() OVER (PARTITION BY min_price ORDER BY count(*) DESC) AS popularity_rank
FROM docs JOIN (SELECT unnest({list(PRICE_THRESHOLDS)})::BIGINT AS min_price) ON price > min_price
GROUP BY min_price, neighbourhood, minimum_nights"""


def top_neighbourhoods_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five neighbourhoods by number of listings priced above 300."""
    return market.top_neighbourhoods_by_city(read_star(spark, data_dir))


TOP_NEIGHBOURHOODS_BY_CITY_SQL = f"""
WITH {FACTS}, counted AS (
    SELECT city, neighbourhood, count(*) FILTER (price > 300) AS total_listings,
           count(*) AS all_listings, avg(price) FILTER (price > 300) AS avg_price
    FROM facts JOIN dim_location USING (location_id) GROUP BY city, neighbourhood)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY total_listings DESC, neighbourhood NULLS FIRST)
           AS position,
       neighbourhood, total_listings, all_listings, total_listings / all_listings AS premium_share,
       avg_price
FROM counted WHERE total_listings > 0 QUALIFY position <= 5"""


def room_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room type distribution per neighbourhood, per city and overall."""
    return market.roll_up_room_types(read_table(spark, data_dir, "listing_docs"))


ROOM_TYPE_ROLLUP_SQL = f"""
WITH {DOCS}, areas AS (
    SELECT 'neighbourhood' AS level, city, neighbourhood, room_type FROM docs
    UNION ALL SELECT 'city', city, NULL, room_type FROM docs
    UNION ALL SELECT 'all', NULL, NULL, room_type FROM docs)
SELECT *, count(*) AS total_bookings,
       count(*) / sum(count(*)) OVER (PARTITION BY level, city, neighbourhood) AS share
FROM areas GROUP BY level, city, neighbourhood, room_type"""


def review_extremes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's most and least reviewed listings, with tie counts."""
    return market.review_extremes_by_city(read_star(spark, data_dir))


REVIEW_EXTREMES_BY_CITY_SQL = """
WITH listed AS (
    SELECT city, accommodation_id, number_of_reviews,
           max(number_of_reviews) OVER (PARTITION BY city) AS high,
           min(number_of_reviews) OVER (PARTITION BY city) AS low
    FROM fact_accommodation JOIN dim_location USING (location_id)
    JOIN dim_reviews USING (review_id))
SELECT city, extreme, number_of_reviews, min(accommodation_id) AS accommodation_id,
       count(DISTINCT accommodation_id) AS n_tied
FROM (SELECT *, 'high' AS extreme FROM listed WHERE number_of_reviews = high
      UNION ALL SELECT *, 'low' FROM listed WHERE number_of_reviews = low)
GROUP BY city, extreme, number_of_reviews"""


def top_hosts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five hosts by listing count, with their market share."""
    return market.top_hosts_by_city(read_star(spark, data_dir))


TOP_HOSTS_BY_CITY_SQL = """
WITH counted AS (
    SELECT city, host_id, count(DISTINCT accommodation_id) AS n_listings
    FROM fact_accommodation JOIN dim_location USING (location_id) GROUP BY city, host_id)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY n_listings DESC, host_id) AS position,
       host_id, host_name, n_listings,
       n_listings / sum(n_listings) OVER (PARTITION BY city) AS city_share
FROM counted LEFT JOIN dim_host USING (host_id) QUALIFY position <= 5"""


def review_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and available listings by city and month of last review."""
    return market.summarize_review_recency(read_table(spark, data_dir, "listing_docs"))


REVIEW_RECENCY_SQL = f"""
WITH {DOCS}
SELECT city,
       CASE WHEN coalesce(last_review, '') = '' THEN 'none'
            WHEN {is_date("last_review")} THEN last_review[:7] ELSE 'invalid' END AS review_month,
       count(*) AS n_listings, count(*) FILTER (availability_365 > 0) AS n_available
FROM docs GROUP BY 1, 2"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price outliers that distort the mean within each city and room type."""
    return market.find_price_outliers(read_table(spark, data_dir, "listing_docs"))


PRICE_OUTLIERS_SQL = f"""
WITH {DOCS}, placed AS (
    SELECT doc_no, id, city, room_type, price, count(*) OVER (PARTITION BY city, room_type) AS n,
           row_number() OVER (PARTITION BY city, room_type ORDER BY price) AS place
    FROM docs WHERE price > 0 AND isfinite(price)
), bounded AS (
    SELECT * EXCLUDE (n, place), max(price) FILTER (place = ceil(n / 4)) OVER w AS q1,
           max(price) FILTER (place = ceil(3 * n / 4)) OVER w AS q3
    FROM placed WINDOW w AS (PARTITION BY city, room_type))
SELECT *, CASE WHEN price > q3 THEN 'high' ELSE 'low' END AS side
FROM bounded WHERE price > q3 + 3 * (q3 - q1) OR price < q1 - 3 * (q3 - q1)"""


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an export's listing, host, location and review cardinality, per city and overall."""
    return estimates.estimate_dimension_sizes(
        read_table(spark, data_dir, "listing_rows")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per city and room type, to choose price thresholds."""
    return estimates.estimate_price_quantiles(
        read_table(spark, data_dir, "listing_docs")
    )


def approx_top_host_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the host names that appear in at least 0.5% of the documents, with their counts."""
    return estimates.find_frequent_host_names(
        read_table(spark, data_dir, "listing_docs")
    )


APPROX_TOP_HOST_NAMES_SQL = """
SELECT host.host_name, count(*) AS est_listings, (sum(count(*)) OVER ())::BIGINT AS n_documents
FROM listing_docs WHERE host.host_name IS NOT NULL GROUP BY 1
QUALIFY est_listings * 200 >= n_documents"""
