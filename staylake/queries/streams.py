"""Backfill each streaming job from a stored table in two batches, with a restart in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.nesting import flatten
from staylake.queries.dimensions import MERGED_HOSTS
from staylake.queries.loads import LOAD_DOCUMENTS_SQL
from staylake.queries.shared_sql import (
    CLEANED,
    VALID_FOR_STAR,
    NEWEST_FIRST,
    WIDE_FACT_FIELDS,
    new_star,
    nan_to_null,
)
from staylake.schemas import DOCUMENT, DOUBLE, RECORDS
from staylake.scratch import new_scratch_folder
from staylake.sources.catalog import (
    read_table,
    create_scratch_collection,
    create_scratch_star,
)
from staylake.streaming import answers, events, loads
from staylake.streaming.feeds import backfill
from staylake.streaming.job import StreamJob


def _backfill_records(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(job, read_table(job.spark, data_dir, "listing_rows"), "src_order")


def _latest_records_cte(required_column: str) -> str:
    return f"""{CLEANED}, newest AS (
        FROM cleaned WHERE id IS NOT NULL AND {required_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1)"""


def stream_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into the collection as they arrive, each exactly once."""
    job = loads.LoadDocuments(
        new_scratch_folder(spark, "stream"), create_scratch_collection(spark)
    )
    documents = backfill(job, read_table(spark, data_dir, "listing_files"), "file_id")
    return flatten(documents.select("file_id", "record_no", *DOCUMENT.names))


STREAM_LOAD_DOCUMENTS_SQL = LOAD_DOCUMENTS_SQL


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema incrementally, with keys that are stable across batches and restarts."""
    job = loads.LoadStar(
        new_scratch_folder(spark, "stream"), create_scratch_star(spark)
    )
    return _backfill_records(job, data_dir)


STREAM_LOAD_STAR_SQL = f"""
WITH {CLEANED}, accepted AS (
    SELECT *, id::VARCHAR AS accommodation_id FROM cleaned
    WHERE {VALID_FOR_STAR} AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY src_order = min(src_order) OVER (PARTITION BY id)
), {new_star(stored=False)}
SELECT {WIDE_FACT_FIELDS} FROM new_facts"""


def stream_merge_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new hosts into the host table as records arrive."""
    table = create_scratch_star(spark, copy_of=data_dir).hosts
    return _backfill_records(
        loads.MergeHosts(new_scratch_folder(spark, "stream"), table), data_dir
    )


STREAM_MERGE_HOSTS_SQL = f"WITH {MERGED_HOSTS} SELECT * FROM merged_hosts"


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record stream, regardless of how late duplicates arrive."""
    deduplicated = _backfill_records(
        events.DropResends(spark, new_scratch_folder(spark, "stream")), data_dir
    )
    return deduplicated.select(
        "src_order", "exported_at", "id", "host_id", "price", "availability_365"
    )


_DEDUP_COLUMNS = ", ".join(
    nan_to_null(f.name) if f.dataType == DOUBLE else f.name for f in RECORDS.fields[1:]
)

STREAM_DROP_RESENDS_SQL = f"""
SELECT src_order, exported_at, id, host_id, price, availability_365 FROM listing_rows
QUALIFY src_order = min(src_order) OVER (PARTITION BY {_DEDUP_COLUMNS})"""


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a record changes a listing's price, ignoring stale records."""
    return _backfill_records(
        events.PriceChanges(spark, new_scratch_folder(spark, "stream")), data_dir
    )


STREAM_PRICE_CHANGES_SQL = f"""
WITH {CLEANED}, fresh AS (
    FROM cleaned WHERE id IS NOT NULL AND exported_at IS NOT NULL AND price IS NOT NULL
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY id ORDER BY src_order))
SELECT src_order, id, exported_at,
       lag(price) OVER (PARTITION BY id ORDER BY src_order) AS old_price,
       price AS new_price, (old_price > 300) <> (price > 300) AS crossed_300
FROM fresh QUALIFY old_price <> price"""


def stream_popular_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count of listings priced above 300 per neighbourhood and minimum stay."""
    job = answers.PopularNeighbourhoods(spark, new_scratch_folder(spark, "stream"))
    return _backfill_records(job, data_dir)


STREAM_POPULAR_NEIGHBOURHOODS_SQL = f"""
WITH {_latest_records_cte("minimum_nights")}
SELECT neighbourhood, minimum_nights, count(*) AS total_listings, avg(price) AS avg_price
FROM newest WHERE price > 300 GROUP BY 1, 2"""


def stream_daily_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record and listing counts per export day and room type, including late records."""
    return _backfill_records(
        answers.DailyRoomTypes(spark, new_scratch_folder(spark, "stream")), data_dir
    )


STREAM_DAILY_ROOM_TYPES_SQL = """
SELECT exported_at::DATE AS export_day, coalesce(room_type, 'nan') AS room_type,
       count(*) AS n_records, count(DISTINCT id) AS total_bookings
FROM listing_rows WHERE exported_at IS NOT NULL GROUP BY 1, 2"""


def stream_review_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the listings with the highest and lowest review counts seen so far in each city."""
    return _backfill_records(
        answers.ReviewExtremes(spark, new_scratch_folder(spark, "stream")), data_dir
    )


STREAM_REVIEW_EXTREMES_SQL = f"""
WITH {CLEANED}, counted AS (FROM cleaned WHERE id IS NOT NULL AND number_of_reviews IS NOT NULL)
SELECT city, 'high' AS extreme, id, name, number_of_reviews FROM counted
QUALIFY row_number() OVER (PARTITION BY city ORDER BY number_of_reviews DESC, id, src_order) = 1
UNION ALL SELECT city, 'low', id, name, number_of_reviews FROM counted
QUALIFY row_number() OVER (PARTITION BY city ORDER BY number_of_reviews, id, src_order) = 1"""


def stream_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the listings whose latest record has at least one available day."""
    return _backfill_records(
        answers.Available(spark, new_scratch_folder(spark, "stream")), data_dir
    )


STREAM_AVAILABLE_SQL = f"""
WITH {_latest_records_cte("availability_365")}
SELECT id, name, availability_365, price, exported_at FROM newest WHERE availability_365 > 0"""


def stream_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain listing counts per host, attributing each listing to its current host."""
    return _backfill_records(
        answers.ActiveHosts(spark, new_scratch_folder(spark, "stream")), data_dir
    )


STREAM_ACTIVE_HOSTS_SQL = f"""
WITH {_latest_records_cte("host_id")}
SELECT host_id, count(*) FILTER (src_order IN (SELECT src_order FROM newest)) AS n_listings,
       count(DISTINCT id) AS n_listings_ever
FROM listing_rows WHERE id IS NOT NULL AND host_id IS NOT NULL GROUP BY host_id"""
