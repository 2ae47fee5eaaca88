"""Incremental versions of the five market queries, for records arriving in any order.

No watermarks are used, because late records must always be counted. Each micro-batch writes only
its changes to the result table and never reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from staylake.functions.casts import to_number, to_text
from staylake.functions.ordering import recency_key
from staylake.functions.predicates import all_not_null
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.schemas import LONG, TEXT, build_schema
from staylake.sources.keyed_table import CountTable, KeyedTable
from staylake.streaming.job import StreamJob
from staylake.streaming.state import (
    aggregate_with_new_flag,
    build_versioned_record,
    track_latest_records,
    to_signed_deltas,
)


class PopularNeighbourhoods(StreamJob):
    """Aggregate listings whose latest price exceeds a threshold, by neighbourhood and minimum stay.

    Listings are counted per price rather than kept in a running sum. Counts can be retracted
    exactly, whereas a floating-point sum would keep the rounding error from a huge price forever.
    """

    GROUP = ("neighbourhood", "minimum_nights")

    def __init__(
        self, spark: SparkSession, path: str, min_price: float = PREMIUM_PRICE
    ):
        key_cols = (*self.GROUP, "price")
        price_counts = CountTable(
            spark, f"{path}/answer", build_schema(*key_cols, n=LONG), key_cols
        )
        super().__init__(spark, path, price_counts)
        self.min_price = min_price

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_records = stream.where(
            all_not_null(["id", "minimum_nights"])
        ).withColumns(
            {"neighbourhood": to_text("neighbourhood"), "price": to_number("price")}
        )
        listings = valid_records.select(
            F.expr("string(id) AS key"), build_versioned_record(*self.GROUP, "price")
        )
        return to_signed_deltas(track_latest_records(listings, self.state_buckets()))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        premium_deltas = batch_df.where(F.col("price") > self.min_price)
        self.output.add(premium_deltas.withColumnRenamed("sign", "n"), batch_name)

    def result(self) -> DataFrame:
        grouped = self.output.read().groupBy(*self.GROUP)
        return grouped.agg(
            F.expr("sum(n) AS total_listings"),
            F.expr("sum(price * n) / sum(n) AS avg_price"),
        )


class DailyRoomTypes(StreamJob):
    """Count records and distinct listings per export day and room type, including late arrivals."""

    GROUP = ("export_day", "room_type")

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            export_day=DateType(), room_type=TEXT, n_records=LONG, total_bookings=LONG
        )
        super().__init__(
            spark, path, CountTable(spark, f"{path}/answer", schema, self.GROUP)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        records = stream.where("exported_at IS NOT NULL").select(
            F.expr("cast(exported_at AS date) AS export_day"),
            to_text("room_type").alias("room_type"),
            "id",
        )
        listings = aggregate_with_new_flag(
            records.where("id IS NOT NULL"), records.columns
        )
        return records.selectExpr(
            *self.GROUP, "1L AS n_records", "0L AS total_bookings"
        ).union(listings.selectExpr(*self.GROUP, "0L", "bigint(is_new)"))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.output.add(batch_df, batch_name)


class ReviewExtremes(StreamJob):
    """Track the records with the highest and lowest review counts seen so far in each city."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            city=TEXT, extreme=TEXT, id=LONG, name=TEXT, number_of_reviews=LONG
        )
        super().__init__(
            spark,
            path,
            KeyedTable(spark, f"{path}/answer", schema, ["city", "extreme"]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        record_sql = "struct(id, name, number_of_reviews)"
        return (
            stream.where(all_not_null(["id", "number_of_reviews"]))
            .withColumns({"city": to_text("city"), "name": to_text("name")})
            .groupBy("city")
            .agg(
                F.expr(
                    f"min_by({record_sql}, struct(~number_of_reviews, id, src_order)) AS high"
                ),
                F.expr(
                    f"min_by({record_sql}, struct(number_of_reviews, id, src_order)) AS low"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        extremes = batch_df.unpivot("city", ["high", "low"], "extreme", "record")
        self.output.upsert(extremes.select("city", "extreme", "record.*"), batch_name)


class Available(StreamJob):
    """Track the listings whose latest record has at least one available day.

    Unavailable listings stay in state, so that a late-arriving older record can't reinstate one.
    """

    SHOWN = ("name", "availability_365", "price", "exported_at")

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema("id", *self.SHOWN)
        super().__init__(
            spark, path, KeyedTable(spark, f"{path}/answer", schema, ["id"])
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where(all_not_null(["id", "availability_365"]))
            .withColumns({"name": to_text("name"), "price": to_number("price")})
            .groupBy("id")
            .agg(F.max_by(F.struct(*self.SHOWN), recency_key()).alias("newest"))
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.output.upsert(
            batch_df.select("id", "newest.*"),
            batch_name,
            remove_if="availability_365 <= 0",
        )


class ActiveHosts(StreamJob):
    """Count current and all-time listings per host id."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema("host_id", n_listings=LONG, n_listings_ever=LONG)
        super().__init__(
            spark, path, CountTable(spark, f"{path}/answer", schema, ["host_id"])
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Key each record twice: by listing, where the host can change, and by (listing, host), where
        # it can't, so the deltas of a newer record and the one it replaces cancel out.
        keyed_records = stream.where(all_not_null(["id", "host_id"])).selectExpr(
            "*",
            "stack(2, string(id), true, concat(id, '/', host_id), false) AS (key, moves)",
        )
        host_listings = keyed_records.select(
            "key", build_versioned_record("host_id", "moves")
        )
        return to_signed_deltas(
            track_latest_records(host_listings, self.state_buckets())
        ).selectExpr(
            "host_id",
            "if(moves, sign, 0) AS n_listings",
            "if(moves, 0, sign) AS n_listings_ever",
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.output.add(batch_df, batch_name)
