"""Append-only outputs from an ordered stream of records. Written rows are never retracted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from staylake.functions.casts import to_number
from staylake.functions.digests import content_digest
from staylake.functions.predicates import all_not_null
from staylake.operators.joins import lookup
from staylake.operators.sequences import SkewAwareWindow
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.schemas import DOUBLE, RECORDS, build_schema
from staylake.sources.table import Table
from staylake.streaming.job import StreamJob
from staylake.streaming.state import (
    aggregate_with_new_flag,
    multiplex_streams,
    build_versioned_record,
    track_latest_records,
    demultiplex_batch,
)


class DropResends(StreamJob):
    """Keep the first occurrence of each record, comparing all columns except ``src_order``."""

    needs_order = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, Table(spark, f"{path}/records", RECORDS))

    def transform(self, stream: DataFrame) -> DataFrame:
        digests = stream.select(
            content_digest(stream, "src_order").alias("digest"), "src_order"
        )
        first_seen = aggregate_with_new_flag(
            digests, ["digest"], F.min("src_order").alias("src_order")
        )
        return multiplex_streams(stream, first_seen.select("src_order", "is_new"))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        records, first_seen = demultiplex_batch(batch_df)
        self.output.append(
            records.join(first_seen.where("is_new"), "src_order", "left_semi"),
            batch_name,
        )


class PriceChanges(StreamJob):
    """Emit an event for each record that changes its listing's price, ignoring stale records.

    The effective price comes from the latest of the preceding records, so one running maximum per
    listing determines both whether a record is stale and which price it replaces.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, path: str):
        change_fields = {
            "old_price": DOUBLE,
            "new_price": DOUBLE,
            "crossed_300": BooleanType(),
        }
        schema = build_schema("src_order", "id", "exported_at", **change_fields)
        super().__init__(spark, path, Table(spark, f"{path}/events", schema))

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed = stream.withColumn("price", to_number("price"))
        valid_records = parsed.where(all_not_null(["id", "exported_at", "price"]))
        records = valid_records.select(
            "id", "src_order", "exported_at", build_versioned_record("price")
        )
        keyed_records = records.selectExpr("string(id) AS key", "record")
        changes = track_latest_records(keyed_records, self.state_buckets())
        return multiplex_streams(
            records, changes.selectExpr("bigint(key) AS id", "replaced")
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        # A listing missing from ``previous_state`` had only stale records in this batch.
        records, previous_state = demultiplex_batch(batch_df)
        window = SkewAwareWindow.of(
            lookup(records, previous_state, ["id"], "inner"),
            ["id"],
            "src_order",
            sized_by=records,
        )
        events = (
            window.max_before("earlier", "record")
            .rows()
            .withColumn("old", F.greatest("earlier", "replaced"))
            .where("record.moment >= old.moment AND record.price != old.price")
            .selectExpr(
                "src_order",
                "id",
                "exported_at",
                "old.price AS old_price",
                "record.price AS new_price",
                f"(old.price > {PREMIUM_PRICE}) != (record.price > {PREMIUM_PRICE}) AS crossed_300",
            )
        )
        self.output.append(events, batch_name)
