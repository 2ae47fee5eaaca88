"""Build a slowly changing dimension (SCD Type 2) history from repeated listing snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import to_number, to_text
from staylake.functions.ordering import microseconds
from staylake.operators.sequences import SkewAwareWindow
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.sources.table import Table

TRACKED_COLUMNS = (
    "host_id",
    "room_type",
    "price",
    "minimum_nights",
    "availability_365",
)


def build_listing_history(records: DataFrame) -> DataFrame:
    """Return one row per listing version, valid until a tracked column next changes.

    Records are ordered by export time to handle late-arriving data. If two have the same id and
    timestamp, the later arrival is treated as a correction and replaces the earlier one.
    """
    valid_records = records.where("id IS NOT NULL AND exported_at IS NOT NULL")
    snapshots = (
        valid_records.withColumn("price", to_number("price"))
        .groupBy("id", "exported_at")
        .agg(F.max_by(F.struct(*TRACKED_COLUMNS), "src_order").alias("terms"))
        .withColumn("moment", microseconds("exported_at"))
    )
    versions = (
        SkewAwareWindow.of(snapshots, ["id"], "moment", sized_by=valid_records)
        .max_before("previous", F.struct("moment", "terms"))
        .where("previous IS NULL OR previous.terms != terms")
        .sum_before("earlier_runs", F.lit(1))
        .min_after("valid_to", "exported_at")
    )
    return versions.rows().selectExpr(
        "id",
        "coalesce(earlier_runs, 0) + 1 AS version",
        "terms.*",
        "exported_at AS valid_from",
        "valid_to",
    )


def write_history(records: DataFrame, path: str) -> DataFrame:
    """Rebuild the history table at ``path`` from all records and return it."""
    history = build_listing_history(records)
    return Table(records.sparkSession, path, history.schema).replace(history)


def summarize_market_as_of(
    history: DataFrame, days: Sequence[date], min_price: float
) -> DataFrame:
    """Summarize listings per room type as of the start of each given day.

    Counts all listings known at that time, those with availability and those above ``min_price``.
    """
    as_of_dates = F.array(*(F.lit(day) for day in sorted(set(days)))).cast(
        "array<date>"
    )
    as_of_ts = "cast(as_of AS timestamp_ntz)"
    return (
        history.withColumn("as_of", F.explode(as_of_dates))
        .where(
            f"valid_from <= {as_of_ts} AND (valid_to IS NULL OR {as_of_ts} < valid_to)"
        )
        .groupBy("as_of", to_text("room_type").alias("room_type"))
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("count_if(availability_365 > 0) AS n_available"),
            F.count_if(F.col("price") > min_price).alias("n_premium"),
            F.expr("avg(price) AS avg_price"),
        )
    )


def summarize_weekly_market(
    records: DataFrame, weeks: int = 13, min_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Run ``summarize_market_as_of`` at weekly intervals, ending the day after the last export."""
    last_date = records.selectExpr("cast(max(exported_at) AS date)").first()[0]
    days = (
        [last_date + timedelta(days=1, weeks=-week) for week in range(weeks)]
        if last_date
        else []
    )
    return summarize_market_as_of(build_listing_history(records), days, min_price)
