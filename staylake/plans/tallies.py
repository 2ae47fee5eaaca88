"""Shared aggregations for the questions, left unsorted so that reports can avoid a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Return listing count and mean price per neighbourhood name and minimum stay, across cities."""
    return listings.groupBy("neighbourhood", "minimum_nights").agg(
        F.count("*").alias("total_listings"), F.avg("price").alias("avg_price")
    )


def per_room_type(listings: DataFrame) -> DataFrame:
    """Count listings per room type. The data has no bookings, so listings serve as a proxy."""
    return listings.groupBy("room_type").agg(F.count("*").alias("total_bookings"))


def per_host_name(documents: DataFrame) -> DataFrame:
    """Recompute ``calculated_host_listings_count`` by counting documents per host name."""
    listing_count = F.count("*").alias("calculated_host_listings_count")
    return documents.groupBy("host.host_name").agg(listing_count)
