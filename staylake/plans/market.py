"""Extend the five core queries with city, threshold and month breakdowns and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import is_above, is_valid_price
from staylake.functions.text import month_of_date
from staylake.operators.joins import lookup
from staylake.operators.ranking import exact_quantiles, rank_descending
from staylake.operators.selection import top_per_group
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.scratch import materialize
from staylake.sources.models import Star


def sweep_price_thresholds(
    documents: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Rank neighbourhood and minimum-nights groups by listing count above each price threshold.

    Documents are aggregated once, into price bands. Only the band totals are exploded per threshold.
    """
    sorted_thresholds = sorted({int(threshold) for threshold in thresholds})
    exceeded_count_sql = " + ".join(
        f"cast(price > {threshold} AS int)" for threshold in sorted_thresholds
    )
    bands = (
        documents.where(is_above("price", sorted_thresholds[0]))
        .groupBy(
            "location.neighbourhood",
            "minimum_nights",
            F.expr(f"{exceeded_count_sql} AS passed"),
        )
        .agg(F.expr("count(*) AS listings"), F.expr("sum(price) AS prices"))
    )
    thresholds_sql = (
        f"array({', '.join(f'{threshold}L' for threshold in sorted_thresholds)})"
    )
    groups = (
        bands.selectExpr(
            "*", f"explode(slice({thresholds_sql}, 1, passed)) AS min_price"
        )
        .groupBy("min_price", "neighbourhood", "minimum_nights")
        .agg(
            F.expr("sum(listings) AS total_listings"),
            F.expr("sum(prices) / sum(listings) AS avg_price"),
        )
    )
    return rank_descending(
        materialize(groups), ["min_price"], "total_listings", "popularity_rank"
    )


def top_neighbourhoods_by_city(
    star: Star, k: int = 5, min_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Return each city's top ``k`` neighbourhoods by number of listings above ``min_price``."""
    premium_price = F.when(is_above("price", min_price), F.col("price"))
    neighbourhood_stats = (
        star.joined("location_id")
        .groupBy("city", "neighbourhood")
        .agg(
            F.count(premium_price).alias("total_listings"),
            F.count("*").alias("all_listings"),
            F.avg(premium_price).alias("avg_price"),
        )
        .where("total_listings > 0")
    )
    order_by = [F.desc("total_listings"), "neighbourhood"]
    return top_per_group(neighbourhood_stats, ["city"], order_by, k).selectExpr(
        "city",
        "position",
        "neighbourhood",
        "total_listings",
        "all_listings",
        "total_listings / all_listings AS premium_share",
        "avg_price",
    )


def roll_up_room_types(documents: DataFrame) -> DataFrame:
    """Compute the room type distribution per neighbourhood, per city and overall in one scan."""
    base_counts = documents.groupBy(
        "location.city", "location.neighbourhood", "room_type"
    ).count()
    grouping_sets = [
        ["city", "neighbourhood", "room_type"],
        ["city", "room_type"],
        ["room_type"],
    ]
    level_sql = """
        CASE WHEN grouping(city) = 1 THEN 'all' WHEN grouping(neighbourhood) = 1 THEN 'city'
             ELSE 'neighbourhood' END AS level"""
    room_type_counts = materialize(
        base_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
            F.expr(level_sql), F.expr("sum(count) AS total_bookings")
        )
    )
    area_keys = ["level", "city", "neighbourhood"]
    totals = room_type_counts.groupBy(*area_keys).agg(
        F.expr("sum(total_bookings) AS in_area")
    )
    return lookup(
        room_type_counts, totals, area_keys, "inner", null_safe=True
    ).selectExpr(
        *area_keys, "room_type", "total_bookings", "total_bookings / in_area AS share"
    )


def review_extremes_by_city(star: Star) -> DataFrame:
    """Return each city's most and least reviewed listings, with the number of tied listings."""
    per_review_count = (
        star.joined("location_id", "review_id")
        .groupBy("city", "number_of_reviews")
        .agg(
            F.expr("min(accommodation_id) AS accommodation_id"),
            F.expr("count(DISTINCT accommodation_id) AS n_tied"),
        )
    )
    review_struct = F.struct("number_of_reviews", "accommodation_id", "n_tied")
    per_city = per_review_count.groupBy("city").agg(
        F.max(review_struct).alias("high"), F.min(review_struct).alias("low")
    )
    extremes = per_city.unpivot("city", ["high", "low"], "extreme", "tie")
    return extremes.select("city", "extreme", "tie.*")


def top_hosts_by_city(star: Star, k: int = 5) -> DataFrame:
    """Return each city's top ``k`` hosts by distinct listings, with their share of its total."""
    per_host = materialize(
        star.joined("location_id")
        .groupBy("city", "host_id")
        .agg(F.expr("count(DISTINCT accommodation_id) AS n_listings"))
    )
    top_hosts = top_per_group(per_host, ["city"], [F.desc("n_listings"), "host_id"], k)
    totals = per_host.groupBy("city").sum("n_listings").toDF("its_city", "in_city")
    # A host has at most one row per city, so this join needs no skew handling.
    with_host_names = top_hosts.join(
        star.hosts.select("host_id", "host_name"), "host_id", "left"
    )
    share_sql = "n_listings / in_city AS city_share"
    return with_host_names.join(totals, F.expr("city <=> its_city")).selectExpr(
        "city", "position", "host_id", "host_name", "n_listings", share_sql
    )


def summarize_review_recency(documents: DataFrame) -> DataFrame:
    """Count total and available listings by city and month of last review.

    The month is 'none' if the review date is null or empty and 'invalid' if it is not a valid date.
    """
    date_column = "review.last_review"
    month = F.when(F.expr(f"coalesce({date_column}, '') = ''"), "none").otherwise(
        F.coalesce(month_of_date(date_column), F.lit("invalid"))
    )
    return documents.groupBy("location.city", month.alias("review_month")).agg(
        F.expr("count(*) AS n_listings"),
        F.expr("count_if(availability_365 > 0) AS n_available"),
    )


def find_price_outliers(documents: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find prices over ``iqr_multiplier`` IQRs outside their city and room type's quartiles."""
    group_keys = ["city", "room_type"]
    valid_prices = documents.where(is_valid_price()).select(
        "doc_no", "id", "location.city", "room_type", "price"
    )
    quartiles = exact_quantiles(
        valid_prices, group_keys, "price", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    margin = F.expr("q3 - q1") * float(iqr_multiplier)
    price = F.col("price")
    q1 = F.col("q1")
    q3 = F.col("q3")
    outlier_side = F.when(price > q3 + margin, "high").when(price < q1 - margin, "low")
    with_quartiles = lookup(
        valid_prices, materialize(quartiles), group_keys, "inner", null_safe=True
    )
    return with_quartiles.withColumn("side", outlier_side).where("side IS NOT NULL")
