"""Star schema queries for the five market questions in ``document_questions``.

Two have different semantics here. Question c returns a review dimension row rather than a listing,
and question e ranks hosts by their stored listing count rather than recomputing it per name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import is_above
from staylake.operators.dimensions import replace_nan_with_null
from staylake.operators.joins import lookup
from staylake.plans import tallies
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.sources.models import Star


def popular_neighbourhoods(star: Star, min_price: float = PREMIUM_PRICE) -> DataFrame:
    """Count facts above ``min_price`` per neighbourhood name and minimum stay, highest first."""
    neighbourhood_stats = tallies.aggregate_by_neighbourhood(
        premium_listings(star, min_price)
    )
    return neighbourhood_stats.orderBy(
        F.desc("total_listings"), "neighbourhood", "minimum_nights"
    )


def premium_listings(star: Star, min_price: float = PREMIUM_PRICE) -> DataFrame:
    """Return neighbourhood, minimum stay and price of facts strictly above ``min_price``.

    Facts without a matching location are excluded.
    """
    premium = star.facts.where(is_above("price", min_price))
    neighbourhoods = star.locations.select("location_id", "neighbourhood")
    joined_df = lookup(premium, neighbourhoods, ["location_id"], "inner")
    return joined_df.select("neighbourhood", "minimum_nights", "price")


def room_types(facts: DataFrame) -> DataFrame:
    """Count facts per room type, most frequent first."""
    return tallies.per_room_type(facts).orderBy(F.desc("total_bookings"), "room_type")


def most_reviewed(reviews: DataFrame) -> DataFrame:
    """Return the review dimension row with the most reviews, breaking ties by lowest key."""
    return replace_nan_with_null(
        reviews.orderBy(F.desc("number_of_reviews"), "review_id").limit(1)
    )


def least_reviewed(reviews: DataFrame) -> DataFrame:
    """Return the review dimension row with the fewest reviews, breaking ties by lowest key."""
    return replace_nan_with_null(
        reviews.orderBy("number_of_reviews", "review_id").limit(1)
    )


def get_available_listings(facts: DataFrame) -> DataFrame:
    """Return id, name, availability and price of listings available at least one day, unsorted."""
    available_df = facts.where("availability_365 > 0")
    return replace_nan_with_null(
        available_df.select("accommodation_id", "name", "availability_365", "price")
    )


def available(facts: DataFrame) -> DataFrame:
    """Return all listings available at least one day, most available first."""
    # Facts have no unique key. The last sort key spreads duplicates across partitions to limit skew.
    available_df = get_available_listings(facts).withColumn(
        "_origin", F.spark_partition_id()
    )
    return available_df.orderBy(
        F.desc("availability_365"), "accommodation_id", "_origin"
    ).drop("_origin")


def active_hosts(hosts: DataFrame) -> DataFrame:
    """Rank all hosts by their stored listing count, highest first."""
    count_col = "calculated_host_listings_count"
    return hosts.orderBy(F.desc(count_col), "host_id").select("host_name", count_col)


def run_sql(
    star: Star, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run Spark SQL against the star schema, with optional ``:name`` parameters.

    The tables are registered as temporary views under their stored names and under the aliases
    ``accommodation``, ``host``, ``location`` and ``reviews``.
    """
    views = {
        ("fact_accommodation", "accommodation"): star.facts,
        ("dim_host", "host"): star.hosts,
        ("dim_location", "location"): star.locations,
        ("dim_reviews", "reviews"): star.reviews,
    }
    for names, table in views.items():
        for name in names:
            table.createOrReplaceTempView(name)
    return star.facts.sparkSession.sql(statement, dict(parameters or {}))
