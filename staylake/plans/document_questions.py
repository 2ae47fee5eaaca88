"""Queries that answer the five market questions from the document collection.

a. Where are the expensive listings? b. Which room types are most common? c. Which listings have
the most and the fewest reviews? d. Which listings can be booked? e. Who hosts the most listings?

Documents are not deduplicated, so a listing that was loaded twice is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import is_above
from staylake.operators.nesting import flatten, project
from staylake.plans import tallies
from staylake.schemas import DOCUMENT

PREMIUM_PRICE = 300
AVAILABILITY_FIELDS = ("name", "availability_365", "price")

_REVIEWS = "review.number_of_reviews"


def popular_neighbourhoods(
    documents: DataFrame, min_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Count listings above ``min_price`` by neighbourhood name and minimum stay, largest first."""
    groups = tallies.aggregate_by_neighbourhood(
        get_premium_listings(documents, min_price)
    )
    return groups.orderBy(F.desc("total_listings"), "neighbourhood", "minimum_nights")


def get_premium_listings(
    documents: DataFrame, min_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Return neighbourhood, minimum stay and price for documents strictly above ``min_price``."""
    premium = documents.where(is_above("price", min_price))
    return premium.select("location.neighbourhood", "minimum_nights", "price")


def room_types(documents: DataFrame) -> DataFrame:
    """Count listings per room type, most common first."""
    return tallies.per_room_type(documents).orderBy(
        F.desc("total_bookings"), "room_type"
    )


def most_reviewed(documents: DataFrame) -> DataFrame:
    """Return the flattened document with the most reviews, breaking ties by lowest id."""
    return _get_first_by_review_count(documents, F.desc(_REVIEWS))


def least_reviewed(documents: DataFrame) -> DataFrame:
    """Return the flattened document with the fewest reviews, breaking ties by lowest id."""
    return _get_first_by_review_count(documents, F.asc(_REVIEWS))


def available(
    documents: DataFrame, fields: Sequence[str] = AVAILABILITY_FIELDS
) -> DataFrame:
    """Return all listings available for at least one day, highest availability first."""
    return find_available(
        documents.orderBy(F.desc("availability_365"), "id", "doc_no"), fields
    )


def find_available(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the given field paths from available listings, unsorted; unknown paths are ignored."""
    return project(
        documents.where("availability_365 > 0").select(*DOCUMENT.names), fields
    )


def find_stays(
    documents: DataFrame, neighbourhood: str, nights: tuple[int, int]
) -> DataFrame:
    """Return a neighbourhood's documents with a minimum stay in the inclusive ``nights`` range."""
    in_neighbourhood = F.col("location.neighbourhood") == neighbourhood
    return documents.where(in_neighbourhood & F.col("minimum_nights").between(*nights))


def active_hosts(documents: DataFrame) -> DataFrame:
    """Rank host names by document count.

    Documents have no host id, so hosts with the same name are grouped together.
    """
    host_counts = tallies.per_host_name(documents)
    return host_counts.orderBy(F.desc("calculated_host_listings_count"), "host_name")


def _get_first_by_review_count(documents: DataFrame, order_by: Column) -> DataFrame:
    first = (
        documents.where(f"{_REVIEWS} IS NOT NULL")
        .orderBy(order_by, "id", "doc_no")
        .limit(1)
    )
    return flatten(first.select(*DOCUMENT.names))
