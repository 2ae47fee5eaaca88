"""Reports on all five questions for the collection, the star schema, and a comparison of both."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staylake.operators.selection import head
from staylake.plans import document_questions, star_questions, tallies
from staylake.plans.document_load import load_staged_documents
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.plans.prepared import PreparedCollection
from staylake.plans.star_load import load_staged_star
from staylake.plans.validation import stage_records
from staylake.session import run_concurrently
from staylake.sources.models import CollectionStore, Star, StarStore

_LAYOUTS = (
    "by_price",
    "by_reviews",
    "by_availability",
    "room_types",
    "host_names",
    "extremes",
)
_REPORT_COLUMN_TYPES = {
    "label": "string",
    "minimum_nights": "bigint",
    "amount": "bigint",
    "price": "double",
}
_HOST_COUNT = "calculated_host_listings_count"


def document_report(
    store: CollectionStore, min_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Refresh the required layouts and return the first row of each question's answer."""
    prepared = PreparedCollection(store).prepare(*_LAYOUTS)
    extremes = prepared.extremes()
    has_max_availability = F.col("availability_365") == extremes.most_open_days
    answers = _get_document_answers(prepared, extremes, min_price, has_max_availability)
    sections = (
        _build_report_section(question, df, 1, df.columns)
        for question, df in answers.items()
    )
    report = reduce(DataFrame.union, sections).drop("position")
    return report.withColumn(
        "minimum_nights", F.expr("if(question = 'a', minimum_nights, NULL)")
    )


def get_full_answers(
    prepared: PreparedCollection,
    neighbourhood: str,
    nights: tuple[int, int],
    min_price: float = PREMIUM_PRICE,
) -> DataFrame:
    """Return all rows of each question's answer and of a stay 'lookup', in report format."""
    answers = _get_document_answers(
        prepared, prepared.extremes(), min_price, F.lit(True)
    )
    stays = prepared.find_stays(neighbourhood, nights)
    answers["lookup"] = _format_listings(stays, "availability_365")
    for question in ("c_high", "c_low"):
        answers[question] = answers[question].orderBy("id", "doc_no").limit(1)
    sections = (df.withColumn("question", F.lit(name)) for name, df in answers.items())
    report = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)
    return report.select(
        "question", "label", "minimum_nights", "doc_no", "id", "amount", "price"
    )


def star_report(
    star: Star, rows: int = 5, min_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Return the top ``rows`` rows per question; question c has one each for the max and min."""
    premium = star_questions.premium_listings(star, min_price)
    reviews = _to_report_columns(
        star.reviews, "review_id", label="review_id", amount="number_of_reviews"
    )
    available_df = _to_report_columns(
        star_questions.get_available_listings(star.facts),
        label="accommodation_id",
        amount="availability_365",
        price="price",
    )
    hosts = _to_report_columns(
        star.hosts, "host_id", label="host_name", amount=_HOST_COUNT
    )
    sections = [
        _build_report_section("a", _format_neighbourhood_stats(premium), rows),
        _build_report_section("b", _format_room_type_counts(star.facts), rows),
        _build_report_section("c_high", reviews, 1, ["review_id"]),
        _build_report_section("c_low", reviews, 1, ["review_id"], lowest_first=True),
        _build_report_section("d", available_df, rows),
        _build_report_section("e", hosts, rows, ["host_id"]),
    ]
    return reduce(DataFrame.union, sections)


def load_and_compare(
    exports: DataFrame, collection: CollectionStore, star: StarStore
) -> DataFrame:
    """Parse the exports once, load them into both models and compare the models' answers.

    Each store's ``files`` table records which exports it rejected.
    """
    staged = stage_records(exports)
    run_concurrently(
        star.spark,
        partial(load_staged_documents, staged, collection),
        partial(load_staged_star, staged, star),
    )
    return compare_answers(collection.documents.read(), star.read())


def compare_answers(documents: DataFrame, star: Star) -> DataFrame:
    """Reconcile both models' metrics per question and group, flagging whether they match."""
    document_metrics = _compute_model_metrics(
        listings=documents,
        premium=document_questions.get_premium_listings(documents),
        reviews=documents.select("review.number_of_reviews"),
        hosts=tallies.per_host_name(documents),
    )
    star_metrics = _compute_model_metrics(
        star.facts, star_questions.premium_listings(star), star.reviews, star.hosts
    )
    return (
        document_metrics.withColumnRenamed("amount", "doc_value")
        .unionByName(
            star_metrics.withColumnRenamed("amount", "star_value"),
            allowMissingColumns=True,
        )
        .groupBy("question", "label", "minimum_nights")
        .agg(
            F.sum("doc_value").alias("doc_value"),
            F.sum("star_value").alias("star_value"),
        )
        .selectExpr("*", "coalesce(doc_value = star_value, false) AS agree")
    )


def _get_document_answers(
    prepared: PreparedCollection,
    extremes: Row,
    min_price: float,
    availability_filter: Column,
) -> dict[str, DataFrame]:
    """Return each question's rows with tiebreaker columns first. Question c keeps all ties."""
    premium = document_questions.get_premium_listings(
        prepared.read("by_price"), min_price
    )
    available_df = (
        prepared.read("by_availability")
        .where("availability_365 > 0")
        .where(availability_filter)
    )
    review_count_col = "review.number_of_reviews"
    return {
        "a": _format_neighbourhood_stats(premium),
        "b": _to_report_columns(
            prepared.room_types(), label="room_type", amount="total_bookings"
        ),
        "c_high": _format_listings(
            prepared.with_reviews(extremes.most_reviews), review_count_col
        ),
        "c_low": _format_listings(
            prepared.with_reviews(extremes.fewest_reviews), review_count_col
        ),
        "d": _format_listings(available_df, "availability_365"),
        "e": _to_report_columns(
            prepared.active_hosts(), label="host_name", amount=_HOST_COUNT
        ),
    }


def _format_listings(documents: DataFrame, amount_col: str) -> DataFrame:
    column_exprs = {
        "label": "name",
        "minimum_nights": "minimum_nights",
        "price": "price",
    }
    return _to_report_columns(
        documents, "id", "doc_no", amount=amount_col, **column_exprs
    )


def _compute_model_metrics(
    listings: DataFrame, premium: DataFrame, reviews: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Compute one model's metrics as amounts that can be summed per question and group."""
    extremes = reviews.selectExpr(
        "max(number_of_reviews) AS high", "min(number_of_reviews) AS low"
    )
    available_df = listings.where("availability_365 > 0")
    metrics = {
        "a": _format_neighbourhood_stats(premium),
        "b": _format_room_type_counts(listings),
        "c": _to_report_columns(
            extremes.unpivot([], None, "end", "n"), label="end", amount="n"
        ),
        "d": _to_report_columns(available_df, label="'available'", amount="1"),
        "e": _to_report_columns(hosts, label="host_name", amount=_HOST_COUNT),
    }
    sections = (
        df.withColumn("question", F.lit(question)) for question, df in metrics.items()
    )
    return reduce(DataFrame.union, sections).where("amount IS NOT NULL").drop("price")


def _to_report_columns(df: DataFrame, *keep: str, **column_exprs: str) -> DataFrame:
    """Select ``keep`` and the report columns, filling unmapped report columns with null."""
    typed_df = df.selectExpr(
        *keep,
        *(
            f"cast({column_exprs.get(c, 'NULL')} AS {data_type}) AS {c}"
            for c, data_type in _REPORT_COLUMN_TYPES.items()
        ),
    )
    return typed_df.withColumn("price", F.expr("nanvl(price, NULL)"))


def _format_room_type_counts(listings: DataFrame) -> DataFrame:
    return _to_report_columns(
        tallies.per_room_type(listings), label="room_type", amount="total_bookings"
    )


def _format_neighbourhood_stats(premium: DataFrame) -> DataFrame:
    return _to_report_columns(
        tallies.aggregate_by_neighbourhood(premium),
        label="neighbourhood",
        minimum_nights="minimum_nights",
        amount="total_listings",
        price="avg_price",
    )


def _build_report_section(
    question: str,
    df: DataFrame,
    rows: int,
    tiebreakers: Sequence[str] = ("label", "minimum_nights", "price"),
    lowest_first: bool = False,
) -> DataFrame:
    # Bitwise NOT reverses the order of integers and, unlike negation, can't overflow.
    sort_key = F.expr("amount" if lowest_first else "~amount")
    top_rows = head(df, [sort_key, *tiebreakers], rows)
    return top_rows.selectExpr(
        f"'{question}' AS question", "position", *_REPORT_COLUMN_TYPES
    )
