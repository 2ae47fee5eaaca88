"""Incrementally maintained layouts that reduce the data scanned by queries on the collection."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staylake.operators.numbering import number_rows
from staylake.plans import document_questions, tallies
from staylake.plans.document_load import DOCUMENTS_PER_FILE, next_doc_no
from staylake.plans.document_questions import AVAILABILITY_FIELDS, PREMIUM_PRICE
from staylake.session import run_concurrently
from staylake.sources.clustered import cluster_by_range
from staylake.sources.models import CollectionStore
from staylake.sources.table import Table

_REVIEW_COUNT = "review.number_of_reviews"
_HOST_COUNT = "calculated_host_listings_count"
_MIN_MAX_AGGREGATES = {
    "most_reviews": ("max", _REVIEW_COUNT),
    "fewest_reviews": ("min", _REVIEW_COUNT),
    "most_open_days": ("max", "availability_365"),
}


class Layout(NamedTuple):
    """A transformation applied to each batch of documents, and the sort keys of its output."""

    of: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()


def _sorted_layout(sort_keys: Sequence[str], *fields: str) -> Layout:
    return Layout(lambda documents: documents.select(*fields), sort_keys)


def _aggregate_min_max(documents: DataFrame) -> DataFrame:
    agg_exprs = (
        f"{function}({field}) AS {name}"
        for name, (function, field) in _MIN_MAX_AGGREGATES.items()
    )
    return documents.selectExpr(*agg_exprs)


# Sorted copies for selective queries, and pre-aggregates for queries over all documents.
LAYOUTS = {
    "by_price": _sorted_layout(
        ["price"], "doc_no", "id", "price", "location", "minimum_nights"
    ),
    "by_place": _sorted_layout(
        ["location.neighbourhood", "minimum_nights", "doc_no"], "*"
    ),
    "by_reviews": _sorted_layout([_REVIEW_COUNT, "id"], "*"),
    "by_availability": _sorted_layout(["-availability_365", "price"], "*"),
    "by_nights": _sorted_layout(["minimum_nights"], "doc_no", "id", "minimum_nights"),
    "by_room_type": _sorted_layout(["room_type"], "doc_no", "id", "room_type"),
    "by_host_name": _sorted_layout(["host.host_name"], "doc_no", "id", "host"),
    "room_types": Layout(tallies.per_room_type),
    "host_names": Layout(tallies.per_host_name),
    "extremes": Layout(_aggregate_min_max),
}
_LAYOUT_BY_SORT_KEY = {
    keys[0].removeprefix("-"): name for name, (_, keys) in LAYOUTS.items() if keys
}


class PreparedCollection:
    """Maintains and queries the ``LAYOUTS`` stored in a collection's folder.

    Each layout batch covers the documents appended since the previous batch. Queries are
    read-only: documents that a layout doesn't cover yet are read from the collection, so results
    always reflect the whole collection.
    """

    def __init__(self, store: CollectionStore):
        self.store = store
        self._table = cache(self._open_table)

    def prepare(self, *names: str) -> PreparedCollection:
        """Incrementally refresh the named layouts (default: all), sorting only new documents."""
        refresh_tasks = (partial(self._catch_up, name) for name in names or LAYOUTS)
        run_concurrently(self.store.spark, *refresh_tasks)
        return self

    def append(self, documents: DataFrame, order_by: str) -> DataFrame:
        """Append documents, continuing ``doc_no`` by ``order_by``, and refresh existing layouts."""
        collection = self.store.documents
        numbered_df = number_rows(
            documents, [order_by], "doc_no", next_doc_no(collection)
        )
        appended_df = collection.append(numbered_df, rows_per_file=DOCUMENTS_PER_FILE)
        if existing_layouts := [
            name for name in LAYOUTS if self._table(name).batches()
        ]:
            self.prepare(*existing_layouts)
        return appended_df

    def read(self, name: str) -> DataFrame:
        """Read a layout of the whole collection. Counts are per batch and must still be summed."""
        table = self._table(name)
        valid_batches, pending_folders, _ = self._coverage(table)
        stored_df = table.read_batches(*valid_batches)
        return (
            stored_df.union(self._build(name, pending_folders))
            if pending_folders
            else stored_df
        )

    def find(self, field: str, low: object, high: object) -> DataFrame:
        """Return ``doc_no``, ``id`` and ``field`` where the field is within an inclusive range."""
        matched_df = self.read(_LAYOUT_BY_SORT_KEY[field]).where(
            F.col(field).between(low, high)
        )
        return matched_df.select("doc_no", "id", field)

    def find_stays(self, neighbourhood: str, nights: tuple[int, int]) -> DataFrame:
        """Return the documents in a neighbourhood whose minimum stay is within ``nights``."""
        return document_questions.find_stays(
            self.read("by_place"), neighbourhood, nights
        )

    def popular_neighbourhoods(self, min_price: float = PREMIUM_PRICE) -> DataFrame:
        """Rank neighbourhoods (question a), reading only documents above ``min_price``."""
        return document_questions.popular_neighbourhoods(
            self.read("by_price"), min_price
        )

    def room_types(self) -> DataFrame:
        """Rank room types (question b) using pre-aggregated counts."""
        return self._ranking("room_types", "room_type", "total_bookings")

    def active_hosts(self) -> DataFrame:
        """Rank host names (question e) using pre-aggregated counts."""
        return self._ranking("host_names", "host_name", _HOST_COUNT)

    def most_reviewed(self) -> DataFrame:
        """Answer question c, reading only documents with the maximum review count."""
        return document_questions.most_reviewed(
            self.with_reviews(self.extremes().most_reviews)
        )

    def least_reviewed(self) -> DataFrame:
        """Answer question c, reading only documents with the minimum review count."""
        return document_questions.least_reviewed(
            self.with_reviews(self.extremes().fewest_reviews)
        )

    def available(self, fields: Sequence[str] = AVAILABILITY_FIELDS) -> DataFrame:
        """Return available listings (question d) without scanning unavailable ones."""
        return document_questions.available(self.read("by_availability"), fields)

    def extremes(self) -> Row:
        """Return ``most_reviews``, ``fewest_reviews`` and ``most_open_days``; null if no data."""
        agg_exprs = (
            f"{function}({name}) AS {name}"
            for name, (function, _) in _MIN_MAX_AGGREGATES.items()
        )
        return self.read("extremes").selectExpr(*agg_exprs).first()

    def with_reviews(self, count: int | None) -> DataFrame:
        """Return the documents with exactly ``count`` reviews."""
        return self.read("by_reviews").where(F.col(_REVIEW_COUNT) == count)

    def _ranking(self, name: str, group_col: str, count: str) -> DataFrame:
        totals = self.read(name).groupBy(group_col).agg(F.sum(count).alias(count))
        return totals.orderBy(F.desc(count), group_col)

    def _catch_up(self, name: str) -> None:
        table = self._table(name)
        _, pending_folders, batch = self._coverage(table)
        if pending_folders:
            layout_df = self._build(name, pending_folders)
            sort_keys = LAYOUTS[name].keys
            table.append(
                cluster_by_range(layout_df, sort_keys) if sort_keys else layout_df,
                batch,
            )

    def _coverage(self, table: Table) -> tuple[list[str], list[str], str]:
        """Return a layout's valid batch names, its pending folders, and the next batch name.

        A batch name is a chained digest of the collection's folders up to the last one it covers.
        Replacing the collection therefore invalidates all previous batch names.
        """
        folders = self.store.documents.folders()
        written_batches = set(table.batch_names())
        batch_names = list(accumulate(folders, _chained_digest, initial=""))
        n_covered = max(
            (
                count
                for count, name in enumerate(batch_names)
                if name in written_batches
            ),
            default=0,
        )
        return batch_names[: n_covered + 1], folders[n_covered:], batch_names[-1]

    def _build(self, name: str, folders: list[str]) -> DataFrame:
        return LAYOUTS[name].of(self.store.documents.scan(folders))

    def _open_table(self, name: str) -> Table:
        schema = self._build(name, []).schema.toNullable()
        return Table(self.store.spark, f"{self.store.path}/layouts/{name}", schema)


def _chained_digest(before: str, folder: str) -> str:
    return hashlib.sha256(f"{before} {folder}".encode()).hexdigest()[:32]
