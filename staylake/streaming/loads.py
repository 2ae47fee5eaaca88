"""Run the batch loads on each micro-batch of a stream, at a cost proportional to its size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylake.plans import document_load, hosts, star_load
from staylake.plans.cleaning import clean_for_tables
from staylake.sources.models import CollectionStore, Star, StarStore
from staylake.sources.table import Table
from staylake.streaming.job import StreamJob
from staylake.streaming.state import multiplex_streams, demultiplex_batch
from staylake.streaming.stored_rows import (
    Lookup,
    resolve_lookup_rows,
    stream_lookup_matches,
)


class LoadDocuments(StreamJob):
    """Load CSV exports as they arrive. Rejected files are logged in the store and don't fail the job."""

    def __init__(self, path: str, collection: CollectionStore):
        super().__init__(
            collection.spark, path, collection.documents.widened("file_id", "record_no")
        )
        self.collection = collection

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        document_load.load_documents(batch_df, self.collection, batch_name)


class LoadStar(StreamJob):
    """Load ordered records into a star schema. Location and review surrogate keys never change."""

    needs_order = True

    def __init__(self, path: str, star: StarStore):
        super().__init__(star.spark, path, star.facts)
        self.star = star
        self.lookups = (
            Lookup(star.facts, ["accommodation_id"]),
            Lookup(star.hosts, ["host_id"]),
            Lookup(star.locations, star.locations.values),
            Lookup(star.reviews, star.reviews.values),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return multiplex_streams(
            stream, stream_lookup_matches(clean_for_tables(stream), self.lookups)
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        records, matches = demultiplex_batch(batch_df)
        # The job's own writes also trigger a batch, which has no records and must write nothing.
        if not records.isEmpty():
            star_load.complete_pending_loads(self.star)
            existing = Star(*resolve_lookup_rows(matches, self.lookups))
            star_load.load_records(
                records, self.star, batch_name, reuse_keys=True, known=existing
            )

    def result(self) -> DataFrame:
        """Return the facts joined to all dimensions."""
        return self.star.read().joined()


class MergeHosts(StreamJob):
    """Insert each new host from its first record. Existing hosts are never updated."""

    needs_order = True

    def __init__(self, path: str, table: Table):
        super().__init__(table.spark, path, hosts.with_lineage(table))
        self.lookup = Lookup(table, ["host_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        host_records = hosts.host_records(stream)
        return multiplex_streams(
            host_records, stream_lookup_matches(host_records, [self.lookup])
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        host_records, matches = demultiplex_batch(batch_df)
        if not host_records.isEmpty():
            hosts.merge_hosts(
                host_records,
                self.lookup.table,
                batch_name,
                *resolve_lookup_rows(matches, [self.lookup]),
            )
