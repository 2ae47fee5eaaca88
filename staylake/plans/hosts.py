"""Sync the host table with an export and audit the host data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import to_text
from staylake.functions.ordering import recency_key
from staylake.functions.predicates import all_not_null
from staylake.operators.dimensions import find_rows_to_insert
from staylake.schemas import HOST_VALUES, LONG, TEXT
from staylake.sources.models import Star
from staylake.sources.table import Table

_HOST_COUNT = "calculated_host_listings_count"


def host_records(records: DataFrame) -> DataFrame:
    """Select the host columns from records with a non-null host id and listing count."""
    return records.where(all_not_null(["host_id", _HOST_COUNT])).select(
        "src_order",
        "exported_at",
        "host_id",
        to_text("host_name").alias("host_name"),
        _HOST_COUNT,
    )


def merge_hosts(
    records: DataFrame,
    hosts: Table,
    batch: str | None = None,
    existing_ids: DataFrame | None = None,
) -> DataFrame:
    """Insert new hosts using each host's first record, and return the inserted rows.

    If there are none, only an empty batch is written. To skip reading the table, pass the
    records' host ids that are already stored as ``existing_ids``.
    """
    candidates = host_records(records).selectExpr(
        "host_id", *HOST_VALUES, "src_order AS first_src_order"
    )
    stored = hosts.read() if existing_ids is None else existing_ids
    new_hosts = find_rows_to_insert(candidates, stored, "host_id", "first_src_order")
    return with_lineage(hosts).append(new_hosts, batch)


def with_lineage(hosts: Table) -> Table:
    """Extend the host table with ``first_src_order``, the source record used by ``merge_hosts``."""
    return hosts.widened(first_src_order=LONG)


def upsert_hosts(records: DataFrame, hosts: Table) -> DataFrame:
    """Upsert each host from its latest record. Returns the new table with an ``action`` column."""
    latest = (
        host_records(records)
        .groupBy("host_id")
        .agg(F.max_by(F.struct(*HOST_VALUES), recency_key()).alias("latest"))
    )
    stored = hosts.read().select("host_id", F.struct(*HOST_VALUES).alias("stored"))
    merged = stored.join(latest, "host_id", "full").selectExpr(
        "host_id",
        *(f"coalesce(latest, stored).{name} AS {name}" for name in HOST_VALUES),
        """CASE WHEN stored IS NULL THEN 'inserted' WHEN latest != stored THEN 'updated'
                ELSE 'unchanged' END AS action""",
    )
    return hosts.widened(action=TEXT).replace(merged)


def find_host_conflicts(records: DataFrame) -> DataFrame:
    """Find hosts with conflicting names or counts, and the values kept from their first record."""
    host_versions = (
        host_records(records)
        .groupBy("host_id", *HOST_VALUES)
        .agg(F.expr("min(src_order) AS first_seen"), F.expr("count(*) AS n"))
    )
    per_host = host_versions.groupBy("host_id").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("count(DISTINCT host_name) AS n_names"),
        F.expr(f"count(DISTINCT {_HOST_COUNT}) AS n_counts"),
        F.expr(f"min_by(struct(host_name, {_HOST_COUNT}, n), first_seen) AS kept"),
    )
    return per_host.where("n_rows > kept.n").selectExpr(
        "host_id",
        "n_rows",
        "n_names",
        "n_counts",
        "kept.host_name AS kept_name",
        f"kept.{_HOST_COUNT} AS kept_count",
        "n_rows - kept.n AS n_overruled",
    )


def audit_host_counts(star: Star) -> DataFrame:
    """Compare each host's stored listing count with its actual number of distinct listings."""
    actual_counts = (
        star.joined("location_id", how="left")
        .groupBy("host_id")
        .agg(
            F.expr("count(DISTINCT accommodation_id) AS listings"),
            F.expr("count(DISTINCT city) AS cities"),
        )
    )
    return star.hosts.join(actual_counts, "host_id", "full").selectExpr(
        "host_id",
        f"{_HOST_COUNT} AS stored_count",
        "coalesce(listings, 0) AS n_listings",
        "coalesce(cities, 0) AS n_cities",
        f"""CASE WHEN {_HOST_COUNT} IS NULL THEN 'unknown_host'
                 WHEN listings IS NULL THEN 'no_listings'
                 WHEN {_HOST_COUNT} = listings THEN 'match'
                 WHEN {_HOST_COUNT} > listings THEN 'stored_higher'
                 ELSE 'stored_lower' END AS status""",
    )


def find_shared_host_names(star: Star) -> DataFrame:
    """Find names shared by multiple hosts, with listing counts for each name and its top host."""
    per_host = star.hosts.join(star.facts.groupBy("host_id").count(), "host_id", "left")
    return (
        per_host.selectExpr("host_name", "host_id", "coalesce(count, 0) AS listings")
        .groupBy("host_name")
        .agg(
            F.expr("count(*) AS n_hosts"),
            F.expr("sum(listings) AS n_listings"),
            F.expr("min(struct(-listings, host_id)).host_id AS top_host_id"),
            F.expr("max(listings) AS top_host_listings"),
        )
        .where("n_hosts > 1")
    )
