"""Entity resolution for related host accounts and relisted properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import all_not_null, has_coordinates
from staylake.functions.text import ascii_lower
from staylake.operators.components import with_component
from staylake.operators.joins import lookup
from staylake.operators.selection import last_per_key
from staylake.operators.similar_text import find_near_duplicate_edges
from staylake.scratch import materialize

_BLOCKING_KEYS = ["host_id", "latitude", "longitude"]


def link_hosts(records: DataFrame) -> DataFrame:
    """Group hosts into connected components based on shared listings.

    Each host of a listing is linked only to that listing's lowest host id, to avoid pairwise edges.
    """
    listing_hosts = records.where(all_not_null(["id", "host_id"])).select(
        "id", "host_id"
    )
    listing_hosts = materialize(listing_hosts.distinct())
    shared_listings = (
        listing_hosts.groupBy("id")
        .agg(F.expr("min(host_id) AS lowest"), F.expr("count(*) AS holders"))
        .where("holders > 1")
    )
    # Count each listing once, under its lowest host id; all its hosts are in the same component.
    links = materialize(
        lookup(listing_hosts, shared_listings, ["id"])
        .groupBy("host_id", F.expr("coalesce(lowest, host_id) AS lowest"))
        .count()
    )
    hosts = links.groupBy("host_id").agg(
        F.expr("sum(if(host_id = lowest, count, 0)) AS listings")
    )
    edges = links.selectExpr("lowest AS a", "host_id AS b")
    components = materialize(with_component(hosts, "host_id", edges, "group_id"))
    totals = components.groupBy("group_id").agg(
        F.expr("count(*) AS group_hosts"), F.expr("sum(listings) AS group_listings")
    )
    return lookup(components.drop("listings"), totals, ["group_id"], "inner")


def find_relisted_groups(records: DataFrame) -> DataFrame:
    """Group listings with the same host and coordinates by near-duplicate name.

    Names within an edit distance of two are linked transitively. Identical names are first
    deduplicated into one node, so they add no comparisons.
    """
    listing_records = records.where("id IS NOT NULL").select(
        "id", "src_order", "name", *_BLOCKING_KEYS
    )
    latest = last_per_key(listing_records, ["id"], "src_order")
    valid = latest.where(all_not_null(["host_id", "name"]) & has_coordinates())
    listings = materialize(
        valid.select("id", *_BLOCKING_KEYS, ascii_lower("name").alias("text"))
    )

    # Most blocks contain a single listing, so drop those before comparing names.
    blocks = listings.groupBy(*_BLOCKING_KEYS).agg(
        F.expr("min(id) AS block"), F.expr("count(*) AS n")
    )
    candidates = lookup(listings, blocks.where("n > 1"), _BLOCKING_KEYS, "inner")
    candidates = materialize(candidates.select("id", "block", "text"))
    name_nodes = materialize(
        candidates.groupBy("block", "text").agg(
            F.expr("min(id) AS node"), F.expr("count(*) AS n")
        )
    )

    edges = find_near_duplicate_edges(name_nodes.drop("n"))
    components = materialize(with_component(name_nodes, "node", edges, "group_id"))
    group_sizes = (
        components.groupBy("group_id")
        .agg(F.expr("sum(n) AS group_size"))
        .where("group_size > 1")
    )
    members = materialize(lookup(components, group_sizes, ["group_id"], "inner"))
    return lookup(candidates, members, ["block", "text"], "inner").select(
        "id", "group_id", "group_size"
    )
