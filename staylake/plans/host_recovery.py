"""Recover the host id, which the document model does not store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import MISSING_TEXT
from staylake.operators.dimensions import replace_nan_with_null
from staylake.operators.joins import lookup
from staylake.operators.nesting import flatten
from staylake.operators.selection import last_per_key
from staylake.scratch import materialize
from staylake.sources.models import Star

_HOST_COUNT = "calculated_host_listings_count"

# Column sets used to match a document to a star schema listing, most selective first.
MATCH_KEYS = {
    "spot_and_title": ("latitude", "longitude", "name"),
    "name_and_spot": ("host_name", "latitude", "longitude"),
    "name_and_title": ("host_name", "city", "name"),
    "name_city_and_count": ("host_name", "city", _HOST_COUNT),
    "name_and_city": ("host_name", "city"),
    "name_and_count": ("host_name", _HOST_COUNT),
    "name": ("host_name",),
}

# Confidence is estimated by matched keys, host size and the document's reported listing count.
_CONFIDENCE_GROUP_COLUMNS = ["clues", "host_size", "stated"]


def recover_document_hosts(
    documents: DataFrame, star: Star, min_confidence: float = 0.7
) -> DataFrame:
    """Return ``doc_no, id, host_id, matched_by, confidence`` for every document.

    A listing with exactly one host in the star schema is assigned that host. Otherwise, a match
    key yields a candidate only if it identifies a single host, so hosts that share a name are not
    conflated. The same keys are evaluated on documents with a known host, excluding their own
    listing, and ``confidence`` is the precision of comparable candidates there. Many hosts are
    absent from the star schema, so a document without a confident candidate stays 'unmatched'.
    """
    listing_hosts = star.facts.groupBy("accommodation_id").agg(
        F.expr("if(min(host_id) = max(host_id), min(host_id), NULL) AS holder")
    )
    listings = flatten(documents).selectExpr(
        "*", "cast(id AS string) AS accommodation_id"
    )
    listings = materialize(lookup(listings, listing_hosts, ["accommodation_id"]))

    candidates = materialize(_find_candidate_hosts(listings, _build_host_lookup(star)))
    scored = lookup(
        candidates.where("holder IS NULL"),
        _estimate_match_confidence(candidates),
        _CONFIDENCE_GROUP_COLUMNS,
        "inner",
    )
    confident_matches = scored.where(F.col("confidence") >= min_confidence)
    best_matches = last_per_key(
        confident_matches.select("doc_no", "host_id", "best_clue", "confidence"),
        ["doc_no"],
        F.expr("struct(confidence, -best_clue)"),
    )
    match_key_name_sql = f"get(array{tuple(MATCH_KEYS)}, best_clue)"
    return listings.join(best_matches, "doc_no", "left").selectExpr(
        "doc_no",
        "id",
        "coalesce(holder, host_id) AS host_id",
        f"if(holder IS NULL, coalesce({match_key_name_sql}, 'unmatched'), 'listing_id') AS matched_by",
        "if(holder IS NULL, confidence, 1D) AS confidence",
    )


def _explode_match_keys(listings: DataFrame, *select_exprs: str) -> DataFrame:
    """Return one row per listing and fully populated match key, ignoring case and padding."""
    text_columns = ("name", "host_name", "city")
    normalized = listings.withColumns(
        {
            **{
                name: F.expr(f"nullif(lower(trim({name})), '{MISSING_TEXT}')")
                for name in text_columns
            },
            # Sources use (0, 0) as a placeholder for unknown coordinates.
            "latitude": F.expr("if(latitude = 0 AND longitude = 0, NULL, latitude)"),
        }
    )

    def build_hash_sql(fields: Sequence[str]) -> str:
        any_null_sql = " OR ".join(f"{field} IS NULL" for field in fields)
        return f"if({any_null_sql}, NULL, xxhash64({', '.join(fields)}))"

    hashes_sql = ", ".join(build_hash_sql(fields) for fields in MATCH_KEYS.values())
    match_keys = normalized.selectExpr(
        *select_exprs, f"posexplode(array({hashes_sql})) AS (clue, value)"
    )
    return match_keys.where("value IS NOT NULL")


def _build_host_lookup(star: Star) -> DataFrame:
    """Map each match key value to its ``hosts``, dropping values with more than two hosts."""
    listings = replace_nan_with_null(star.joined("host_id", "location_id", how="left"))
    sole_listing_sql = "if(min(listing) = max(listing), min(listing), NULL)"
    host_struct_sql = "struct(host_id, n_facts, sole_listing)"
    return materialize(
        _explode_match_keys(
            listings, "host_id", "xxhash64(accommodation_id) AS listing"
        )
        .groupBy("clue", "value", "host_id")
        .agg(
            F.expr("count(*) AS n_facts"), F.expr(f"{sole_listing_sql} AS sole_listing")
        )
        .groupBy("clue", "value")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"array(min({host_struct_sql}), max({host_struct_sql})) AS ends"),
        )
        .where("n <= 2")
        .selectExpr("clue", "value", "array_distinct(ends) AS hosts")
    )


def _find_candidate_hosts(listings: DataFrame, host_lookup: DataFrame) -> DataFrame:
    """Return one row per document and host uniquely matched by a key, excluding its own listing."""
    count_bucket_sql = f"least(greatest({_HOST_COUNT}, 0), 3) AS stated"
    match_keys = _explode_match_keys(
        listings, "doc_no", "id", "accommodation_id", "holder", count_bucket_sql
    )
    eligible_hosts_sql = (
        "filter(hosts, host -> NOT host.sole_listing <=> xxhash64(accommodation_id))"
    )
    return (
        lookup(match_keys, host_lookup, ["clue", "value"], "inner")
        .withColumn("hosts", F.expr(eligible_hosts_sql))
        .where("size(hosts) = 1")
        .groupBy(
            "doc_no", "id", "holder", "stated", F.expr("hosts[0].host_id AS host_id")
        )
        .agg(
            F.expr("bit_or(shiftleft(1, clue)) AS clues"),
            F.expr("min(clue) AS best_clue"),
            F.expr("least(2, floor(log10(max(hosts[0].n_facts)))) AS host_size"),
        )
    )


def _estimate_match_confidence(candidates: DataFrame) -> DataFrame:
    """Conservatively estimate each candidate group's precision on listings with a known host."""
    correct_count_sql = "count(DISTINCT id) FILTER (WHERE host_id = holder)"
    labelled_groups = candidates.where("holder IS NOT NULL").groupBy(
        *_CONFIDENCE_GROUP_COLUMNS
    )
    return materialize(
        labelled_groups.agg(
            F.expr(f"{correct_count_sql} / (count(DISTINCT id) + 1) AS confidence")
        )
    )
