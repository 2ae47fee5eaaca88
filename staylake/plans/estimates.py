"""Approximate aggregates from mergeable sketches, for when exact ones would shuffle every value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import is_valid_price
from staylake.operators.skew import find_frequent_keys
from staylake.plans.cleaning import clean_for_tables
from staylake.schemas import LOCATION_VALUES, REVIEW_VALUES

# 2^14 entries make a theta sketch exact up to 16,384 values, with 0.8% standard error beyond.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch is exact up to this many values, with under 0.2% rank error beyond.
QUANTILE_SKETCH_SIZE = 2_000
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

SKETCHES_PER_MERGE = 1_000


def estimate_dimension_sizes(records: DataFrame) -> DataFrame:
    """Estimate an export's distinct listings, hosts, locations and review rows, by city and overall.

    A theta sketch depends only on the set of values, so duplicates and row order have no effect.
    """
    distinct_exprs = {
        "est_listings": "id",
        "est_hosts": "host_id",
        "est_locations": _tuple_hash(LOCATION_VALUES),
        "est_reviews": _tuple_hash(REVIEW_VALUES),
    }
    bits = DISTINCT_SKETCH_BITS
    sketch_aggs = [
        F.expr(f"theta_sketch_agg({expr}, {bits}) AS {name}")
        for name, expr in distinct_exprs.items()
    ]
    merge_aggs = [F.expr("coalesce(sum(n_rows), 0) AS n_rows")]
    merge_aggs += [
        F.expr(f"theta_union_agg({name}, {bits}) AS {name}") for name in distinct_exprs
    ]

    grouped = (
        clean_for_tables(records)
        .select("*", _sketch_merge_group())
        .groupBy("city", "merge_group")
    )
    per_city = (
        grouped.agg(F.expr("count(*) AS n_rows"), *sketch_aggs)
        .groupBy("city")
        .agg(*merge_aggs)
    )
    overall = per_city.agg(*merge_aggs).selectExpr(
        "'all' AS scope", "string(NULL) AS city", "*"
    )
    return overall.union(per_city.selectExpr("'city'", "*")).withColumns(
        {name: F.expr(f"theta_sketch_estimate({name})") for name in distinct_exprs}
    )


def estimate_price_quantiles(documents: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of valid prices, per city and room type."""
    return (
        documents.where(is_valid_price())
        .select("location.city", "room_type", "price")
        .select("*", _sketch_merge_group())
        .groupBy("city", "room_type", "merge_group")
        .agg(F.expr(f"kll_sketch_agg_double(price, {QUANTILE_SKETCH_SIZE}) AS sketch"))
        .groupBy("city", "room_type")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"))
        .selectExpr(
            "city",
            "room_type",
            "kll_sketch_get_n_double(sketch) AS n_prices",
            *(
                f"kll_sketch_get_quantile_double(sketch, {quantile}D) AS {name}"
                for name, quantile in PRICE_QUANTILES.items()
            ),
        )
    )


def find_frequent_host_names(documents: DataFrame, one_in: int = 200) -> DataFrame:
    """Return host names, with counts, that make up at least ``1 / one_in`` of the non-null names.

    The first pass counts documents per name hash, which gives no false negatives. The second
    counts only the names with a frequent hash, so the long tail is never shuffled.
    """
    names = documents.select("host.host_name").where("host_name IS NOT NULL")
    [frequent] = find_frequent_keys(names, [["host_name"]], one_in)
    candidates, _ = frequent.split(names)
    return (
        candidates.groupBy("host_name")
        .agg(
            F.expr("count(*) AS est_listings"),
            F.expr(f"{frequent.total}L AS n_documents"),
        )
        .where(f"est_listings * {one_in} >= n_documents")
    )


def _sketch_merge_group() -> Column:
    """Return the intermediate grouping key for a two-stage sketch merge.

    A large city has a sketch in every task, so merging them in groups first distributes the work.
    """
    return F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE} AS merge_group")


def _tuple_hash(columns: tuple[str, ...]) -> str:
    """Build a hash expression with a null flag per column, because Spark's hash skips nulls."""
    return "xxhash64({})".format(
        ", ".join(f"{name} IS NULL, {name}" for name in columns)
    )
