"""Test each distributed operator against a plain Spark or brute-force reference implementation."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylake.operators import similar_text
from staylake.operators.components import connected_components
from staylake.operators.dimensions import build_dimension
from staylake.operators.joins import JOIN_TYPES, lookup
from staylake.operators.nearest import with_nearest
from staylake.operators.nesting import flatten, nest, project
from staylake.operators.numbering import number_rows
from staylake.operators.ranking import exact_quantiles, rank_descending
from staylake.operators.sequences import SkewAwareWindow
from staylake.operators.skew import find_hot_keys
from staylake.operators.zoning import with_zones
from staylake.schemas import SUB_DOCUMENTS
from staylake.scratch import materialize
from tests.builders import documents
from tests.comparing import collect_sorted_tuples, collect_tuples


def stored(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 != 0 THEN id % 500 END AS key"
    return spark.range(3000).selectExpr(
        "id", key_expr, "nullif(id * 37 % 101, 5) AS value"
    )


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how, null_safe):
    lookup_df = spark.range(300).selectExpr("nullif(id, 0) AS key", "-id AS found")
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    expected_df = skewed.join(lookup_df, condition, how).drop(lookup_df.key)
    assert collect_sorted_tuples(
        lookup(skewed, lookup_df, ["key"], how, null_safe)
    ) == collect_sorted_tuples(expected_df)


def test_lookup_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 6400, numPartitions=64).selectExpr("7L AS key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup(
            materialize(duplicates_df), spark.range(9).toDF("key"), ["key"], "inner"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(partition_sizes) == 6400 and max(partition_sizes) <= 3200


def test_hot_keys_are_detected_only_in_skewed_data(spark, as_if_large, skewed):
    assert not find_hot_keys(spark.range(3000), ["id"])
    assert len(find_hot_keys(skewed, ["key"]).slots) == 2


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint in the rows but int"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_and_surrogate_keys_are_independent_of_partitioning(
    spark, skewed, partitions
):
    df = skewed.repartition(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = collect_sorted_tuples(
            number_rows(df, ["key"], "n", start=-5), "n", "key"
        )
        dimension = collect_sorted_tuples(
            build_dimension(df, ["key"], "k", "id", start=100)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered == list(
        enumerate((key for key, in collect_sorted_tuples(skewed, "key")), -5)
    )
    assert dimension == list(
        enumerate(dict.fromkeys(key for key, in collect_tuples(skewed, "key")), 100)
    )


def test_skew_aware_window_matches_plain_window(as_if_large, skewed):
    skew_window = SkewAwareWindow.of(skewed, ["key"], "id")
    assert skew_window.hot.select("_piece").distinct().count() > 4
    result = skew_window.max_before("a", "value").where("id % 4 != 1")
    result = (
        result.sum_before("b", "value").sum_after("c", "value").min_after("d", "value")
    )

    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.withColumn("a", F.max("value").over(preceding)).where(
        "id % 4 != 1"
    )
    expected_df = expected_df.select(
        "*",
        F.sum("value").over(preceding),
        F.sum("value").over(following),
        F.min("value").over(following),
    )
    assert collect_sorted_tuples(result.rows()) == collect_sorted_tuples(expected_df)


def test_quantiles_and_ranks_are_exact_for_high_cardinality_group(as_if_large, skewed):
    df = skewed.selectExpr("key", "id div 4 AS value")
    values_by_key = defaultdict(list)
    for key, value in collect_sorted_tuples(df):
        values_by_key[key].append(value)
    quantiles = {"low": Fraction(1, 4), "top": Fraction(1)}
    assert collect_sorted_tuples(exact_quantiles(df, ["key"], "value", quantiles)) == [
        (
            key,
            *(
                sorted_values[math.ceil(q * len(sorted_values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, sorted_values in values_by_key.items()
    ]
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    ranked_df = rank_descending(df, ["key"], "value", "rank")
    assert collect_sorted_tuples(ranked_df) == collect_sorted_tuples(
        df.select("*", rank)
    )


def test_connected_components_on_chain_hub_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(5000, 4000 + n) for n in range(300)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)]
    edges += [(9000, 9000), (1, 0), (-(2**63), 2**63 - 1)]
    components_df = connected_components(stored(spark, edges, "a long, b long"))
    assert collect_sorted_tuples(components_df) == sorted(
        reference_connected_components(edges).items()
    )


@pytest.mark.parametrize("small_bucket", [1, 12, similar_text.SMALL_BUCKET])
def test_near_duplicate_components_match_all_pairs_comparison(
    spark, monkeypatch, small_bucket
):
    monkeypatch.setattr(similar_text, "SMALL_BUCKET", small_bucket)
    rng = random.Random(4)

    def mutate_text(text, num_edits):
        for _ in range(num_edits):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🌿"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices("abé🌿", k=rng.randrange(30))) for _ in range(400)
    ]
    blocks = [{base, mutate_text(base, rng.randint(1, 4))} for base in base_texts]
    blocks += [
        {mutate_text(base, rng.randrange(5)) for _ in range(25)}
        for base in base_texts[:12]
    ]
    blocks += [
        {f"flat {rng.randrange(10**5)} by the pier" for _ in range(120)},
        {"", "ab", "xyz"},
    ]
    rows = [
        (b, 1000 * b + n, text)
        for b, texts in enumerate(blocks)
        for n, text in enumerate(sorted(texts))
    ]
    expected_edges = {
        (a, b)
        for (block_a, a, text_a), (block_b, b, text_b) in combinations(rows, 2)
        if block_a == block_b and edit_distance(text_a, text_b) <= 2
    }
    edges = collect_tuples(
        similar_text.find_near_duplicate_edges(
            stored(spark, rows, "block long, node long, text string")
        )
    )
    assert set(edges) <= expected_edges
    assert reference_connected_components(edges) == reference_connected_components(
        expected_edges
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "a quiet place by the sea, " * 200
    rows = [
        (0, 1, prefix + "one"),
        (0, 2, "x" + prefix + "one!"),
        (0, 3, prefix + "six"),
    ]
    edges_df = similar_text.find_near_duplicate_edges(
        stored(spark, rows, "block long, node long, text string")
    )
    assert collect_tuples(edges_df) == [(1, 2)]


def test_nearest_neighbour_matches_brute_force(spark, as_if_large):
    rng = random.Random(5)

    def generate_point():
        if rng.random() < 0.1:
            return rng.uniform(-90, 90), rng.uniform(-180, 180)
        return 40 + rng.randrange(30) / 64, -73 + rng.randrange(30) / 64

    source_points = [(rng.choice("AAAB"), *generate_point(), n) for n in range(500)]
    query_points = [(rng.choice("AABC"), *generate_point(), n) for n in range(300)]
    point_schema = "area string, latitude double, longitude double"
    nearest_df = with_nearest(
        stored(spark, query_points, f"{point_schema}, n int"),
        stored(spark, source_points, f"{point_schema}, source int"),
    )

    def find_nearest(area, x, y):
        squared_distances = [
            ((x - p) * (x - p) + (y - q) * (y - q), n)
            for a, p, q, n in source_points
            if a == area
        ]
        return min(squared_distances, default=(0, None))[1]

    assert collect_sorted_tuples(nearest_df, "n", "source") == [
        (n, find_nearest(*point)) for *point, n in query_points
    ]


def test_zones_converge_and_are_non_empty(spark, as_if_large):
    rng = random.Random(6)
    rows = [("big", rng.gauss(40, 0.05), rng.gauss(-73, 0.05)) for _ in range(900)]
    rows += [("big", 40.0, -73.0)] * 450 + [("big", 0.0, 0.0)]
    rows += [(None, rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    rows += [("grid", float(x), float(y)) for x in range(3) for y in range(3)]
    rows += [
        ("tiny", 1.0, 1.0),
        ("tiny", 1.0, 1.0),
        ("tiny", 1.0, 1.0 + 1e-15),
        ("one", 5.0, 5.0),
    ]
    assignments = collect_tuples(
        with_zones(stored(spark, rows, "area string, x double, y double"), 8, 0.0009)
    )
    assert len(assignments) == len(rows)

    zones_by_area = defaultdict(lambda: defaultdict(list))
    for area, x, y, zone, *centroid in assignments:
        zones_by_area[area][zone, tuple(centroid)].append((x, y))
    for zones in zones_by_area.values():
        distinct_points = {point for points in zones.values() for point in points}
        assert sorted(zone for zone, _ in zones) == list(
            range(1, min(8, len(distinct_points)) + 1)
        )
        assert sum(len(set(points)) for points in zones.values()) == len(
            distinct_points
        )
        for (_, centroid), points in zones.items():
            assert (
                math.dist(centroid, [sum(axis) / len(points) for axis in zip(*points)])
                <= 0.001
            )
            for point in set(points):
                assert (
                    math.dist(point, centroid)
                    <= min(math.dist(point, c) for _, c in zones) + 1e-9
                )


def test_flatten_and_nest_round_trip(spark):
    collection = documents(spark, {}, {"city": None, "name": "Attic"})
    assert collect_tuples(nest(flatten(collection), SUB_DOCUMENTS)) == collect_tuples(
        collection
    )


def test_projection_skips_unknown_paths_and_resolves_name_collisions(spark):
    df = spark.sql("SELECT 1 AS id, struct(2 AS id, double('nan') AS rate) AS host")
    projected_df = project(
        df, ["host.rate", "absent", "id.deeper", "id", "host.id", "ID", "id"]
    )
    assert projected_df.first().asDict() == {"rate": None, "id": 1, "host_id": 2}
