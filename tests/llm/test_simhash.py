"""SimHash grouping tests against reference fingerprints and all-pairs Hamming distances."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staylake.llm import popcount_join
from staylake.llm.popcount_join import (
    find_spanning_edges,
    popcount_embedding,
    grid_masks,
)
from staylake.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.comparing import collect_sorted_tuples, collect_tuples
from tests.llm.corpora import (
    ascii_lower,
    collect_ordered_by_id,
    make_corpus_df,
    random_paragraph,
    space_words,
    table,
    word,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def plain_fingerprint(text):
    words = space_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> n & 1 for h in hashes) > len(hashes)) << n for n in range(64))
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


@pytest.mark.parametrize("n_points", [0, 10**6, 10**10])
def test_every_axis_triple_is_excluded_by_some_grid_mask(n_points):
    masks = grid_masks(n_points, 3)
    for axes in combinations(range(32), 3):
        assert any(not mask & sum(3 << 2 * axis for axis in axes) for mask in masks)
    assert len(masks) == {0: 4, 10**6: 10, 10**10: 56}[n_points]


def test_embedding_distance_equals_manhattan_distance_of_popcounts(spark):
    rng = random.Random(1)
    pairs = [
        (to_signed_int64(rng.getrandbits(64)), to_signed_int64(rng.getrandbits(64)))
        for _ in range(200)
    ]
    distance_col = F.bit_count(
        popcount_embedding(F.col("a")).bitwiseXOR(popcount_embedding(F.col("b")))
    )
    for a, b, actual in (
        spark.createDataFrame(pairs, "a long, b long")
        .select("*", distance_col)
        .collect()
    ):
        counts = [
            ((a >> n & 3).bit_count(), (b >> n & 3).bit_count())
            for n in range(0, 64, 2)
        ]
        assert actual == sum(abs(x - y) for x, y in counts) <= distance(a, b)


@pytest.mark.parametrize(
    "max_distance, cell_points", [(3, 1000), (3, 8), (6, 1000), (0, 1000)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, cell_points
):
    monkeypatch.setattr(popcount_join, "CELL_POINTS", cell_points)
    rng, fingerprints = random.Random(2), {0, -1}
    for size in [300, *[3] * 150]:
        centre = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randrange(5)) for _ in range(size))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    edges = collect_tuples(
        find_spanning_edges(
            table(spark, zip(fingerprints), "fingerprint long"), max_distance
        )
    )
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_near_duplicate_groups_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    base_texts = [random_paragraph(rng, 20) for _ in range(12)]
    texts = [
        f"{base_text} {word(rng)} {word(rng)}"
        for base_text in base_texts
        for _ in range(5)
    ]
    texts += [
        None,
        "",
        " ",
        "One",
        "ONE\t",
        "É a",
        "é a",
        "a b c a b c",
        random_paragraph(rng, 2000),
    ]
    texts += [base_texts[0]] * 40
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    close_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    result_df = group_near_duplicates(make_corpus_df(spark, texts))
    expected = list(zip(fingerprints, reference_connected_components(ids, close_pairs)))
    assert collect_ordered_by_id(result_df, "fingerprint", "component_id") == expected


def test_single_shingle_simhash_equals_spark_xxhash64(spark):
    hashes_df = make_corpus_df(spark, ["Ab  é\nC"]).select(
        simhash("text"), F.xxhash64(F.lit("ab é c"))
    )
    assert len(set(hashes_df.first())) == 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (3, None),
        (4, ""),
        (None, "d"),
        (1, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (None, "d"),
        (2, "A b  c"),
        (3, None),
    ]
