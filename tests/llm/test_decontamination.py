"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from staylake.llm.decontamination import find_benchmark_overlap
from staylake.llm.wu_manber import WuManber
from tests.llm.corpora import (
    ascii_lower,
    collect_ordered_by_id,
    make_corpus_df,
    random_paragraph,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_overlap(text, items):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        n = min(10, len(item))
        ngrams = {tuple(item[pos : pos + n]) for pos in range(len(item) - n + 1)} - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + n]) in ngrams:
                hit_positions.update(range(pos, pos + n))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(-1, 12, 5000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(
        windows[[0, -1, 250, 255, 256, *rng.integers(4000, size=5)]], axis=0
    )
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert sorted(np.column_stack(WuManber(patterns).search(text)).tolist()) == expected


@pytest.mark.parametrize("block_chars", [2_000_000, 500])
def test_overlap_matches_brute_force(spark, block_chars):
    rng = random.Random(1)
    items = [(n, random_paragraph(rng, 2)) for n in range(8, 14)]
    items += [(1, "Odd-one"), (2, "ÉCLAIR"), (3, None), (4, "?!"), (None, "no name")]
    items += [(1, "odd one"), (100, items[0][1])]

    def random_excerpt():
        words = (rng.choice(items)[1] or "").split()
        start = rng.randrange(5)
        return rng.choice([" ", ",\n", "_"]).join(
            words[start : start + rng.randint(8, 15)]
        )

    texts = [
        f"{random_excerpt()} {random_paragraph(rng, 1)} {random_excerpt().upper()}"
        for _ in range(80)
    ]
    texts += [
        None,
        "",
        "odd",
        "one",
        "Éclair, éclair",
        "No name",
        f"{random_paragraph(rng, 3000)} odd one",
    ]
    result_df = find_benchmark_overlap(
        table(spark, list(enumerate(texts)), "doc_id long, text string"),
        table(spark, items, ITEM_SCHEMA),
        block_chars=block_chars,
    )
    expected = [reference_overlap(text, items) for text in texts]
    assert (
        collect_ordered_by_id(
            result_df, "n_words", "hit_words", "item_ids", "contaminated"
        )
        == expected
    )
    assert 20 < sum(contaminated for *_, contaminated in expected) < 70


def test_empty_benchmark_produces_no_matches_or_shuffle(spark, capsys):
    result_df = find_benchmark_overlap(
        make_corpus_df(spark, ["a b"]), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_ordered_by_id(result_df, "n_words", "contaminated") == [(2, False)]
    result_df.where("NOT contaminated").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
