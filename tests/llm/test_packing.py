"""Sequence packing round-trip tests: sequences must reproduce every document's token IDs."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylake.llm.packing import assemble_sequences, pack_documents
from staylake.llm.tiers import Piece, attention_cost, plan_steps
from staylake.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.corpora import make_corpus_df, random_paragraph

EDGE_CASE_FRAGMENTS = [
    *"ab  \n\t'sé1.",
    " ",
    "\u3000",
    "\x1f",
    "\u0085",
    "à",
    "漢",
    "🌿",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(5000)
    ]
    texts += [f"é{c}é 1{c}1 .{c}. {c}'s  {c} " for c in map(chr, range(0x900))]
    tokenizer = Tokenizer.from_file(path)
    texts += [
        tokenizer.decode([n, rng.randrange(5000)][: 1 + n % 2]) for n in range(49_000)
    ]
    expected = tokenizer.encode_batch([*texts, ""], add_special_tokens=False)
    actual = Encoder(path).encode(pa.array([*texts, None]))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60))
def test_packs_each_token_once_with_at_most_one_partial_window(lengths):
    steps = list(plan_steps(lengths, (8, 16, 32), 64))
    windows = [(tier, window) for tier, step in steps for window in step]
    packed = [
        (p.document, p.start + n)
        for _, w in windows
        for p in w
        for n in range(p.length)
    ]
    assert sorted(packed) == [
        (d, n) for d, length in enumerate(lengths) for n in range(length)
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    assert all(tier * len(step) <= 64 for tier, step in steps)


def test_fills_long_windows_from_shorter_tiers_without_extra_splits():
    assert list(plan_steps([12, 4, 6, 2, 3, 1], (4, 8, 16), 16)) == [
        (16, ([Piece(12, 0, 0), Piece(4, 1, 0)],)),
        (8, ([Piece(6, 2, 0), Piece(2, 3, 0)],)),
        (4, ([Piece(3, 4, 0), Piece(1, 5, 0)],)),
    ]


def test_attention_cost_is_balanced_within_steps():
    lengths = np.random.default_rng(2).lognormal(6, 1, 3000).astype(int) + 1
    steps = plan_steps(lengths.tolist(), (512, 1024, 2048), 16_384)
    costs = [list(map(attention_cost, step)) for _, step in steps]
    assert sum(map(sum, costs)) > 0.98 * sum(max(step) * len(step) for step in costs)


def test_packed_sequences_round_trip_every_document(spark):
    rng = random.Random(3)
    path = default_tokenizer_path()
    texts = [random_paragraph(rng, int(rng.lognormvariate(2, 1))) for _ in range(400)]
    texts += [None, "", texts[0], random_paragraph(rng, 5000)]
    docs_df = make_corpus_df(spark, texts)
    pieces_df = pack_documents(docs_df, path, 1, shard_bytes=300_000)
    rows = sorted(pieces_df.collect())
    repartitioned_df = pack_documents(
        docs_df.repartition(7), path, 1, shard_bytes=300_000
    )
    assert rows == sorted(repartitioned_df.collect())

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 50256).collect()
    }
    restored = defaultdict(list)
    for piece in rows:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert len(ids) == piece.context and piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(restored.values()) == [encoding.ids + [1] for encoding in expected]
    assert all(piece.doc_tokens == len(restored[piece.doc_id]) for piece in rows)
    assert {row.context for row in sequences.values()} == {512, 1024, 2048}
    assert sum(sum(row.piece_lengths) < row.context for row in sequences.values()) <= 3


def test_vocabulary_is_not_built_on_driver(spark):
    docs_df = make_corpus_df(spark, ["A few words."])
    tracemalloc.start()
    try:
        pieces_df = pack_documents(docs_df, default_tokenizer_path(), 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pieces_df.count() == 1
    assert peak_bytes < 5 * os.path.getsize(default_tokenizer_path())
