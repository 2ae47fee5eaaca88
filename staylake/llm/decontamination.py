"""Detect benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staylake.llm.corpus import (
    document_key,
    broadcast_with_code,
    repartition_if_small,
    store,
    with_fields,
    join_document_results,
)
from staylake.llm.words import Words, byte_set, expand_ranges, make_text_udf
from staylake.llm.wu_manber import WuManber

_WORD_BYTES = byte_set(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram_size: int = 10,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``benchmark`` has ``item_id`` and ``text`` columns. Documents are searched for every word n-gram
    of each item; items shorter than ``ngram_size`` must match in full. ``hit_words`` holds the
    zero-based positions of all matched words, and ``item_ids`` the distinct ids of the matched
    items, as sorted strings.

    Null and empty texts have no words. An item with a null id produces hits but is omitted from
    ``item_ids``. Duplicate input rows are preserved.

    Items are broadcast in blocks of at most ``block_chars`` characters plus one item, and each
    block requires one pass over the documents. A single block needs no shuffle.
    """
    spark = docs.sparkSession
    key = document_key(id_col, text_col)
    docs = repartition_if_small(docs)
    *prior_hits, last_hits = (
        _find_hits(
            broadcast_with_code(spark, BenchmarkIndex(items, ngram_size)), text_col
        )
        for items in _blocks(benchmark, block_chars)
    )
    result_df = with_fields(docs, last_hits)
    if prior_hits:
        scans = (
            docs.select(key.alias("document"), F.inline(F.array(col)))
            for col in prior_hits
        )
        hit_dfs = [store(df.where("size(hit_words) > 0")) for df in scans]
        all_hits_df = reduce(DataFrame.union, hit_dfs)
        merged_df = all_hits_df.groupBy("document").agg(
            *(
                F.flatten(F.collect_set(name)).alias(name)
                for name in ("hit_words", "item_ids")
            )
        )
        result_df = join_document_results(
            result_df, key, merged_df, _merge_previous_hits
        )
    return result_df.withColumn("contaminated", F.size("hit_words") > 0)


class BenchmarkIndex:
    """Index of benchmark n-grams encoded as word ids, with one matcher per n-gram length."""

    def __init__(self, items: list[Row], ngram_size: int):
        words = _split_words(pa.array([text for _, text in items], pa.string()))
        encoded = words.values().dictionary_encode()
        ids = pa.array([item_id for item_id, _ in items], pa.string())
        self._vocabulary = encoded.dictionary
        self._item_ids = ids.drop_null().unique().sort()

        by_length = defaultdict(list)
        sequences = np.split(encoded.indices.to_numpy(), words.first_words[1:-1])
        for item, seq in zip(
            pc.index_in(ids, self._item_ids).fill_null(-1).to_pylist(), sequences
        ):
            if len(seq):
                ngrams = np.lib.stride_tricks.sliding_window_view(
                    seq, min(ngram_size, len(seq))
                )
                by_length[ngrams.shape[1]].append(
                    np.insert(ngrams, ngrams.shape[1], item, 1)
                )
        self._groups = [
            _WindowGroup(np.concatenate(group)) for group in by_length.values()
        ]

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_words``, ``hit_words`` and ``item_ids`` for each text."""
        words = _split_words(texts)
        text_ids = words.owners()
        word_ids = (
            pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for group in self._groups:
            starts, pattern_ids = group.matcher.search(word_ids)
            in_same_text = (
                text_ids[starts] == text_ids[starts + group.matcher.length - 1]
            )
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            is_hit[starts[:, None] + np.arange(group.matcher.length)] = True
            text_item_pairs.append(group.sightings(text_ids[starts], pattern_ids))

        hits = np.flatnonzero(is_hit)
        positions = pa.array(hits - words.first_words[text_ids[hits]], pa.int32())
        match_text_ids, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        item_offsets = match_text_ids.searchsorted(np.arange(len(texts) + 1))
        fields = {
            "n_words": words.counts(),
            "hit_words": pa.ListArray.from_arrays(
                hits.searchsorted(words.first_words), positions
            ),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, self._item_ids.take(item_indices)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _WindowGroup:
    """N-grams of one length. Each input row holds word ids, then an item index (-1 for null)."""

    def __init__(self, rows: np.ndarray):
        rows = np.unique(rows, axis=0)
        patterns, pattern_ids = np.unique(rows[:, :-1], axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        has_id = rows[:, -1] >= 0
        self._items = rows[has_id, -1]
        self._first_items = pattern_ids.ravel()[has_id].searchsorted(
            np.arange(len(patterns) + 1)
        )

    def sightings(self, text_ids: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return ``text_id << 32 | item_index`` for every item with a pattern matched in a text."""
        text_ids, pattern_ids = np.divmod(
            np.unique(text_ids << 32 | pattern_ids), 1 << 32
        )
        matches, positions = expand_ranges(
            self._first_items[pattern_ids], self._first_items[pattern_ids + 1]
        )
        return text_ids[matches] << 32 | self._items[positions]


def _split_words(texts: pa.Array) -> Words:
    return Words.of(texts, _WORD_BYTES, lower=True)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield items in blocks of about ``block_chars`` characters, always at least one block."""
    items_df = benchmark.selectExpr("string(item_id)", "string(text) AS text").where(
        "text != ''"
    )
    block, num_chars = [], 0
    for item in items_df.toLocalIterator():
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
        block.append(item)
        num_chars += len(item.text)
    yield block


def _find_hits(index: Broadcast, text_col: str) -> Column:
    search_udf = make_text_udf(lambda texts: index.value.hits(texts), _HITS_SCHEMA)
    return search_udf(F.col(text_col).cast("string"))


def _merge_previous_hits(earlier: Column) -> Column:
    def merge_arrays(name: str) -> Column:
        return F.sort_array(F.coalesce(F.array_union(name, earlier[name]), name)).alias(
            name
        )

    return F.struct(merge_arrays("hit_words"), merge_arrays("item_ids"))
