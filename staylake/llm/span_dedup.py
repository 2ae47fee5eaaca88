"""Deduplicate passages across a corpus using sliding windows of sentences."""

from __future__ import annotations

from functools import partial, reduce
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from staylake.llm.corpus import (
    document_key,
    repartition_if_small,
    store,
    store_and_clean_up,
    join_document_results,
)
from staylake.llm.words import (
    Words,
    byte_set,
    dense_codes,
    expand_ranges,
    is_first_occurrence,
    make_text_udf,
)
from staylake.operators.joins import lookup

_ENDS_SENTENCE = np.frombuffer(byte_set(rb"[.!?]"), bool)
_CLOSES_QUOTE = np.frombuffer(byte_set(rb"""["')\]]"""), bool)
# Maximum number of words between split points in a long sentence; the mean is four.
_CLAUSE_WORDS = 7
# Spans take twice the space of the compressed text, so shuffle them one hash bucket at a time.
_HASH_PARTS = 2
_HASH_COLUMNS = ["high", "low"]

# A span's hash, its byte range packed as ``start << 32 | stop``, and whether it occurs earlier in
# the same text.
_SPANS_SCHEMA = "array<struct<high: long, low: long, range: long, again: boolean>>"
_REMOVAL_RESULT_SCHEMA = (
    "text string, n_words long, spans array<struct<start: int, stop: int>>"
)
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


def remove_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: int = 3,
    min_words: int = 15,
    enough_words: int = 24,
) -> DataFrame:
    """Remove duplicate passages from the text, and add ``n_removed_words`` and ``removed_spans``.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. A span
    needs at least ``sentences`` sentences and ``min_words`` words, so common phrases don't match by
    chance; ``enough_words`` words qualify regardless of sentence count. Sentences longer than that
    are split by winnowing: at the minimum hash of every seven consecutive bigrams, including ties.
    This gives unpunctuated text frequent, position-independent boundaries. The shortest spans
    starting and ending at each sentence are hashed to 128 bits with whitespace normalized.

    The first occurrence of each span is kept, ordered by ``document_key`` and then position. The
    sentences of all other occurrences are removed, even within one document. ``removed_spans``
    holds each removed passage's ``start`` and ``stop`` code point offsets in the original text.

    Null, empty and short texts are unchanged, and long texts are not truncated. Duplicate rows are
    treated as one document and get the same result.
    """
    key = document_key(id_col, text_col)
    text = F.make_valid_utf8(text_col)
    extract = partial(
        _extract_spans,
        sentences=sentences,
        min_words=min_words,
        enough_words=enough_words,
    )
    texts = repartition_if_small(docs.select(key, text).toDF("document", "text"))
    spans = texts.select(
        "document", F.inline(make_text_udf(extract, _SPANS_SCHEMA)("text"))
    )
    removals = store_and_clean_up(
        docs.sparkSession, lambda: _find_ranges_to_remove(store(spans))
    )

    def apply_removals(removal: Column) -> Column:
        affected_text = F.when(removal.isNotNull(), text.cast("binary"))
        return F.struct(
            F.arrow_udf(_remove_ranges_batch, _REMOVAL_RESULT_SCHEMA)(
                affected_text, removal["ranges"]
            ).alias("removed_spans")
        )

    return join_document_results(docs, key, removals, apply_removals).withColumns(
        {
            text_col: F.coalesce("removed_spans.text", text_col),
            "n_removed_words": F.col("removed_spans.n_words"),
            "removed_spans": F.col("removed_spans.spans"),
        }
    )


def _find_ranges_to_remove(spans: DataFrame) -> DataFrame:
    """Return each document's duplicate span ``ranges``, excluding each hash's first occurrence."""
    first_in_doc = spans.where("NOT again").drop("again")
    buckets = (
        first_in_doc.where(f"pmod(low, {_HASH_PARTS}) = {bucket}")
        for bucket in range(_HASH_PARTS)
    )
    shared_spans = reduce(DataFrame.union, map(_find_shared_spans, buckets))
    canonical_docs = store(
        shared_spans.groupBy(_HASH_COLUMNS).agg(F.min("document").alias("first"))
    )
    cross_doc_duplicates = lookup(
        shared_spans, canonical_docs, _HASH_COLUMNS, "inner"
    ).where("document > first")
    duplicates = cross_doc_duplicates.unionByName(
        spans.where("again"), allowMissingColumns=True
    )
    return duplicates.groupBy("document").agg(F.collect_set("range").alias("ranges"))


def _find_shared_spans(spans: DataFrame) -> DataFrame:
    """Return spans found in multiple documents. Counting is much cheaper than ranking all spans."""
    shared_hashes = store(
        spans.groupBy(_HASH_COLUMNS).count().where("count > 1").drop("count")
    )
    return store(lookup(spans, shared_hashes, _HASH_COLUMNS, "left_semi"))


def _extract_spans(
    texts: pa.Array, sentences: int, min_words: int, enough_words: int
) -> pa.Array:
    words = Words.of(texts)
    bounds = _sentence_bounds(words, longest=enough_words)
    indices = np.arange(len(bounds))

    def seek_forward(n_words: int) -> np.ndarray:
        return bounds.searchsorted(bounds + n_words)

    def seek_backward(n_words: int) -> np.ndarray:
        return bounds.searchsorted(bounds - n_words, "right") - 1

    forward_stops = np.minimum(
        np.maximum(indices + sentences, seek_forward(min_words)),
        seek_forward(enough_words),
    )
    backward_starts = np.maximum(
        np.minimum(indices - sentences, seek_backward(min_words)),
        seek_backward(enough_words),
    )
    starts = np.concatenate([indices, backward_starts])
    stops = np.concatenate([forward_stops, indices])
    is_valid = (0 <= starts) & (starts < stops) & (stops < len(bounds))
    starts, stops = np.divmod(
        np.unique(bounds[starts[is_valid]] << 32 | bounds[stops[is_valid]]), 1 << 32
    )

    text_indices = words.first_words.searchsorted(starts, "right") - 1
    in_one_text = stops <= words.first_words[text_indices + 1]
    starts = starts[in_one_text]
    stops = stops[in_one_text]
    text_indices = text_indices[in_one_text]

    digests = pa.array(
        list(map(xxh3_128_digest, words.runs(starts, stops))), pa.binary(16)
    )
    high, low = (
        np.frombuffer(digests.buffers()[1], "<i8", 2 * len(starts)).reshape(-1, 2).T
    )
    text_offsets = words.text_starts[text_indices]
    fields = {
        "high": high,
        "low": low,
        "range": (words.starts[starts] - text_offsets) << 32
        | (words.ends[stops - 1] - text_offsets),
        "again": ~is_first_occurrence(
            dense_codes(text_indices << 32 | dense_codes(digests))
        ),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(starts.searchsorted(words.first_words), spans)


def _sentence_bounds(words: Words, longest: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    data = np.frombuffer(words.data + b" ", np.uint8)
    last_byte = data[words.ends - 1]
    prev_byte = data[np.maximum(words.ends - 2, words.starts)]
    is_end = (
        _ENDS_SENTENCE[last_byte] | _CLOSES_QUOTE[last_byte] & _ENDS_SENTENCE[prev_byte]
    )
    is_start = np.concatenate([[True], is_end])
    is_start[words.starts.searchsorted(np.flatnonzero(data == ord("\n")))] = True
    is_start[words.first_words] = True

    bounds = np.flatnonzero(is_start)
    is_too_long = np.diff(bounds) > longest
    sentence_indices, candidates = expand_ranges(
        bounds[:-1][is_too_long] + 1, bounds[1:][is_too_long]
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.runs(candidates - 1, candidates + 1)), np.uint64
    )
    is_start[
        candidates[_winnow(hashes, sentence_indices, min(_CLAUSE_WORDS, longest))]
    ] = True
    return np.flatnonzero(is_start)


def _winnow(hashes: np.ndarray, groups: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the minimum hashes, including ties, of each sliding window within a group."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    slices = [slice(offset, offset + n_windows) for offset in range(window_size)]
    min_hashes = reduce(np.minimum, (hashes[offset_slice] for offset_slice in slices))
    in_one_group = groups[slices[0]] == groups[slices[-1]]
    is_selected = np.zeros(len(hashes), bool)
    for offset_slice in slices:
        is_selected[offset_slice] |= in_one_group & (hashes[offset_slice] == min_hashes)
    return is_selected


def _remove_ranges_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = zip(
        texts.to_numpy(zero_copy_only=False), ranges.to_numpy(zero_copy_only=False)
    )
    results = [
        _remove_ranges(text, text_ranges) if text else (None, 0, [])
        for text, text_ranges in rows
    ]
    fields = {"text": pa.string(), "n_words": pa.int64(), "spans": _RANGES_TYPE}
    return pa.array(results, pa.struct(fields))


def _remove_ranges(
    text: bytes, ranges: np.ndarray
) -> tuple[str, int, list[tuple[int, int]]]:
    """Return the remaining text, the removed word count and the removed code point ranges."""
    starts, stops = np.divmod(np.sort(ranges), 1 << 32)
    stops = np.maximum.accumulate(stops)
    gaps = np.column_stack([stops[:-1], starts[1:]])[stops[:-1] < starts[1:]]
    non_blank_gaps = [
        (start, stop) for start, stop in gaps.tolist() if text[start:stop].strip()
    ]
    split_points = starts[0], *chain.from_iterable(non_blank_gaps), stops[-1]
    parts = [
        text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])
    ]
    char_offsets = list(accumulate(len(part.decode()) for part in parts))
    n_removed_words = sum(len(part.split()) for part in parts[1::2])
    return (
        _join_parts(parts[0::2]).decode(),
        n_removed_words,
        list(zip(char_offsets[0::2], char_offsets[1::2])),
    )


def _join_parts(parts: list[bytes]) -> bytes:
    """Join the parts, keeping the whitespace from whichever side has more line breaks."""
    joined = []
    for part in filter(bytes.strip, parts):
        if joined:
            previous = joined.pop()
            separators = part.removesuffix(part.lstrip()), previous.removeprefix(
                previous.rstrip()
            )
            joined += previous.rstrip(), max(
                separators, key=lambda sep: sep.count(b"\n")
            )
        joined.append(part.lstrip() if joined or not parts[0].strip() else part)
    return b"".join(joined) if parts[-1].strip() else b"".join(joined).rstrip()
