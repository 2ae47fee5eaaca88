"""Split batches of texts into words within a task, without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are about 30x the size of the input text, so process batches in slices.
SLICE_BYTES = 1024 * 1024


def byte_set(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_set(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into the concatenated UTF-8 bytes.

    Text ``t`` starts at byte ``text_starts[t]`` and word ``first_words[t]``, and ends where the
    next text starts. Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    data: bytes
    text_starts: np.ndarray
    first_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Split texts into runs of ``word_bytes``, optionally lowercasing A-Z.

        Null texts have no words.
        """
        parts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        data = b"".join(parts).lower() if lower else b"".join(parts)
        text_starts = sizes_to_offsets(
            np.fromiter(map(len, parts), np.int64, len(parts))
        )
        is_word_byte = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
        before = is_word_byte[:-1]
        after = is_word_byte[1:]
        is_boundary = before != after
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return cls(data, text_starts, starts.searchsorted(text_starts), starts, ends)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first_words)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first_words) - 1), self.counts())

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_bytes(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def runs(self, start: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, stop)`` range, joined by single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self.starts)], self.values())
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        return map(
            joined.__getitem__,
            map(slice, offsets[start].data, (offsets[stop] - 1).data),
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a batch, with one result per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[part]) for part in slice_by_bytes(texts)])

    return F.arrow_udf(apply_in_slices, return_type)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices with at most ``max_bytes`` of text, excluding each slice's first row."""
    slice_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // max_bytes
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(*bounds) for bounds in pairwise(offsets)]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the segments of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    idx = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        idx,
        np.arange(len(idx)) + (starts - sizes_to_offsets(stops - starts)[:-1])[idx],
    )


def dense_codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integers from 0, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Expects the output of ``dense_codes``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
