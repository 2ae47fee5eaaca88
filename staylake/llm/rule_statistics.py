"""Compute the text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.llm.words import (
    Words,
    byte_set,
    dense_codes,
    is_first_occurrence,
    make_text_udf,
)

# Must be a power of two, because windows are encoded by repeatedly doubling their width.
REPEAT_WINDOW = 8

# Character classes to count, matched on the leading UTF-8 byte.
_CHARACTER_COUNTS = {
    "word_chars": byte_set(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_set(rb"[#*$%&|<>]"),
    "n_letters": byte_set(rb"[A-Za-z\xC3-\xE1\xE3-\xEF]"),
    "n_capitals": byte_set(rb"[A-Z]"),
    "n_digits": byte_set(rb"[0-9]"),
}
_NOT_NEWLINE = byte_set(rb"[^\n]")

STATISTICS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_distinct_words",
)


def rule_statistics(text_col: str) -> Column:
    """Return a struct of counts over the full text, all 0 for null text.

    Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (A-Z), ``n_digits`` (0-9) and ``n_letters``,
      which includes the Unicode ranges of other scripts.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in any 8-word window that occurs more than once.
    - ``n_doubled_words``: words equal to the preceding word.
    - ``n_distinct_words``: unique words.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return make_text_udf(_compute_statistics, schema)(F.col(text_col).cast("string"))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    counts = _character_counts(words) | _line_counts(texts, words) | _word_counts(words)
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    byte_lengths = np.diff(words.text_starts)
    bins = np.repeat(256 * np.arange(len(byte_lengths)), byte_lengths) + np.frombuffer(
        words.data, np.uint8
    )
    histograms = np.bincount(bins, minlength=256 * len(byte_lengths)).reshape(-1, 256)
    return {
        name: histograms @ np.frombuffer(byte_mask, np.uint8)
        for name, byte_mask in _CHARACTER_COUNTS.items()
    }


def _line_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    lines = Words.of(texts, _NOT_NEWLINE)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_duplicate = ~is_first_occurrence(_codes_within_texts(lines))
    return {
        "n_lines": _count_per_text(lines, has_word),
        "n_dup_lines": _count_per_text(lines, has_word & is_duplicate),
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    codes = _codes_within_texts(words)
    return {
        "n_words": words.counts(),
        "n_repeat_words": _count_per_text(words, _in_repeated_window(codes)),
        "n_doubled_words": _count_per_text(words, np.diff(codes, prepend=-1) == 0),
        "n_distinct_words": _count_per_text(words, is_first_occurrence(codes)),
    }


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window.

    Word pairs are encoded first, then pairs of pairs, so equal codes mean equal windows. Codes are
    never shared between texts, so a window that crosses a text boundary cannot repeat.
    """
    window_codes, width = codes, 1
    while width < REPEAT_WINDOW:
        window_codes = dense_codes(window_codes[:-width] << 32 | window_codes[width:])
        width *= 2
    repeat_starts = np.flatnonzero(np.bincount(window_codes)[window_codes] > 1)
    is_covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered


def _codes_within_texts(words: Words) -> np.ndarray:
    return dense_codes(words.owners() << 32 | dense_codes(words.values()))


def _count_per_text(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(words.first_words))
