"""Tokenize texts, encoding each distinct word in a batch only once."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from staylake.llm.words import Words, split_bytes, slice_by_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**31
# Larger batches have a higher share of duplicate words.
_BATCH_BYTES = 4 * 1024 * 1024


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


class Encoder:
    """Produces the same ids as a ``tokenizers`` file several times faster. Adds no special tokens.

    Plain byte-level BPE never merges a visible character with a following space, so texts can be
    split at those boundaries and a word's ids reused for every occurrence. Distinct words are
    encoded by ``tiktoken`` using the file's vocabulary. Words fall back to the original tokenizer
    if they contain an added token or a character above U+07FF, where Unicode versions may differ.
    For any other tokenizer type, the original tokenizer encodes the full texts.

    The file is read eagerly, but the much larger lookup tables are built lazily, only in
    processes that encode.
    """

    def __init__(self, tokenizer_path: str):
        self._source = Path(tokenizer_path).read_bytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding | None:
        config = json.loads(self._source)
        return _merger(config["model"]) if _is_plain_byte_bpe(config) else None

    @cached_property
    def _unusual(self) -> str:
        added = self._tokenizer.get_added_tokens_decoder().values()
        return "|".join(
            [r"[^\x00-\x{7FF}]", *(re.escape(token.content) for token in added)]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Null texts produce empty arrays."""
        encode = self._word_by_word if self._merger else self._by_tokenizer
        batches = (
            encode(texts[part].fill_null(""))
            for part in slice_by_bytes(texts, _BATCH_BYTES)
        )
        return [
            np.frombuffer(ids, np.uint32)
            for batch in batches
            for ids in batch.to_pylist()
        ]

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        batch = Words.of(texts)
        is_boundary = np.zeros(len(batch.data) + 1, bool)
        is_boundary[batch.text_starts] = is_boundary[
            _spaces_after_visible_characters(batch)
        ] = True
        offsets = np.flatnonzero(is_boundary)

        words = split_bytes(batch.data, offsets).dictionary_encode()
        distinct = words.dictionary.cast(pa.string())
        fallback = pc.match_substring_regex(distinct, self._unusual)
        ids = self._by_merger(pc.if_else(fallback, "", distinct))
        ids = pc.replace_with_mask(
            ids, fallback, self._by_tokenizer(distinct.filter(fallback))
        )
        first_words = offsets.searchsorted(batch.text_starts)
        return pc.binary_join(
            pa.ListArray.from_arrays(first_words, ids.take(words.indices)), b""
        )

    def _by_merger(self, words: pa.Array) -> pa.Array:
        joined = _SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        separators = np.flatnonzero(ids == _SEPARATOR_ID)
        offsets = ids.itemsize * (separators - np.arange(len(separators)))
        return split_bytes(np.delete(ids, separators).tobytes(), offsets).cast(
            pa.binary()
        )

    def _by_tokenizer(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array(
            [np.array(enc.ids, np.uint32).tobytes() for enc in encodings], pa.binary()
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        and "merges" in model
        and not any(map(model.get, unsupported))
        and all(
            model["vocab"][a] < model["vocab"][b]
            for a, b in pairwise(_merged_tokens(model))
        )
    )


def _merger(model: dict) -> tiktoken.Encoding:
    """Build a ``tiktoken`` encoding from a byte-level BPE model.

    The vocabulary stores printable bytes as themselves and other bytes as U+0100 and above.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_map = {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))
    tokens = *map(chr, byte_map), *_merged_tokens(model)
    ranks = {
        token.translate(byte_map).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "words",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: _SEPARATOR_ID},
    )


def _merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _spaces_after_visible_characters(words: Words) -> np.ndarray:
    """Return the byte offsets of spaces that follow a visible character.

    Outside ASCII, only U+00C0 to U+07FF count as visible, since that range has no whitespace.
    """
    data = np.frombuffer(words.data + b"\0", np.uint8)
    ends = words.ends
    last, lead = data[ends - 1], data[ends - 2]
    is_visible = (0x21 <= last) & (last <= 0x7E) | (0xC3 <= lead) & (lead <= 0xDF)
    return ends[is_visible & (data[ends] == 0x20)]
