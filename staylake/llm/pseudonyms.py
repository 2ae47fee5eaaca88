"""Replace PII in text with keyed, format-preserving pseudonyms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.corpus import repartition_if_small, with_fields
from staylake.llm.feistel import KeyedPermutation
from staylake.llm.personal_formats import ANY_FORMAT, FORMATS, PII_PREFILTER_PATTERN
from staylake.llm.words import make_text_udf

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, stop: int>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace PII in the text column, and add ``n_pseudonyms`` and ``pseudonyms``.

    Card numbers, IBANs, US Social Security numbers, IPv4 addresses, dates from 1900 to 2099 and
    phone numbers are mapped to other valid values in the same format, with recomputed check digits.
    Values that fail validation are unchanged. ASCII letters and digits in email local parts, access
    keys and secret assignments are also permuted. Days and months are zero-padded to two digits.

    For a given key, the mapping is deterministic across documents and collision-free, and needs no
    lookup table or shuffle. Each entry in ``pseudonyms`` holds the ``kind`` and the ``start`` and
    ``stop`` code point offsets in the output text.

    Long texts are not truncated. Null and empty texts are unchanged and have no pseudonyms. When
    two matches overlap, the leftmost takes precedence. Duplicate rows produce duplicate results.
    """
    return _permute_texts(docs, KeyedPermutation(key), text_col)


def depseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _permute_texts(docs, KeyedPermutation(key, direction=-1), text_col)


def _permute_texts(
    docs: DataFrame, permutation: KeyedPermutation, text_col: str
) -> DataFrame:
    if not permutation.key:
        raise ValueError("Pseudonyms need a key")

    def permute_batch(texts: pa.Array) -> pa.Array:
        results = [(None, ())] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)
        ):
            results[row] = _permute_text(texts[row].as_py(), permutation)
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
        )

    result = make_text_udf(permute_batch, _RESULT_SCHEMA)(F.make_valid_utf8(text_col))
    with_pseudonyms = with_fields(
        repartition_if_small(docs), F.struct(result.alias("pseudonyms"))
    )
    return with_pseudonyms.withColumns(
        {
            text_col: F.coalesce("pseudonyms.text", text_col),
            "n_pseudonyms": F.size("pseudonyms.spans").cast("long"),
            "pseudonyms": F.col("pseudonyms.spans"),
        }
    )


def _permute_text(
    text: str, permutation: KeyedPermutation
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the rewritten text and its pseudonym spans.

    The text is None if nothing was replaced, to avoid serializing it back to the JVM.
    """
    parts, spans = [], []
    copy_start = search_start = output_length = 0
    while candidate := ANY_FORMAT.search(text, search_start):
        replacement = FORMATS[candidate.lastgroup].permute(candidate[0], permutation)
        if replacement is None:
            search_start = candidate.start() + 1
            continue
        parts += text[copy_start : candidate.start()], replacement
        output_length += candidate.start() - copy_start + len(replacement)
        spans.append(
            (candidate.lastgroup, output_length - len(replacement), output_length)
        )
        copy_start = search_start = candidate.end()
    return ("".join(parts) + text[copy_start:] if spans else None), spans
