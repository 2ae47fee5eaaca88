"""Group near-duplicate documents by the SimHash fingerprints of their word shingles."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staylake.llm.corpus import (
    document_key,
    repartition_if_small,
    store,
    unique_column_name,
    join_document_results,
)
from staylake.llm.popcount_join import find_spanning_edges
from staylake.llm.words import Words, expand_ranges, make_text_udf
from staylake.operators.components import connected_components
from staylake.operators.joins import lookup

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Long texts
    are not truncated. Duplicate rows get the same result, and null ids sort first.
    """
    groups = _groups(docs, id_col, text_col, shingle_words, max_distance)
    results = groups.select(
        "document", "fingerprint", F.col("first.id").alias("component_id")
    )
    return join_document_results(
        docs, document_key(id_col, text_col), results, lambda result: result
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep one row with the smallest id from each group found by ``group_near_duplicates``."""
    groups = _groups(docs, id_col, text_col, shingle_words, max_distance)
    key_col = unique_column_name(docs, "_document")
    duplicates = store(
        groups.where("document != first").select(F.col("document").alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    return (
        keyed_docs.join(duplicates, key_col, "left_anti")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def simhash(text_col: str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are space-joined and
    weighted by frequency. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return make_text_udf(fingerprint_batch, "long")(F.col(text_col).cast("string"))


def _groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one row per ``document`` with its ``fingerprint`` and its group's ``first`` document."""
    texts = repartition_if_small(
        docs.select(document_key(id_col, text_col), text_col).toDF("document", "text")
    )
    hashed_docs = texts.select(
        "document", simhash("text", shingle_words).alias("fingerprint")
    )
    hashed_docs = store(hashed_docs.distinct())
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )

    edges = find_spanning_edges(fingerprints, max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    canonical_docs = components.join(fingerprints, "fingerprint").groupBy("component")
    canonical_docs = store(canonical_docs.agg(F.min("first").alias("first_linked")))
    resolved = fingerprints.join(
        lookup(components, canonical_docs, ["component"]), "fingerprint", "left"
    )
    resolved = resolved.selectExpr(
        "fingerprint", "coalesce(first_linked, first) AS first"
    )
    return lookup(hashed_docs, store(resolved), ["fingerprint"], "inner")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    n_words = words.counts()
    first_words = words.first_words[:-1]
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices, starts = expand_ranges(first_words, first_words + n_shingles)
    shingles = words.runs(
        starts, starts + n_words.clip(max=shingle_words)[text_indices]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # Deriving bit counts from byte histograms costs an eighth as much as counting bits directly.
    histograms = (
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    majority = (
        2 * np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
        > n_shingles[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
