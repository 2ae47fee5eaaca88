"""Exact near-duplicate detection within edit distance 2, without an all-pairs comparison.

Two matching texts can be aligned so that they differ in at most two *edit positions*, at each of
which a text has either a character or a gap. Splitting the alignment into equal segments and
masking those that contain the edit positions leaves the same remainder for both texts. Each text
emits a hash of this remainder (its *signature*) for every possible placement of the edits, and
texts are bucketed by signature.

Only small buckets are compared pairwise. An oversized bucket is refined by halving the segment
width until it is small enough or only two positions are masked. In the latter case all its texts
are within two edits of each other, so linking each to the lowest node connects them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import lookup, lookup_each
from staylake.scratch import materialize

MAX_EDITS = 2
FIRST_PARTS = 4
SMALL_BUCKET = 20

# The segments of the two edit positions (i <= j) and whether each has a character (1) or gap (0).
_GUESS = ("i", "j", "fills_i", "fills_j")
_BUCKET = ("block", "remainder")


def find_near_duplicate_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``a, b`` that connect all nodes of a block whose texts are within two edits.

    ``texts`` has a bigint ``block``, a unique bigint ``node`` and a ``text`` that is unique within
    its block. It is read several times. An edit inserts, deletes or replaces one code point.
    Every edge is a true match; a match is omitted only if other edges already connect its nodes.
    """
    block_sizes = texts.groupBy("block").count()
    large_blocks = materialize(
        block_sizes.where(f"count > {SMALL_BUCKET}").select("block")
    )
    candidates = [
        _pairs_within_buckets(
            lookup(texts, large_blocks, ["block"], "left_anti"), ["block"]
        )
    ]

    edit_ranges = _initial_edit_ranges(
        lookup(texts, large_blocks, ["block"], "left_semi")
    )
    num_segments = FIRST_PARTS
    pending = large_blocks
    while not pending.isEmpty():
        members = _find_candidate_buckets(
            materialize(_masked_signatures(edit_ranges, num_segments))
        )
        oversized = members.where(f"size > {SMALL_BUCKET}")
        candidates.append(
            _pairs_within_buckets(members.where(f"size <= {SMALL_BUCKET}"), _BUCKET)
        )
        candidates.append(
            oversized.where("blank = 2").selectExpr("lowest AS a", "node AS b")
        )
        pending = oversized.where("blank > 2").select("node", *_GUESS)
        edit_ranges = _bisect_edit_ranges(pending, texts)
        num_segments = num_segments * 2
    return _verified(reduce(DataFrame.union, candidates), texts)


def _initial_edit_ranges(texts: DataFrame) -> DataFrame:
    segment_pairs = combinations_with_replacement(range(FIRST_PARTS), 2)
    structs = (
        f"struct{(*pair, *fills)}"
        for pair in segment_pairs
        for fills in product((0, 1), repeat=2)
    )
    return texts.selectExpr(
        "*", f"inline(array({', '.join(structs)})) AS ({', '.join(_GUESS)})"
    )


def _bisect_edit_ranges(edit_ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Halve both segments and emit each combination of halves that could contain the edits."""
    halves = "inline(array(struct(0, 0), struct(0, 1), struct(1, 0), struct(1, 1))) AS (di, dj)"
    return (
        lookup(edit_ranges, texts, ["node"], "inner")
        .selectExpr("*", halves)
        .withColumns({"i": F.expr("2 * i + di"), "j": F.expr("2 * j + dj")})
        .where("i <= j")
    )


def _masked_signatures(edit_ranges: DataFrame, num_segments: int) -> DataFrame:
    aligned_length = "(length(text) + 2 - fills_i - fills_j)"
    segmented = edit_ranges.selectExpr(
        "*", f"cast({aligned_length} AS bigint) AS columns"
    ).selectExpr(
        "*",
        *(
            f"{segment} * columns div {num_segments} AS from_{segment}"
            for segment in "ij"
        ),
        *(
            f"({segment} + 1) * columns div {num_segments} AS to_{segment}"
            for segment in "ij"
        ),
    )
    # After a gap at the first edit position, alignment column c maps to character c, not c + 1.
    middle = "if(i = j, '', substr(text, to_i + fills_i, from_j - to_i))"
    unmasked = f"left(text, from_i), {middle}, right(text, columns - to_j)"
    return (
        segmented.selectExpr(
            "*", "to_j - from_j + if(i = j, 0, to_i - from_i) AS blank"
        )
        .where("from_i < to_i AND from_j < to_j AND blank >= 2")
        .selectExpr(
            "block",
            f"xxhash64(columns, i, j, {unmasked}) AS remainder",
            "node",
            *_GUESS,
            "blank",
            "xxhash64(substr(text, from_i + 1, to_i - from_i - 1 + fills_i)) AS in_i",
            "xxhash64(substr(text, from_j + fills_i, to_j - from_j - 1 + fills_j)) AS in_j",
            "to_j = columns AS j_is_last",
        )
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return members of buckets that may contain a match, with each bucket's size and lowest node.

    A masked segment that is identical across all members contains no edit, so its bucket is
    redundant. The last segment is exempt: it holds the unused position of texts one edit apart.
    """
    is_candidate = """
        min(node) < max(node) AND (
            any(i = j) OR min(in_i) < max(in_i) AND (min(in_j) < max(in_j) OR any(j_is_last))
        ) AS promising"""
    buckets = signatures.groupBy(*_BUCKET).agg(
        F.expr("count(*) AS size"), F.expr("min(node) AS lowest"), F.expr(is_candidate)
    )
    members = signatures.select(*_BUCKET, "node", *_GUESS, "blank")
    candidate_buckets = buckets.where("promising").drop("promising")
    return materialize(lookup(members, candidate_buckets, _BUCKET, "inner"))


def _pairs_within_buckets(
    small_buckets: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Generate candidate pairs in buckets of up to ``SMALL_BUCKET`` texts (under ten per member)."""
    return (
        small_buckets.groupBy(*bucket_keys)
        .agg(F.sort_array(F.collect_set("node")).alias("nodes"))
        .select("nodes")
        .distinct()
        .selectExpr("nodes", "posexplode(nodes) AS (place, b)")
        .selectExpr("explode(slice(nodes, 1, place)) AS a", "b")
    )


def _verified(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    lookups = [
        (texts.selectExpr(f"node AS {side}", f"text AS text_{side}"), [side])
        for side in "ab"
    ]
    pairs = lookup_each(
        materialize(candidates.where("a != b").distinct()), lookups, "inner"
    )
    return pairs.where(f"levenshtein(text_a, text_b, {MAX_EDITS}) >= 0").select(
        "a", "b"
    )
