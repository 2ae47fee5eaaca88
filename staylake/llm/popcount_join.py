"""Link 64-bit fingerprints within a Hamming distance using a range join on segment popcounts.

Each fingerprint is split into 32 two-bit segments whose popcounts form a 32-dimensional point.
Flipping a bit changes one coordinate by one, so the Manhattan distance is a lower bound on the
Hamming distance. Points within distance ``k`` differ along at most ``k`` axes. With the axes
grouped into bands, such points therefore share a cell in one of the grids that exclude ``k``
bands. Within a cell, points are swept in order of distance from the origin, pairs beyond the
Manhattan bound are pruned, and the remaining candidates are verified by exact Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.corpus import store
from staylake.operators.joins import lookup

AXES = 32
# Maximum points per sweep. Larger cells are split into blocks and swept in pairs, doubling this.
CELL_POINTS = 1000

_LOW_BITS = int("01" * AXES, 2)
# Cost model: the probability that two random segments have equal popcounts, and the cost of
# shuffling one row, measured in pair comparisons.
_EQUAL_COUNT_CHANCE = 3 / 8
_TESTS_PER_ROW = 50


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges ``a, b`` between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance``. Each batch
    of cells emits at most one edge per point, regardless of how many pairs match.
    """
    if not 0 <= max_distance < AXES:
        raise ValueError(
            f"The bit distance must be from 0 to {AXES - 1}, not {max_distance}"
        )
    mask_literals = ", ".join(
        f"{mask}L" for mask in grid_masks(fingerprints.count(), max_distance)
    )
    cell_assignments = (
        fingerprints.select(
            "fingerprint", popcount_embedding(F.col("fingerprint")).alias("point")
        )
        .selectExpr("*", f"explode(array({mask_literals})) AS grid")
        .selectExpr("xxhash64(grid, point & grid) AS cell", "point", "fingerprint")
    )
    block_counts = cell_assignments.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {CELL_POINTS}) AS blocks")
    )
    block_pairs = (
        lookup(cell_assignments, store(block_counts.where("blocks > 1")), ["cell"])
        .fillna({"blocks": 1})
        .selectExpr("*", "pmod(xxhash64(fingerprint), blocks) AS own")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .groupBy("cell", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.expr("collect_list(struct(point, fingerprint)) AS members"))
    )
    candidate_groups = block_pairs.select("members").where("size(members) > 1")
    return candidate_groups.mapInArrow(
        partial(_find_batch_edges, max_distance=max_distance), "a long, b long"
    )


def popcount_embedding(fingerprint: Column) -> Column:
    """Encode segment popcounts in unary (00, 01, 11), so XOR popcounts are Manhattan distances."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the axes it partitions on.

    More bands mean more grids with sparser cells. Every band count finds the same pairs, so the
    cheapest for ``n_points`` is used: at distance 3, 4 grids for thousands and 56 for ten billion.
    """

    def estimate_cost(n_bands: int) -> float:
        points_per_cell = n_points * _EQUAL_COUNT_CHANCE ** (
            AXES * (1 - max_distance / n_bands)
        )
        return math.comb(n_bands, max_distance) * (_TESTS_PER_ROW + points_per_cell)

    n_bands = min(range(max_distance + 1, AXES + 1), key=estimate_cost)
    masks = (
        sum(
            0b11 << 2 * axis
            for axis in range(AXES)
            if axis % n_bands not in excluded_bands
        )
        for excluded_bands in combinations(range(n_bands), max_distance)
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _find_batch_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = pc.list_parent_indices(batch["members"]).to_numpy()
        points, fingerprints = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        parents = np.arange(len(distinct))
        for a, b in _pairs_in_range(cells, points, max_distance):
            is_match = _popcount(fingerprints[a] ^ fingerprints[b]) <= max_distance
            _union(parents, nodes[a[is_match]], nodes[b[is_match]])
        non_roots = np.flatnonzero(parents != np.arange(len(distinct)))
        yield pa.record_batch(
            {"a": distinct[non_roots], "b": distinct[_find_roots(parents, non_roots)]}
        )


def _pairs_in_range(
    cells: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-cell points within the Manhattan distance, in bounded batches."""
    sort_keys = cells * 4 * AXES + _popcount(points)
    order = sort_keys.argsort()
    window_ends = sort_keys[order].searchsorted(
        sort_keys[order] + max_distance, "right"
    )
    active, offset = np.arange(len(order)), 1
    while len(active := active[active + offset < window_ends[active]]):
        a, b = order[active], order[active + offset]
        in_range = _popcount(points[a] ^ points[b]) <= max_distance
        yield a[in_range], b[in_range]
        offset += 1


def _union(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        a, b = a[a != b], b[a != b]
        parents[np.maximum(a, b)] = np.minimum(a, b)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
