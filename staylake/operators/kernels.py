"""NumPy steps that run inside tasks, each on an input whose size its caller has bounded."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel with their tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LLOYD_STEPS = 100


def seed_centres(cells: pa.Table, k: int) -> pa.Table:
    """First centres for one area: k-means++ and Lloyd steps on all its points, summed up in cells.

    If the cells are too few, centres repeat, and ``refine_centres`` moves those to far points.
    """
    cells = cells.sort_by([("ring", "ascending"), ("sector", "ascending")])
    places = _to_coordinates(cells, "x", "y")
    weights = cells["weight"].to_numpy()
    random = np.random.default_rng(0)
    centres = places[[weights.argmax()]]
    while len(centres) < min(k, cells["n_points"].to_numpy().sum()):
        gap = _distances(places, centres).min(axis=1)
        chance = weights * (gap / gap.max()) ** 2 if gap.any() else weights
        centres = np.vstack(
            [centres, places[random.choice(len(places), p=chance / chance.sum())]]
        )
    return _centres_row(cells, _run_lloyd(places, weights, centres), settled=False)


def refine_centres(cells: pa.Table, tolerance: float) -> pa.Table:
    """Accept or improve one area's centres, given all its points summed up in cells by zone."""
    cells = cells.sort_by([(name, "ascending") for name in ("zone", "ring", "sector")])
    centres = np.column_stack([cells["xs"][0].as_py(), cells["ys"][0].as_py()])
    places = _to_coordinates(cells, "x", "y")
    weights = cells["weight"].to_numpy()
    zones = cells["zone"].to_numpy() - 1

    empty = np.setdiff1d(np.arange(len(centres)), zones)
    if len(empty):
        centres[empty[0]] = _to_coordinates(cells, "far_x", "far_y")[
            cells["reach"].to_numpy().argmax()
        ]
        return _centres_row(cells, centres, settled=False)
    if (
        np.hypot(*(_weighted_means(places, weights, zones, centres) - centres).T).max()
        <= tolerance
    ):
        return _centres_row(cells, centres, settled=True)
    return _centres_row(cells, _run_lloyd(places, weights, centres), settled=False)


def _run_lloyd(
    places: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(LLOYD_STEPS):
        moved = _weighted_means(
            places, weights, _distances(places, centres).argmin(axis=1), centres
        )
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def _weighted_means(
    places: np.ndarray, weights: np.ndarray, zones: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Each zone's weighted mean; an empty zone keeps its centre."""
    mass = np.bincount(zones, weights, len(centres))[:, None]
    sums = np.column_stack(
        [np.bincount(zones, weights * axis, len(centres)) for axis in places.T]
    )
    return np.divide(sums, mass, out=centres.copy(), where=mass > 0)


def _distances(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.hypot(places[:, :1] - centres[:, 0], places[:, 1:] - centres[:, 1])


def _to_coordinates(table: pa.Table, x: str, y: str) -> np.ndarray:
    return np.column_stack([table[x].to_numpy(), table[y].to_numpy()])


def _centres_row(of: pa.Table, centres: np.ndarray, settled: bool) -> pa.Table:
    xs, ys = centres.T.tolist()
    return pa.table(
        {"area": of["area"].slice(0, 1), "xs": [xs], "ys": [ys], "settled": [settled]}
    )
