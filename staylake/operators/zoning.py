"""Distributed k-means clustering per area, run for all areas at once regardless of their size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import lookup
from staylake.operators.kernels import refine_centres, seed_centres
from staylake.scratch import materialize

MAX_PASSES = 200

# Points are aggregated into a polar grid around each centre. Rings widen with distance, so the
# cells suit zones of any extent, and there are at most 175 rings of 52 sectors.
_RING_EXPR = "floor(6 * log2(greatest(reach, 1e-6))) AS ring"
_SECTOR_EXPR = "floor(8 * atan2(y - ys[zone - 1], x - xs[zone - 1])) AS sector"


def with_zones(df: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Add ``zone`` (1-based), ``centre_x`` and ``centre_y`` to rows with ``area``, ``x`` and ``y``.

    Each area gets ``k`` non-empty zones, or one per distinct point if that is fewer. Each row is
    assigned to the nearest centre, and each centre is within ``tolerance`` of its rows' mean.

    Each iteration assigns all points in Spark and aggregates them into a bounded number of grid
    cells per area. The cells give the exact means, and many Lloyd steps on them cost less than one
    on the points. The initial centres are seeded from a similar grid around the area's centroid.
    An area is excluded from further iterations once it has converged.
    """
    points = materialize(df.groupBy("area", "x", "y").agg(F.count("*").alias("weight")))
    area_type = points.schema["area"].dataType.simpleString()
    schema = f"area {area_type}, xs array<double>, ys array<double>, settled boolean"
    centroid_exprs = (
        F.expr(f"array(round(avg({axis}), 4)) AS {axis}s") for axis in "xy"
    )
    seed_cells = _aggregate_cells(
        _assign_to_nearest_centre(
            points, materialize(points.groupBy("area").agg(*centroid_exprs)), 1
        )
    )
    centres = materialize(
        seed_cells.groupBy("area").applyInArrow(lambda t: seed_centres(t, k), schema)
    )

    converged = []
    for _ in range(MAX_PASSES):
        cells = _aggregate_cells(_assign_to_nearest_centre(points, centres, k)).groupBy(
            "area"
        )
        refined = materialize(
            cells.applyInArrow(lambda t: refine_centres(t, tolerance), schema)
        )
        converged.append(refined.where("settled"))
        centres = refined.where("NOT settled")
        if centres.isEmpty():
            return _assign_to_nearest_centre(
                df, reduce(DataFrame.union, converged), k
            ).selectExpr(
                *df.columns,
                "zone",
                "xs[zone - 1] AS centre_x",
                "ys[zone - 1] AS centre_y",
            )
    raise RuntimeError(
        f"Zones did not settle in {MAX_PASSES} passes; raise the tolerance."
    )


def _assign_to_nearest_centre(
    points: DataFrame, centres: DataFrame, k: int
) -> DataFrame:
    distances = ", ".join(
        f"hypot(x - get(xs, {zone}), y - get(ys, {zone}))" for zone in range(k)
    )
    return (
        lookup(points, centres, ["area"], "inner", null_safe=True)
        .selectExpr("*", f"array({distances}) AS gaps")
        .selectExpr("*", "array_min(gaps) AS reach")
        .selectExpr("*", "cast(array_position(gaps, reach) AS int) AS zone")
    )


def _aggregate_cells(assigned: DataFrame) -> DataFrame:
    return (
        assigned.groupBy(
            "area", "xs", "ys", "zone", F.expr(_RING_EXPR), F.expr(_SECTOR_EXPR)
        )
        .agg(
            F.expr("sum(x * weight) / sum(weight) AS x"),
            F.expr("sum(y * weight) / sum(weight) AS y"),
            F.expr("sum(weight) AS weight"),
            F.expr("count(*) AS n_points"),
            F.expr("max(struct(reach, x AS far_x, y AS far_y)) AS farthest"),
        )
        .select("*", "farthest.*")
        .drop("farthest")
    )
