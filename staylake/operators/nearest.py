"""Exact nearest-neighbour search over a packed R-tree, with one join per level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.ordering import z_order
from staylake.operators.joins import lookup
from staylake.operators.numbering import number_rows
from staylake.scratch import materialize

FAN_OUT = 32

_POINT = ("area", "latitude", "longitude")


def with_nearest(queries: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to each query point the ``source`` value of the nearest source in the same area.

    Both inputs need ``area``, ``latitude`` and ``longitude``. Distance is Euclidean in degrees,
    with no limit, and ties go to the lowest ``source``. Areas without sources yield null.

    Sources are sorted in Z-order and packed recursively into bounding boxes of ``FAN_OUT``
    children. At each level, a query visits only the boxes that may contain its nearest source, so
    its cost is logarithmic in the area's size, regardless of source density or distance.
    """
    leaves, *box_levels = _build_tree_levels(sources)
    frontier = (
        queries.select(*_POINT).distinct().withColumn("parent", F.lit(0).cast("long"))
    )
    for level in reversed(box_levels):
        frontier = _prune_boxes(
            lookup(materialize(frontier), level, ["area", "parent"], "inner")
        )
    distance = _squared_distance("latitude - south", "longitude - west")
    nearest = (
        lookup(materialize(frontier), leaves, ["area", "parent"], "inner")
        .groupBy(*_POINT)
        .agg(F.expr(f"min(struct({distance} AS distance, source)).source AS source"))
    )
    return lookup(queries, materialize(nearest), _POINT)


def _build_tree_levels(sources: DataFrame) -> list[DataFrame]:
    """Build the tree levels, leaves first. All top-level nodes in an area have parent 0."""
    distinct = sources.groupBy(*_POINT).agg(F.min("source").alias("source"))
    with_z_order = distinct.withColumn("_z", z_order("latitude", "longitude"))
    numbered = number_rows(
        with_z_order, ["area", "_z", "latitude", "longitude"], "node", start=0
    )
    level = numbered.selectExpr(
        "area",
        "node",
        "source",
        *(f"latitude AS {side}" for side in ("south", "north")),
        *(f"longitude AS {side}" for side in ("west", "east")),
    )
    max_nodes_per_area = (
        level.groupBy("area").count().agg(F.max("count")).first()[0] or 0
    )
    levels = []
    while max_nodes_per_area > FAN_OUT:
        levels.append(level.withColumn("parent", F.expr(f"node div {FAN_OUT}")))
        boxes = levels[-1].groupBy("area", F.col("parent").alias("node"))
        level = materialize(
            boxes.agg(
                *(F.min(side).alias(side) for side in ("south", "west")),
                *(F.max(side).alias(side) for side in ("north", "east")),
            )
        )
        max_nodes_per_area /= FAN_OUT
    return [*levels, level.withColumn("parent", F.lit(0).cast("long"))]


def _prune_boxes(boxes: DataFrame) -> DataFrame:
    """Drop boxes whose minimum distance exceeds the upper bound on the nearest-source distance."""

    def axis_distances(value: str, low: str, high: str) -> tuple[str, str, str]:
        side_distances = f"abs({value} - {low}), abs({value} - {high})"
        min_distance = f"greatest({low} - {value}, {value} - {high}, 0)"
        return min_distance, f"least({side_distances})", f"greatest({side_distances})"

    lat_dist, lat_near, lat_far = axis_distances("latitude", "south", "north")
    lon_dist, lon_near, lon_far = axis_distances("longitude", "west", "east")
    # MINMAXDIST upper bound: every side of a box touches a source, at worst at its far corner.
    bound = f"least({_squared_distance(lat_near, lon_far)}, {_squared_distance(lat_far, lon_near)})"
    return (
        boxes.withColumn(
            "reach", F.min(F.expr(bound)).over(Window.partitionBy(*_POINT))
        )
        .where(f"{_squared_distance(lat_dist, lon_dist)} <= reach")
        .selectExpr(*_POINT, "node AS parent")
    )


def _squared_distance(lat_delta: str, lon_delta: str) -> str:
    return f"(({lat_delta}) * ({lat_delta}) + ({lon_delta}) * ({lon_delta}))"
