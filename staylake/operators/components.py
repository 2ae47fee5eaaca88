"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import lookup, lookup_each
from staylake.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``a, b`` edge list with its ``component``'s minimum node id.

    Each iteration merges every node into its neighbour with the lowest hash, until no edges
    remain. This shrinks the graph by a constant factor regardless of topology, so a path of a
    million edges takes about 30 iterations. To avoid skew, the edges of high-degree nodes only go
    through aggregations and salted joins. Node ids are 64-bit integers; self-loops are ignored.
    """
    mappings = []
    edges = _distinct_edges(edges)
    while not (mappings and edges.isEmpty()):
        mappings.append(materialize(_merge_into_neighbours(edges, seed=len(mappings))))
        edges = _distinct_edges(_contract(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(
            mapping, labels.selectExpr("node AS label", "label AS final"), ["label"]
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, label) AS label")
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(lookup(labels, component_ids, ["label"], "inner").drop("label"))


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum node id of each row's connected component as ``output_col``.

    ``node_col`` must be unique. Isolated nodes get their own id.
    """
    labels = connected_components(edges).toDF(node_col, output_col)
    return df.join(labels, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def with_hash(endpoint: str) -> str:
        return f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({with_hash('a')}, {with_hash('b')}) AS offer",
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.node", "offer.hash").alias("label")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookups = [
        (mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
        for endpoint in ("a", "b")
    ]
    return lookup_each(edges, lookups, "inner").selectExpr("new_a AS a", "new_b AS b")
