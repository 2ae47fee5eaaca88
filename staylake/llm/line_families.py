"""Cluster lines into families: variants of the same line, or lines that share a passage.

These lines share many join keys, so a join would emit every pair of them for each shared key.
Instead, a family enters the join once per key. Family assignment affects only the cost of a
search, never its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.bloom import hash_partition, bloom_prefilter
from staylake.llm.corpus import store

_ANCHOR_CHARS = 32
_MIN_LINES = 4
# A key is pooled for the whole family if at least one in this many members has it.
_MEMBERS_PER_HOLDER = 32


def find_families(lines: DataFrame) -> DataFrame:
    """Return each clustered ``line`` with its ``family``, ``members`` count and family ``head``.

    A line's anchors are its suffix and its sentence prefixes. Lines in the same length ``band``
    are grouped by their most frequent anchor. The head is the member with the highest total anchor
    frequency, with ties going to the earliest line.
    """
    width_expr = f"least({_ANCHOR_CHARS}, int(band div 2))"
    parts_expr = (
        rf"array_distinct(array_append(split(text, '\\.'), right(text, {width_expr})))"
    )
    anchors = (
        lines.selectExpr(
            "line", "rank", "size", "band", f"explode({parts_expr}) AS part"
        )
        .where(f"octet_length(part) >= {width_expr}")
        .selectExpr(
            "line", "rank", "size", f"xxhash64(band, left(part, {width_expr})) AS mark"
        )
    )
    frequent_anchors = store(
        anchors.groupBy("mark").count().where(f"count >= {_MIN_LINES}")
    )
    members = store(
        bloom_prefilter(anchors, frequent_anchors.select("mark"))
        .join(frequent_anchors, "mark")
        .groupBy("line", "rank", "size")
        .agg(
            F.expr("max(struct(count, mark)).mark AS family"),
            F.sum("count").alias("typical"),
        )
    )
    families = members.groupBy("family").agg(
        F.count("*").alias("members"),
        F.expr("min_by(line, struct(-typical, rank)) AS head"),
    )
    return members.join(store(families.where("members > 1")), "family").drop(
        "rank", "typical"
    )


def partition_with_family(
    lines: DataFrame, families: DataFrame, n_partitions: int
) -> DataFrame:
    """Hash-partition the lines and add ``family`` and ``members``, null for unclustered lines."""
    # Union and aggregate, because a join would shuffle the texts a second time.
    combined = hash_partition(
        lines.unionByName(families, allowMissingColumns=True), "line", n_partitions
    )
    value_cols = *lines.drop("line", "size", "rank").columns, "family", "members"
    agg_exprs = (F.first(name, ignorenulls=True).alias(name) for name in value_cols)
    return combined.groupBy("task", "line", "size").agg(*agg_exprs)


def pool_keys(postings: DataFrame) -> DataFrame:
    """Collapse a family's postings for each widely shared key into a single ``pooled`` row.

    ``postings`` should already be materialized. A pooled row uses the family id as its ``line``
    and covers the original rows' positions (``low`` to ``high``) and lengths (``size`` to
    ``longest``). An unclustered line is treated as its own family. Rows with different ``indexed``
    values are pooled separately.
    """
    clustered = postings.where("family IS NOT NULL")
    group_cols = ["key", "indexed", "family"]
    range_exprs = (
        "min(size) AS size",
        "max(size) AS longest",
        "min(low) AS low",
        "max(high) AS high",
    )
    pooled = clustered.groupBy(*group_cols, "members").agg(
        F.count("*").alias("holders"), *map(F.expr, range_exprs)
    )
    pooled = pooled.where(f"holders > 1 AND holders * {_MEMBERS_PER_HOLDER} >= members")
    pooled = store(pooled.drop("holders", "members"))

    unclustered = postings.where("family IS NULL").withColumn("family", F.col("line"))
    unpooled = (
        store(clustered.join(pooled, group_cols, "left_anti"))
        .unionByName(unclustered)
        .drop("members")
    )
    unpooled = unpooled.selectExpr("*", "size AS longest", "false AS pooled")
    return unpooled.unionByName(
        pooled.selectExpr("*", "family AS line", "true AS pooled")
    )
