"""Checks Parquet can't enforce: unique, non-null and foreign keys, and cross-model consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import zero_if_missing
from staylake.schemas import FACT_VALUES
from staylake.sources.models import Star

ORPHAN_RULES = {
    "host_id": "orphan_host",
    "location_id": "orphan_location",
    "review_id": "orphan_review",
}


class ConstraintError(ValueError):
    """Raised for duplicate, null or orphaned keys. ``rows_by_rule`` counts the violating rows."""

    def __init__(self, rows_by_rule: dict[str, int]):
        super().__init__(
            ", ".join(f"{rule}: {n} rows" for rule, n in rows_by_rule.items())
        )
        self.rows_by_rule = rows_by_rule


def find_constraint_violations(star: Star, incoming: DataFrame) -> DataFrame:
    """Return ``rule, key_value, n_rows`` for violations in the star schema and incoming records.

    Rows are counted per key before any join, so a key with many facts joins as a single row.
    """
    stored_ids = star.facts.selectExpr(
        "accommodation_id AS key_value", "true AS is_stored"
    )
    incoming_ids = incoming.where("id IS NOT NULL").selectExpr(
        "cast(id AS string)", "false"
    )
    violations = (
        stored_ids.union(incoming_ids)
        .groupBy("key_value")
        .agg(
            F.expr("count_if(is_stored) AS duplicate_id"),
            F.expr("if(every(is_stored), 0, count(*)) AS incoming_duplicate_id"),
        )
        .unpivot("key_value", None, "rule", "n_rows")
        .where("n_rows > 1")
        .select("rule", "key_value", "n_rows")
    )
    for key, dimension in star.dimensions.items():
        orphan_keys = star.facts.groupBy(key).count().join(dimension, key, "left_anti")
        violations = violations.union(
            orphan_keys.selectExpr(
                f"'{ORPHAN_RULES[key]}'", f"cast({key} AS string)", "count"
            )
        )
    null_counts = incoming.selectExpr(
        "count_if(id IS NULL) AS incoming_null_id",
        "count_if(host_id IS NULL) AS incoming_null_host",
    ).unpivot([], None, "rule", "n_rows")
    return violations.unionByName(
        null_counts.where("n_rows > 0"), allowMissingColumns=True
    )


def enforce_constraints(star: Star, incoming: DataFrame) -> None:
    """Raise ``ConstraintError`` if the star schema or incoming records violate any constraint."""
    violation_counts = (
        find_constraint_violations(star, incoming)
        .groupBy("rule")
        .sum("n_rows")
        .collect()
    )
    if violation_counts:
        raise ConstraintError(dict(sorted(violation_counts)))


def reconcile_models(documents: DataFrame, facts: DataFrame) -> DataFrame:
    """Report whether each listing is missing or duplicated in a model, or which fields differ.

    Aggregates the union of both models, since duplicates on both sides would fan out in a join.
    """

    def prepare_for_comparison(
        df: DataFrame, id_column: str, struct_name: str
    ) -> DataFrame:
        return df.withColumn("price", zero_if_missing("price")).select(
            F.col(id_column).cast("string").alias("listing_id"),
            F.struct(*FACT_VALUES).alias(struct_name),
        )

    differing_fields_sql = ", ".join(
        f"if(document.{c} <=> fact.{c}, NULL, '{c}')" for c in FACT_VALUES
    )
    return (
        prepare_for_comparison(documents, "id", "document")
        .unionByName(
            prepare_for_comparison(facts, "accommodation_id", "fact"),
            allowMissingColumns=True,
        )
        .groupBy("listing_id")
        .agg(
            F.expr("count(document) AS n_documents"),
            F.expr("count(fact) AS n_facts"),
            F.expr("max(document) AS document"),
            F.expr("max(fact) AS fact"),
        )
        .selectExpr(
            "listing_id",
            "n_documents",
            "n_facts",
            """CASE WHEN n_facts = 0 THEN 'documents_only'
                    WHEN n_documents = 0 THEN 'star_only'
                    WHEN n_documents > 1 OR n_facts > 1 THEN 'repeated'
                    WHEN document = fact THEN 'same'
                    ELSE 'different' END AS status""",
            f"concat_ws(',', {differing_fields_sql}) AS differing_fields",
        )
        .withColumn(
            "differing_fields",
            F.expr("if(status = 'different', differing_fields, NULL)"),
        )
    )
