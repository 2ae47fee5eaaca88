"""Migrate stored listings between the document model and the star schema.

Both directions are lossy: the star schema has no last review date, and documents have no
host id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import first_failed_check, first_null_column
from staylake.operators.dimensions import build_dimension, replace_nan_with_null
from staylake.operators.joins import lookup, lookup_each
from staylake.operators.nesting import flatten, nest
from staylake.operators.selection import last_per_key
from staylake.plans.cleaning import STAR_REQUIRED, clean_for_tables
from staylake.plans.document_load import DocumentLoadResult, append_documents
from staylake.plans.integrity import ORPHAN_RULES
from staylake.plans.star_load import complete_pending_loads
from staylake.schemas import FACTS, SUB_DOCUMENTS, TEXT, build_schema
from staylake.scratch import materialize
from staylake.session import run_concurrently
from staylake.sources.models import CollectionStore, Star, StarStore
from staylake.sources.table import Table


def star_to_documents(star: Star, store: CollectionStore) -> DocumentLoadResult:
    """Append a document for every fact with a numeric id and all three dimension rows.

    Other facts are written to the collection's ``rejected_facts`` folder with a rejection reason.
    """
    dimensions = [
        (dimension.withColumn(f"has_{key}", F.lit(True)), [key])
        for key, dimension in star.dimensions.items()
    ]
    rejection_rules = {
        "bad_id": r"accommodation_id NOT RLIKE r'^[0-9]{1,18}\z'",
        **{rule: f"has_{key} IS NULL" for key, rule in ORPHAN_RULES.items()},
    }
    validated = materialize(
        lookup_each(star.facts, dimensions).withColumns(
            {
                "reason": first_failed_check(rejection_rules),
                "place": F.monotonically_increasing_id() + 1,
            }
        )
    )
    listings = replace_nan_with_null(validated.where("reason IS NULL")).withColumns(
        {"id": F.col("accommodation_id").try_cast("long"), "last_review": F.lit("")}
    )
    rejected_table = Table(store.spark, f"{store.path}/rejected_facts", FACTS).widened(
        reason=TEXT
    )
    return DocumentLoadResult(
        *run_concurrently(
            store.spark,
            lambda: append_documents(
                store.documents, nest(listings, SUB_DOCUMENTS), "place"
            ),
            lambda: rejected_table.append(validated.where("reason IS NOT NULL")),
        )
    )


def documents_to_star(documents: DataFrame, store: StarStore) -> DataFrame:
    """Populate a new star schema from each listing's latest document, identifying hosts by name.

    Returns the rows written to ``rejected_documents``, each with its first missing required column.
    """
    if any(
        table.folders() for table in (store.accepted, store.facts, *store.dimensions)
    ):
        raise ValueError(
            "Migrate into a new star: hosts told apart by name match no stored host."
        )
    required_columns = [
        "latitude",
        "longitude",
        *(name for name in STAR_REQUIRED if name != "host_id"),
    ]
    latest = last_per_key(flatten(documents), ["id"], "doc_no")
    validated = materialize(
        latest.withColumn("reason", first_null_column(required_columns))
    )
    rejected = Table(
        store.spark,
        f"{store.path}/rejected_documents",
        build_schema("doc_no", "id", reason=TEXT),
    ).append(validated.where("reason IS NOT NULL"))

    records = clean_for_tables(
        validated.where("reason IS NULL").withColumnRenamed("doc_no", "src_order")
    )
    hosts = build_dimension(records, ["host_name"], "host_id", "src_order")
    store.accepted.append(lookup(records, hosts, ["host_name"], "inner"))
    complete_pending_loads(store)
    return rejected
