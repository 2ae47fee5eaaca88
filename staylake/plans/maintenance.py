"""Update stored tables and clean up after duplicate or interrupted loads.

Every job writes a new version of its tables, so a failed run leaves the old one readable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from staylake.functions.digests import content_digest
from staylake.functions.ordering import recency_key
from staylake.functions.predicates import all_not_null, has_coordinates
from staylake.operators.dimensions import deduplicate_dimension, replace_nan_with_null
from staylake.operators.joins import lookup, lookup_each
from staylake.operators.nesting import flatten
from staylake.operators.selection import first_per_key
from staylake.plans.cleaning import DOCUMENT_REQUIRED, STAR_REQUIRED, clean_for_tables
from staylake.plans.document_load import quarantine_invalid, to_documents, with_doc_no
from staylake.plans.star_load import complete_pending_loads
from staylake.schemas import COLLECTION, FACT_VALUES, LONG, TEXT
from staylake.scratch import materialize
from staylake.session import run_concurrently
from staylake.sources.models import CollectionStore, Dimension, StarStore
from staylake.sources.table import Table


def upsert_documents(records: DataFrame, store: CollectionStore) -> DataFrame:
    """Upsert one document per listing: its latest valid record, else its latest stored document.

    Returns the new collection with an ``action`` column. Invalid records are quarantined.
    """
    quarantine_invalid(records, store)
    valid = to_documents(records.where(all_not_null(DOCUMENT_REQUIRED)))
    incoming = with_doc_no(valid, "src_order", store.documents).selectExpr(
        *COLLECTION.names, "exported_at", "true AS is_new"
    )
    stored = store.documents.read().selectExpr("*", "false AS is_new")
    action_sql = """
        CASE WHEN every(is_new) THEN 'inserted' WHEN any(is_new) THEN 'replaced'
             ELSE 'kept' END AS action"""
    latest_document = F.max_by(
        F.struct(*COLLECTION.names), F.struct("is_new", "exported_at", "doc_no")
    )
    merged = (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy("id")
        .agg(latest_document.alias("document"), F.expr(action_sql))
    )
    return store.documents.widened(action=TEXT).replace(
        merged.select("document.*", "action")
    )


def dedupe_documents(collection: Table) -> DataFrame:
    """Keep each listing's latest document. Returns them with ``n_copies`` and ``n_versions``."""
    documents = collection.read()
    flattened = flatten(documents)
    versions = flattened.groupBy("id", content_digest(flattened, "doc_no")).agg(
        F.expr("count(*) AS copies"), F.expr("max(doc_no) AS doc_no")
    )
    latest = versions.groupBy("id").agg(
        F.expr("max(doc_no) AS doc_no"),
        F.expr("sum(copies) AS n_copies"),
        F.expr("count(*) AS n_versions"),
    )
    deduplicated = documents.join(latest.drop("id"), "doc_no")
    return collection.widened(n_copies=LONG, n_versions=LONG).replace(deduplicated)


def refresh_facts(records: DataFrame, facts: Table) -> DataFrame:
    """Update stored facts from their latest records. Returns all facts with a ``changed`` flag.

    Keys are unchanged and unknown listings are not inserted.
    """
    valid = records.where(all_not_null(["id", "minimum_nights", "availability_365"]))
    values = F.struct(*FACT_VALUES)
    per_listing = clean_for_tables(valid).groupBy("accommodation_id")
    latest = per_listing.agg(F.max_by(values, recency_key()).alias("new"))
    matched = lookup(replace_nan_with_null(facts.read()), latest, ["accommodation_id"])
    refreshed = matched.withColumns(
        {
            "changed": F.coalesce(F.col("new") != values, F.lit(False)),
            **{
                name: F.expr(f"if(new IS NULL, {name}, new.{name})")
                for name in FACT_VALUES
            },
        }
    )
    return facts.widened(changed=BooleanType()).replace(refreshed)


def compact_dimensions(store: StarStore) -> DataFrame:
    """Deduplicate the location and review dimensions, keeping the lowest key per set of values.

    Returns ``dimension, old_id, new_id, n_facts`` for every original row. Foreign keys are remapped
    before any row is deleted, so an interrupted run preserves referential integrity.
    """
    complete_pending_loads(store)
    tables = (store.locations, store.reviews)
    mappings = run_concurrently(
        store.spark, *(partial(_build_canonical_key_map, table) for table in tables)
    )
    canonical_key_maps = {
        table.key: mapping for table, mapping in zip(tables, mappings)
    }
    duplicate_key_maps = {
        key: mapping.where(f"{key} != new_{key}")
        for key, mapping in canonical_key_maps.items()
    }

    facts = lookup_each(
        store.facts.read(),
        [(mapping, [key]) for key, mapping in duplicate_key_maps.items()],
    )
    facts = store.facts.replace(
        facts.withColumns(
            {key: F.coalesce(f"new_{key}", key) for key in duplicate_key_maps}
        )
    )

    def compact(table: Dimension) -> DataFrame:
        key = table.key
        table.replace(table.read().join(duplicate_key_maps[key], key, "left_anti"))
        fact_counts = canonical_key_maps[key].join(
            facts.groupBy(key).count(), key, "left"
        )
        return fact_counts.selectExpr(
            f"{key} AS old_id", f"new_{key} AS new_id", "coalesce(count, 0) AS n_facts"
        )

    return _run_per_dimension(tables, compact)


def prune_dimensions(store: StarStore) -> DataFrame:
    """Remove the dimension rows that no fact refers to. Returns their ``dimension, row_id``.

    Pending loads are completed first, since their dimension rows have no referencing facts yet.
    """
    complete_pending_loads(store)
    facts = store.facts.read()

    def prune(table: Dimension) -> DataFrame:
        key, stored = table.key, table.read()
        used_keys = facts.select(key).distinct()
        unused_keys = materialize(stored.select(key).join(used_keys, key, "left_anti"))
        table.replace(stored.join(unused_keys, key, "left_anti"))
        return unused_keys.toDF("row_id")

    return _run_per_dimension(store.dimensions, prune)


def repair_orphans(records: DataFrame, store: StarStore) -> DataFrame:
    """Backfill missing dimension rows that facts refer to, using a running export.

    Each key takes its values from the first complete record of a listing that references it; hosts
    use their own first complete record. Returns ``dimension, row_id, n_facts, src_order`` per
    orphaned key. ``src_order`` is null if the export has no such record and the key stays orphaned.
    """
    complete_pending_loads(store)
    facts = store.facts.read()
    complete_records = clean_for_tables(
        records.where(all_not_null(["id", *STAR_REQUIRED]) & has_coordinates())
    )

    def repair(table: Dimension) -> DataFrame:
        key, value_columns = table.key, table.values
        fact_counts = facts.groupBy(key).agg(F.count("*").alias("n_facts"))
        orphan_keys = materialize(fact_counts.join(table.read(), key, "left_anti"))
        if key in complete_records.columns:
            source_records = lookup(complete_records, orphan_keys, [key], "left_semi")
        else:
            orphan_facts = lookup(facts, orphan_keys, [key], "left_semi").select(
                "accommodation_id", key
            )
            listing_values = complete_records.select(
                "accommodation_id", *value_columns, "src_order"
            )
            first_records = first_per_key(
                listing_values, ["accommodation_id"], "src_order"
            )
            source_records = lookup(
                materialize(orphan_facts.distinct()),
                first_records,
                ["accommodation_id"],
                "inner",
            )
        rebuilt = first_per_key(
            source_records.select(key, *value_columns, "src_order"), [key], "src_order"
        )
        inserted = table.widened("src_order").append(rebuilt)
        report = orphan_keys.join(inserted, key, "left")
        return report.selectExpr(f"{key} AS row_id", "n_facts", "src_order")

    return _run_per_dimension(store.dimensions, repair)


def _run_per_dimension(
    tables: Sequence[Dimension], job: Callable[[Dimension], DataFrame]
) -> DataFrame:
    """Run a job per dimension concurrently and union the reports with a ``dimension`` column."""
    reports = run_concurrently(
        tables[0].spark, *(partial(job, table) for table in tables)
    )
    labelled_reports = (
        report.selectExpr(f"'{table.name}' AS dimension", "*")
        for table, report in zip(tables, reports)
    )
    return reduce(DataFrame.union, labelled_reports)


def _build_canonical_key_map(table: Dimension) -> DataFrame:
    """Map each dimension key to ``new_<key>``, the lowest key with the same values."""
    stored = replace_nan_with_null(table.read())
    new_key = f"new_{table.key}"
    canonical_rows = deduplicate_dimension(stored, table.key).withColumnRenamed(
        table.key, new_key
    )
    matched = lookup(stored, canonical_rows, table.values, "inner", null_safe=True)
    return materialize(matched.select(table.key, new_key))
