"""Tests for table state after maintenance jobs, including interrupted runs and reruns."""

from __future__ import annotations

import pytest

from staylake.operators.dimensions import replace_nan_with_null
from staylake.operators.nesting import flatten
from staylake.plans import hosts, maintenance, migration, star_load
from staylake.sources.catalog import (
    read_table,
    create_scratch_collection,
    create_scratch_star,
)
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.builders import make_csv_text, documents, make_exports_df
from tests.comparing import collect_sorted_tuples, collect_tuples
from tests.stopping import Stopped, fail_before_commit


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def export(spark, data_dir):
    return read_table(spark, data_dir, "listing_rows")


def collect_denormalized_facts(store):
    return collect_sorted_tuples(
        replace_nan_with_null(store.read().joined(how="left")).drop(
            "location_id", "review_id"
        )
    )


def test_host_merge_and_upsert_are_idempotent(spark, data_dir, export):
    table = create_scratch_star(spark, data_dir).hosts
    assert not hosts.merge_hosts(export, table).isEmpty()
    assert hosts.merge_hosts(export, table).isEmpty()
    assert ("updated",) in collect_tuples(hosts.upsert_hosts(export, table), "action")
    assert set(collect_tuples(hosts.upsert_hosts(export, table), "action")) == {
        ("unchanged",)
    }


def test_document_upsert_is_idempotent(spark, data_dir, export):
    store = create_scratch_collection(spark, data_dir)
    first_result, second_result = (
        collect_sorted_tuples(
            flatten(maintenance.upsert_documents(export, store)).drop(
                "doc_no", "action"
            )
        )
        for _ in range(2)
    )
    assert first_result == second_result
    assert not store.quarantine.read().isEmpty()
    assert set(
        collect_tuples(maintenance.dedupe_documents(store.documents), "n_copies")
    ) == {(1,)}
    assert store.documents.read().select("doc_no").distinct().count() == len(
        first_result
    )


def test_interrupted_refresh_leaves_facts_unchanged(spark, data_dir, export):
    store = create_scratch_star(spark, data_dir)
    original_facts = collect_denormalized_facts(store)
    with fail_before_commit("fact_accommodation"), pytest.raises(Stopped):
        maintenance.refresh_facts(export, store.facts)
    assert collect_denormalized_facts(store) == original_facts
    maintenance.refresh_facts(export, store.facts)
    assert collect_tuples(
        maintenance.refresh_facts(export, store.facts), "changed"
    ) == [(False,)] * len(original_facts)


def test_dimension_compaction_and_pruning_preserve_fact_values(spark, data_dir):
    store = create_scratch_star(spark, data_dir)
    original_facts = collect_denormalized_facts(store)
    review_count = store.reviews.read().count()
    with fail_before_commit("dim_reviews"), pytest.raises(Stopped):
        maintenance.compact_dimensions(store)
    assert collect_denormalized_facts(store) == original_facts

    merged_count = (
        maintenance.compact_dimensions(store).where("old_id != new_id").count()
    )
    assert maintenance.compact_dimensions(store).where("old_id != new_id").isEmpty()
    pruned_count = (
        maintenance.prune_dimensions(store).where("dimension = 'reviews'").count()
    )
    assert (
        merged_count
        and store.reviews.read().count() == review_count - merged_count - pruned_count
    )
    assert collect_denormalized_facts(store) == original_facts


def test_pruning_preserves_dimension_rows_from_interrupted_load(spark):
    store = create_scratch_star(spark)
    star_load.write_dimensions(
        store,
        star_load.accept_exports(make_exports_df(spark, make_csv_text({})), store),
    )
    assert maintenance.prune_dimensions(store).isEmpty()
    assert store.read().joined().count() == 1


def test_repaired_foreign_keys_are_no_longer_orphaned(spark, data_dir, export):
    store = create_scratch_star(spark, data_dir)
    orphans_df = maintenance.repair_orphans(export, store)
    unresolved_orphans = collect_sorted_tuples(orphans_df.where("src_order IS NULL"))
    assert len(unresolved_orphans) < orphans_df.count()
    assert (
        collect_sorted_tuples(maintenance.repair_orphans(export, store))
        == unresolved_orphans
    )


def test_round_trip_migration_preserves_valid_documents(spark):
    valid_overrides = [
        {"id": n, "host_name": f"Host {n % 2}", "last_review": ""} for n in range(5)
    ]
    documents_df = documents(
        spark,
        *valid_overrides,
        {"id": 8, "latitude": float("nan")},
        {"id": 9, "host": None},
    )
    star = create_scratch_star(spark)
    rejected_df = migration.documents_to_star(documents_df, star)
    assert collect_sorted_tuples(rejected_df) == [
        (6, 8, "latitude"),
        (7, 9, "calculated_host_listings_count"),
    ]
    with pytest.raises(ValueError, match="new star"):
        migration.documents_to_star(documents_df, star)

    sample_fact_df = star.facts.read().limit(1)
    star.facts.append(
        sample_fact_df.replace(
            sample_fact_df.first().accommodation_id, "B-7", "accommodation_id"
        )
    )
    star.facts.append(sample_fact_df.replace(1, 99, "review_id"))
    result = migration.star_to_documents(star.read(), create_scratch_collection(spark))
    assert collect_sorted_tuples(result.refused, "reason") == [
        ("bad_id",),
        ("orphan_review",),
    ]
    assert (
        collect_sorted_tuples(result.documents.drop("doc_no"))
        == collect_tuples(documents_df.drop("doc_no"))[:5]
    )
