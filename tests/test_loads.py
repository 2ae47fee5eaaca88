"""End-to-end tests from CSV text to stored tables to queries, with hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staylake.plans import document_load, document_questions, star_load, star_questions
from staylake.plans.integrity import ConstraintError, enforce_constraints
from staylake.plans.reports import load_and_compare
from staylake.plans.validation import dry_run
from staylake.scratch import scratch_scope
from staylake.sources.models import CollectionStore, StarStore
from tests.builders import HEADER, make_csv_text, make_exports_df, records
from tests.comparing import collect_sorted_tuples, collect_tuples
from tests.stopping import Stopped, fail_before_commit

# Synthetic listings: shared dimension rows, same-name hosts, missing values, a bad price, a long id.
EIGHT_LISTINGS = f"""{HEADER.replace("id", "accommodation_id", 1)}
1,"Loft, ""top"" floor",10,Alex,Downtown,40.1,-73.1,Entire home/apt,400,2,50,,1.5,2,365,10,North
2,Garden flat,10,Alex,Downtown,40.1,-73.1,Entire home/apt,501,2,50,2023-02-01,1.5,2,365,10,North
3,Bay studio,10,Alex,Downtown,34.2,-118.2,Private room,599,2,0,,,1,0,0,South
4,Attic,11,Alex,Harbor,40.3,-73.3,Private room,300,1,7,2022-11-30,0.25,1,1,1,North
5,,12,NA,Harbor,40.4,-73.4,Shared room,$90,1,0,,,1,120,0,North
6,Cabin,13,Sam,,34.5,-118.5,Entire home/apt,350,30,120,2023-03-01,4.0,3,200,40,South
7,No coordinates,13,Sam,Hills,,-118.6,Entire home/apt,900,3,3,2021-06-15,0.1,3,30,0,South
812345678901234567,"Café
suite",13,Sam,Hills,34.7,-118.7,Hotel room,NaN,1.9,1,2020-02-29,0.02,3,10,0,South
"""


def collect_star_tables(store):
    star = store.read()
    return [
        collect_sorted_tuples(table)
        for table in (star.facts, *star.dimensions.values())
    ]


@pytest.fixture(scope="module")
def loaded(session, tmp_path_factory):
    collection_store = CollectionStore(
        session, str(tmp_path_factory.mktemp("collection"))
    )
    star_store = StarStore(session, str(tmp_path_factory.mktemp("star")))
    with scratch_scope(session):
        comparison = load_and_compare(
            make_exports_df(session, EIGHT_LISTINGS), collection_store, star_store
        ).collect()
    return collection_store, star_store, comparison


def test_document_queries_return_expected_results(loaded):
    documents_df = loaded[0].documents.read()
    assert collect_tuples(document_questions.popular_neighbourhoods(documents_df)) == [
        ("Downtown", 2, 3, 500.0),
        ("Hills", 3, 1, 900.0),
        ("nan", 30, 1, 350.0),
    ]
    assert (
        document_questions.popular_neighbourhoods(documents_df, min_price=599).count()
        == 1
    )
    assert collect_tuples(document_questions.room_types(documents_df))[0] == (
        "Entire home/apt",
        4,
    )
    assert document_questions.most_reviewed(documents_df).first().id == 6
    assert document_questions.least_reviewed(documents_df).first().id == 3
    assert collect_tuples(
        document_questions.available(documents_df, ["id", "price"])
    ) == [
        *[(1, 400.0), (2, 501.0), (6, 350.0), (5, None)],
        *[(7, 900.0), (812345678901234567, None), (4, 300.0)],
    ]
    assert collect_tuples(document_questions.active_hosts(documents_df)) == [
        ("Alex", 4),
        ("Sam", 3),
        ("nan", 1),
    ]


def test_star_queries_return_expected_results(loaded):
    star = loaded[1].read()
    assert [len(rows) for rows in collect_star_tables(loaded[1])] == [7, 4, 7, 6]
    assert collect_tuples(loaded[1].skipped.read()) == [("7",)]
    assert collect_tuples(star_questions.popular_neighbourhoods(star)) == [
        ("Downtown", 2, 3, 500.0),
        ("nan", 30, 1, 350.0),
    ]
    assert collect_tuples(star_questions.room_types(star.facts))[0] == (
        "Entire home/apt",
        3,
    )
    assert collect_tuples(star_questions.most_reviewed(star.reviews)) == [
        (4, 120, 40, 4.0)
    ]
    assert collect_tuples(star_questions.least_reviewed(star.reviews)) == [
        (2, 0, 0, 0.0)
    ]
    assert collect_tuples(
        star_questions.available(star.facts), "accommodation_id", "price"
    ) == [
        *[("1", 400.0), ("2", 501.0), ("6", 350.0)],
        *[("5", 0.0), ("812345678901234567", 0.0), ("4", 300.0)],
    ]
    expected_ranking = [("Sam", 3), ("Alex", 2), ("Alex", 1), ("nan", 1)]
    assert collect_tuples(star_questions.active_hosts(star.hosts)) == expected_ranking
    sql = (
        "SELECT count(*) FROM accommodation NATURAL JOIN dim_host WHERE host_name = :n"
    )
    assert collect_tuples(star_questions.run_sql(star, sql, {"n": "Alex"})) == [(4,)]


def test_models_differ_on_skipped_listing_and_shared_host_names(loaded):
    mismatches = {
        (r.question, r.label): (r.doc_value, r.star_value)
        for r in loaded[2]
        if not r.agree
    }
    assert mismatches == {
        ("a", "Hills"): (1, None),
        ("b", "Entire home/apt"): (4, 3),
        ("d", "available"): (7, 6),
        ("e", "Alex"): (4, 3),
    }


def test_enforce_constraints_reports_violation_counts(spark, loaded):
    enforce_constraints(loaded[1].read(), records(spark, {"id": 100}))
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(loaded[1].read(), records(spark, {"id": 1}, {"id": None}))
    assert exc_info.value.rows_by_rule == {
        "incoming_duplicate_id": 2,
        "incoming_null_id": 1,
    }


def test_dry_run_reports_rejections_per_model(spark, loaded):
    cases = [
        ({"minimum_nights": "abc"}, "bad_value", "bad_value"),
        ({"latitude": "north"}, "bad_value", "bad_value"),
        ({"number_of_reviews_ltm": ""}, "ok", "bad_value"),
        ({"host_id": 2**31}, "ok", "bad_value"),
        ({"id": "B-7"}, "bad_value", "ok"),
        ({"id": 1}, "ok", "duplicate_id"),
        ({"id": 105}, "ok", "duplicate_id"),
        ({"id": 103}, "ok", "ok"),
        ({"price": "ask", "longitude": "NA"}, "ok", "ok"),
    ]
    files = [
        make_csv_text({"id": 100 + n}, {"id": 200 + n} | case[0])
        for n, case in enumerate(cases)
    ]
    actual = collect_sorted_tuples(
        dry_run(make_exports_df(spark, *files), loaded[1].facts.read())
    )
    assert [row[1:] for row in actual] == [
        (
            2,
            doc_status,
            None if doc_status == "ok" else 2,
            star_status,
            None if star_status == "ok" else 2,
        )
        for _, doc_status, star_status in cases
    ]


def test_documents_are_appended_in_order_after_existing_rows(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path))
    files = [
        make_csv_text({"id": 3}),
        make_csv_text({"id": 1}, {"id": 2}),
        make_csv_text({"id": 9}, {"id": ""}),
    ]
    result = document_load.load_documents(
        make_exports_df(spark, *files, file_ids=[2**62, -5, 0]), store
    )
    assert collect_tuples(result.refused) == [
        (0, 2, "bad_value", 2, "id is missing or unreadable")
    ]
    before = collect_sorted_tuples(store.documents.read())
    document_load.load_documents(make_exports_df(spark, files[1]), store)
    after = collect_sorted_tuples(store.documents.read())
    assert after[:3] == before
    assert [row[1] for row in after] == [1, 2, 3, 1, 2]
    assert len({row[0] for row in after}) == 5


def test_documents_per_file_are_capped_at_batch_size(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path))
    records_df = records(spark, {}).withColumn(
        "src_order", F.expr("explode(sequence(1L, 45000L))")
    )
    document_load.load_records(records_df, store)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(tmp_path).glob("documents/*/*.parquet")
    ]
    assert sorted(row_counts) == [5000, 20000, 20000]


def test_quarantined_records_are_stored_unchanged(spark, tmp_path):
    incoming_df = records(
        spark, {"id": None, "minimum_nights": None, "name": None, "price": "$9"}, {}
    )
    result = document_load.load_records(
        incoming_df, CollectionStore(spark, str(tmp_path))
    )
    assert collect_tuples(result.refused) == [(*incoming_df.first(), "id")]
    assert result.documents.count() == 1


@pytest.mark.parametrize("table", ["files", "documents"])
def test_document_load_is_exactly_once_after_failed_commit(spark, tmp_path, table):
    csv_a = make_csv_text({"id": 1})
    csv_b = make_csv_text({"id": 2}, {"id": 3})
    exports_df = make_exports_df(spark, csv_a, csv_b, csv_a, None, None, csv_b)
    store = CollectionStore(spark, str(tmp_path))
    document_load.load_documents_once(exports_df.where("file_id = 1"), store)
    with fail_before_commit(table), pytest.raises(Stopped):
        document_load.load_documents_once(exports_df.where("file_id <= 4"), store)
    assert store.documents.read().count() == 1

    document_load.load_documents_once(exports_df, store)
    assert document_load.load_documents_once(exports_df, store).documents.isEmpty()
    assert [
        row[1:] for row in collect_sorted_tuples(document_load.get_file_statuses(store))
    ] == [
        *[("loaded", 1), ("loaded", 2), ("repeat", 0)],
        *[("refused", 0), ("refused", 0), ("repeat", 0)],
    ]


def test_resumed_document_load_parses_only_remaining_files(
    spark, tmp_path, monkeypatch
):
    parsed_file_ids = []
    original_stage_records = document_load.stage_records

    def fail_on_second_batch(files_df):
        parsed_file_ids.append(sorted(row.file_id for row in files_df.collect()))
        if len(parsed_file_ids) == 2:
            raise Stopped
        return original_stage_records(files_df)

    monkeypatch.setattr(document_load, "stage_records", fail_on_second_batch)
    exports_df = make_exports_df(
        spark, *(make_csv_text({"id": n}) for n in (1, 2, 3, 1, 5))
    )
    store = CollectionStore(spark, str(tmp_path))
    with pytest.raises(Stopped):
        document_load.load_documents_once(exports_df, store, files_per_commit=2)
    document_load.load_documents_once(exports_df, store, files_per_commit=2)
    assert parsed_file_ids == [[1, 2], [3], [3], [5]]
    assert [row[1] for row in collect_sorted_tuples(store.documents.read())] == [
        1,
        2,
        3,
        5,
    ]


@pytest.mark.parametrize("table", ["accepted", "dim_location", "fact_accommodation"])
def test_resumed_star_load_matches_uninterrupted_load(spark, tmp_path, loaded, table):
    exports_df = make_exports_df(spark, EIGHT_LISTINGS)
    store = StarStore(spark, str(tmp_path))
    with fail_before_commit(table), pytest.raises(Stopped):
        star_load.load_star(exports_df, store)
    assert store.facts.read().isEmpty()

    batch = star_load.load_star(exports_df, StarStore(spark, str(tmp_path)))
    assert star_load.load_star(exports_df, store) == batch
    assert collect_star_tables(store) == collect_star_tables(loaded[1])


def test_new_load_completes_pending_load_first(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    star_load.accept_exports(make_exports_df(spark, make_csv_text({"id": 1})), store)
    new_exports_df = make_exports_df(
        spark,
        make_csv_text({"id": 1, "name": "Again"}),
        make_csv_text({"id": 2, "host_name": "Al"}),
    )
    batch = star_load.load_star(new_exports_df, store)
    assert collect_sorted_tuples(
        store.files.read_batches(batch), "file_id", "reason"
    ) == [
        (1, "id 1 is taken"),
        (2, None),
    ]
    columns = ("accommodation_id", "host_name", "location_id", "review_id")
    assert collect_sorted_tuples(store.read().joined(), *columns) == [
        ("1", "Alex", 1, 1),
        ("2", "Alex", 2, 2),
    ]


def test_complete_pending_loads_preserves_reuse_keys_option(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    star_load.load_records(records(spark, {"id": 1}), store)
    with fail_before_commit("fact_accommodation"), pytest.raises(Stopped):
        star_load.load_records(
            records(spark, {"id": 2, "city": "South"}), store, reuse_keys=True
        )
    star_load.complete_pending_loads(store)
    keys = collect_sorted_tuples(
        store.facts.read(), "accommodation_id", "location_id", "review_id"
    )
    assert keys == [("1", 1, 1), ("2", 2, 1)]
