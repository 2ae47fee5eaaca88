"""Test that prepared collections match baseline query results and update incrementally."""

from __future__ import annotations

from pathlib import Path

from staylake.plans import document_questions
from staylake.plans.prepared import LAYOUTS, PreparedCollection
from staylake.sources.models import CollectionStore
from tests.builders import documents
from tests.comparing import collect_sorted_tuples, collect_tuples

QUESTIONS = "popular_neighbourhoods room_types most_reviewed least_reviewed available active_hosts"


def assert_matches_baseline_queries(prepared):
    for query_name in QUESTIONS.split():
        expected_df = getattr(document_questions, query_name)(
            prepared.store.documents.read()
        )
        assert collect_tuples(getattr(prepared, query_name)()) == collect_tuples(
            expected_df
        )


def list_layout_files(store_dir):
    return set(Path(store_dir).glob("layouts/*/*/*.parquet"))


def test_append_sorts_only_new_rows_and_queries_are_read_only(spark, tmp_path):
    prepared = PreparedCollection(CollectionStore(spark, str(tmp_path)))
    prepared.append(
        documents(spark, {}, {"id": 2, "review": None, "host_name": "Sam"}), "doc_no"
    )
    assert not list_layout_files(tmp_path)
    prepared.prepare()
    initial_files = list_layout_files(tmp_path)

    new_docs = {"id": 3, "doc_no": 90, "number_of_reviews": 99}, {
        "id": 4,
        "minimum_nights": 8,
    }
    prepared.append(documents(spark, *new_docs), "doc_no")
    new_files = list_layout_files(tmp_path) - initial_files
    assert {path.parents[1].name for path in new_files} == set(LAYOUTS)
    assert (
        spark.read.parquet(
            *(str(p) for p in new_files if "by_place" in p.parts)
        ).count()
        == 2
    )

    assert_matches_baseline_queries(prepared.prepare())
    assert collect_sorted_tuples(prepared.find_stays("Downtown", (2, 7)), "doc_no") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_tuples(prepared.find("minimum_nights", 3, 30)) == [(3, 4, 8)]
    assert collect_tuples(prepared.find("host.host_name", "Sam", "Sam")) == [
        (2, 2, "Sam")
    ]
    assert list_layout_files(tmp_path) == initial_files | new_files


def test_query_results_stay_correct_after_external_writes(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path))
    store.documents.append(documents(spark, {}, {"id": 2, "room_type": "Hotel room"}))
    prepared = PreparedCollection(store).prepare("room_types", "extremes", "by_reviews")
    store.documents.append(
        documents(spark, {"id": 3, "doc_no": 3, "number_of_reviews": 0})
    )
    assert_matches_baseline_queries(prepared)
    store.documents.replace(store.documents.read().where("id = 2"))
    assert collect_tuples(prepared.room_types()) == [("Hotel room", 1)]
    assert collect_tuples(prepared.prepare("room_types").room_types()) == [
        ("Hotel room", 1)
    ]
