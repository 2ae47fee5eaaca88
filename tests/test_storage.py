from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylake.schemas import LONG, build_schema
from staylake.scratch import materialize, new_scratch_folder, scratch_scope
from staylake.session import run_concurrently
from staylake.sources import clustered, keyed_table
from staylake.sources.keyed_table import CountTable, KeyedTable
from staylake.sources.table import Table
from tests.builders import documents, make_df
from tests.comparing import collect_sorted_tuples, collect_tuples

COUNT_SCHEMA = build_schema("id", n=LONG)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), build_schema("id"))
    assert ids(table) == []
    table.append(spark.range(2), "first")
    assert table.append(spark.range(9), "first").count() == 2
    table.append_once("first", lambda: pytest.fail("built a stored batch again"))
    table.append(spark.range(1))
    assert ids(table) == [0, 0, 1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), build_schema("id"))
    table.append(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stop'), id) AS id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="stop"):
            write(failing_df, "second")
        assert ids(table) == [0, 1]
    table.replace(table.read().where("id = 1"), "second")
    assert ids(table) == [1]
    assert (
        len(table.stale_folders()) == 3
        and table.folders()[0] not in table.stale_folders()
    )


def test_base_dataset_is_read_but_never_modified(spark, tmp_path):
    base_dir = tmp_path / "base"
    spark.range(2).write.parquet(str(base_dir))
    original_files = {path: path.read_bytes() for path in base_dir.iterdir()}
    table = Table(spark, str(tmp_path / "copy"), build_schema("id"), str(base_dir))
    table.widened(n=LONG).append(spark.range(5, 6).withColumn("n", F.lit(1)))
    assert collect_sorted_tuples(table.widened(n=LONG).read()) == [
        (0, None),
        (1, None),
        (5, 1),
    ]
    table.replace(spark.range(0))
    assert ids(table) == []
    assert {path: path.read_bytes() for path in base_dir.iterdir()} == original_files


def test_unrelated_files_in_commit_marker_directory_are_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path), build_schema("id"))
    table.append(spark.range(1))
    (tmp_path / "_finished" / ".checksum.crc").touch()
    assert ids(table) == [0]


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        Table(spark, str(tmp_path), build_schema("id")).append(
            spark.range(1), "../elsewhere"
        )


def test_counts_stay_correct_across_replays_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_BEFORE_COMPACTION", 2)
    table = CountTable(spark, str(tmp_path), COUNT_SCHEMA, ["id"])
    batches = {
        "a": [(1, 2), (None, 1), (3, 1)],
        "b": [(1, -2), (None, 1)],
        "c": [(1, 5), (3, -1)],
    }
    for batch in ("a", "b", "c", "a"):
        table.add(
            make_df(
                spark, [{"id": i, "n": n} for i, n in batches[batch]], COUNT_SCHEMA
            ),
            batch,
        )
    assert collect_sorted_tuples(table.read()) == [(None, 2), (1, 5)]
    assert len(table.log.folders()) <= 2


def test_upsert_keeps_latest_row_across_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_BEFORE_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["id"])
    batches = {
        "a": [(1, 2), (2, 2), (3, 2)],
        "b": [(1, 0), (2, 5)],
        "c": [(1, 7), (3, 0)],
    }
    for batch in ("a", "b", "c", "a"):
        batch_df = make_df(
            spark, [{"id": i, "n": n} for i, n in batches[batch]], COUNT_SCHEMA
        )
        table.upsert(batch_df, batch, remove_if="n = 0")
    assert collect_sorted_tuples(table.read()) == [(1, 7), (2, 5)]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_data(
    session, tmp_path
):
    (tmp_path / "someone-elses").mkdir()
    original_checkpoint_dir = session.conf.get("spark.checkpoint.dir", None)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        with scratch_scope(session):
            run_concurrently(session, *[lambda: materialize(session.range(1))] * 2)
            assert len(list(tmp_path.iterdir())) == 3
    finally:
        session.conf.set("spark.checkpoint.dir", original_checkpoint_dir or "")
        session.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def test_scratch_falls_back_to_temp_dir_only_in_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert new_scratch_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_stub_session("yarn"))


def test_clustered_write_range_partitions_and_sorts_documents(spark, tmp_path):
    overrides = [
        {"city": f"City {n % 7}", "number_of_reviews": n * 37 % 101} for n in range(400)
    ]
    documents_df = documents(spark, *overrides, {"location": None})
    sort_keys = ["-location.city", "review.number_of_reviews", "doc_no"]
    stored_df = clustered.write_clustered(
        documents_df, str(tmp_path / "copy"), sort_keys, files=5
    )

    files = sorted(Path(tmp_path, "copy").glob("*.parquet"))
    stored_doc_nos = [
        row["doc_no"] for path in files for row in pq.read_table(path).to_pylist()
    ]
    expected_df = documents_df.orderBy(F.desc("location.city"), *sort_keys[1:])
    assert len(files) == 5
    assert stored_doc_nos == [row.doc_no for row in expected_df.collect()]
    positioned_df = clustered.with_stored_position(stored_df).orderBy("position")
    assert collect_tuples(positioned_df) == [
        (*row, position) for position, row in enumerate(collect_tuples(expected_df), 1)
    ]


def test_read_page_returns_only_requested_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustered, "PAGES_PER_VOLUME", 2)
    path = str(tmp_path / "pages")
    clustered.write_pages(spark.range(47), path, ["-id"], page_size=10)
    assert collect_tuples(clustered.read_page(spark, path, 5)) == [
        (47 - n, 5, n) for n in range(6, -1, -1)
    ]
    assert len(list(Path(path).glob("volume=*"))) == 3
