"""Tests for reading materialized steps in a single scan and releasing their memory."""

from __future__ import annotations

from staylake.llm.corpus import read_in_single_scan, release_unused_memory, store


def test_single_scan_reads_all_rows_from_arbitrary_paths(spark, tmp_path):
    path = str(tmp_path / "with space é 100%")
    spark.range(3, 5).write.parquet(path)
    tables = [store(spark.range(0)), store(spark.range(4)), spark.read.parquet(path)]
    assert sorted(row.id for row in read_in_single_scan(tables).collect()) == [
        0,
        1,
        2,
        3,
        3,
        4,
    ]


def test_source_is_garbage_collected_and_stored_table_remains_readable(spark):
    source_df = spark.range(3)
    stored_df = store(source_df)
    weak_ref = spark._jvm.java.lang.ref.WeakReference(source_df._jdf)
    del source_df
    for _ in range(10):
        release_unused_memory(spark)
        if weak_ref.refersTo(None):
            break
    assert weak_ref.refersTo(None) and stored_df.count() == 3
