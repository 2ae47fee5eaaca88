"""Streaming results must not depend on batch boundaries, crashes or, for some, arrival order."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from staylake.operators.nesting import flatten
from staylake.plans import hosts, star_load
from staylake.queries import streams
from staylake.schemas import RECORDS
from staylake.sources.catalog import read_table
from staylake.sources.models import CollectionStore, StarStore
from staylake.streaming import answers, events, loads
from staylake.streaming.feeds import backfill, split_in_order, read_parquet_stream
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.builders import day, records
from tests.comparing import (
    assert_same_rows,
    run_duckdb,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.side_by_side import run_selected_cases
from tests.stopping import Stopped, stopping_where

ORDER_INDEPENDENT_JOBS = {
    answers.PopularNeighbourhoods: streams.STREAM_POPULAR_NEIGHBOURHOODS_SQL,
    answers.DailyRoomTypes: streams.STREAM_DAILY_ROOM_TYPES_SQL,
    answers.ReviewExtremes: streams.STREAM_REVIEW_EXTREMES_SQL,
    answers.Available: streams.STREAM_AVAILABLE_SQL,
    answers.ActiveHosts: streams.STREAM_ACTIVE_HOSTS_SQL,
    loads.LoadDocuments: streams.STREAM_LOAD_DOCUMENTS_SQL,
}
ORDER_DEPENDENT_JOBS = {
    events.DropResends: streams.STREAM_DROP_RESENDS_SQL,
    events.PriceChanges: streams.STREAM_PRICE_CHANGES_SQL,
    loads.LoadStar: streams.STREAM_LOAD_STAR_SQL,
    loads.MergeHosts: streams.STREAM_MERGE_HOSTS_SQL,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), generate_edge_case_tables(seed=2)
    )


def create_job(kind, spark, folder, data_dir):
    path = str(folder / "job")
    if kind is loads.LoadDocuments:
        return kind(path, CollectionStore(spark, str(folder)))
    if kind is loads.LoadStar:
        return kind(path, StarStore(spark, str(folder)))
    if kind is loads.MergeHosts:
        return kind(path, StarStore(spark, str(folder), base=data_dir).hosts)
    return kind(spark, path)


def inject_failure_after_writes(job):
    store = job.store

    def store_and_crash(rows, batch):
        store(rows, batch)
        raise Stopped(batch)

    job.store = store_and_crash
    return job


@pytest.fixture(scope="module")
def after_crashes(request, session, data_dir, tmp_path_factory):
    """Each job's result after three deliveries: one crashes after its last write, one before."""
    doomed_tables = set()

    def run(kind):
        folder = tmp_path_factory.mktemp(kind.__name__)
        inbox = str(folder / "inbox")
        table = "listing_files" if kind is loads.LoadDocuments else "listing_rows"
        source = read_table(session, data_dir, table)
        deliveries = split_in_order(source, source.columns[0], 3)
        first, second, third = (
            deliveries if kind in ORDER_DEPENDENT_JOBS else reversed(deliveries)
        )

        def deliver(rows, job):
            rows.write.mode("append").parquet(inbox)
            job.start(
                read_parquet_stream(session, inbox, source.schema)
            ).awaitTermination()

        with pytest.raises(StreamingQueryException, match="Stopped"):
            deliver(
                first,
                inject_failure_after_writes(
                    create_job(kind, session, folder, data_dir)
                ),
            )
        job = create_job(kind, session, folder, data_dir)
        doomed_tables.add(job.output.path)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            deliver(second, job)
        doomed_tables.remove(job.output.path)
        deliver(third, create_job(kind, session, folder, data_dir))
        return flatten(job.result())

    with stopping_where(doomed_tables.__contains__):
        return run_selected_cases(request, session, "kind", run)


@pytest.mark.parametrize("kind", ORDER_DEPENDENT_JOBS | ORDER_INDEPENDENT_JOBS)
def test_crashes_lose_and_double_nothing(after_crashes, data_dir, kind):
    columns, expected = run_duckdb(
        (ORDER_DEPENDENT_JOBS | ORDER_INDEPENDENT_JOBS)[kind], data_dir
    )
    assert_same_rows(
        collect_tuples(after_crashes[kind].result(), *dict(columns)), expected
    )


def test_a_running_job_keeps_its_answer_current(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = answers.PopularNeighbourhoods(spark, str(tmp_path / "job"))
    steps = [
        ([{"id": 1, "price": "1e300"}, {"id": 2}], [("Downtown", 2, 2, 5e299)]),
        (
            [{"id": 1, "price": "300", "exported_at": day(3)}],
            [("Downtown", 2, 1, 400.0)],
        ),
        (
            [{"id": 1, "exported_at": day(2)}, {"id": 2, "neighbourhood": None}],
            [("nan", 2, 1, 400.0)],
        ),
    ]
    query = job.start(
        read_parquet_stream(spark, str(inbox), RECORDS),
        every="100 milliseconds",
        partitions=2,
    )
    try:
        for number, (changes, expected) in enumerate(steps):
            records(spark, *changes, first=10 * number).write.mode("append").parquet(
                str(inbox)
            )
            query.processAllAvailable()
            assert collect_sorted_tuples(job.result()) == expected
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def run_job_on_delivery(job, inbox, delivery):
    delivery.write.mode("append").parquet(str(inbox))
    job.start(
        read_parquet_stream(job.spark, str(inbox), delivery.schema), partitions=2
    ).awaitTermination()


@pytest.fixture(scope="module")
def folders_scanned(request, session, data_dir, tmp_path_factory):
    """For each job, the folders from before its second batch that the third one's writes read."""
    read, write = [], DataFrame.write.fget

    def noting_inputs(rows):
        read.extend(rows.inputFiles())
        return write(rows)

    def run(growing):
        folder = tmp_path_factory.mktemp(growing.__name__)
        job = create_job(growing, session, folder, data_dir)
        table = "listing_files" if growing is loads.LoadDocuments else "listing_rows"
        source = read_table(session, data_dir, table)
        first, *later = split_in_order(source, source.columns[0], 3)
        run_job_on_delivery(job, folder / "inbox", first)
        old = [f"{data_dir}/dim_host", *map(str, folder.glob("**/0*.append.*"))]
        for delivery in later:
            before = len(read)
            run_job_on_delivery(job, folder / "inbox", delivery)
        return old, [
            path for path in old if any(path in name for name in read[before:])
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(noting_inputs))
        return run_selected_cases(request, session, "growing", run)


@pytest.mark.parametrize(
    "growing",
    [
        loads.LoadDocuments,
        loads.LoadStar,
        loads.MergeHosts,
        answers.PopularNeighbourhoods,
        answers.ActiveHosts,
        events.PriceChanges,
    ],
)
def test_a_batch_scans_nothing_that_was_stored_long_before(folders_scanned, growing):
    old, scanned = folders_scanned[growing].result()
    assert len(old) > 1 and not scanned


def test_a_stream_notices_what_other_jobs_did_to_its_table(spark, tmp_path):
    table = StarStore(spark, str(tmp_path)).hosts
    inbox = tmp_path / "inbox"
    job = loads.MergeHosts(str(tmp_path / "job"), table)
    run_job_on_delivery(job, inbox, records(spark, {"host_id": 1}, {"host_id": 2}))
    hosts.merge_hosts(records(spark, {"host_id": 3, "host_name": "Batch"}), table)
    run_job_on_delivery(
        job, inbox, records(spark, {"host_id": 3}, {"host_id": 1}, first=10)
    )
    table.replace(table.read().where("host_id != 1"))
    with stopping_where(lambda path: True), pytest.raises(Stopped):
        hosts.merge_hosts(records(spark, {"host_id": 4}), table)
    late = ({"host_id": n, "host_name": "Late"} for n in (1, 2, 4))
    run_job_on_delivery(job, inbox, records(spark, *late, first=20))
    names = [(1, "Late"), (2, "Alex"), (3, "Batch"), (4, "Late")]
    assert collect_sorted_tuples(table.read(), "host_id", "host_name") == names


def test_a_running_load_builds_on_a_stored_star_and_comes_to_rest(spark, tmp_path):
    star = StarStore(spark, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    star_load.load_records(records(spark, {"id": 1}, {"id": 2, "city": "South"}), star)
    records(spark, {"id": 1}, {"id": 3}, {"id": 4, "city": "West"}).write.parquet(inbox)
    job = loads.LoadStar(str(tmp_path / "job"), star)
    query = job.start(
        read_parquet_stream(spark, inbox, RECORDS),
        every="100 milliseconds",
        partitions=2,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    keys = collect_sorted_tuples(star.facts.read(), "accommodation_id", "location_id")
    assert (
        keys == [("1", 1), ("2", 2), ("3", 1), ("4", 3)]
        and len(star.facts.batches()) == 2
    )


def test_a_backlog_can_be_taken_in_small_batches(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = answers.Available(spark, str(tmp_path / "job"))
    for number in (1, 2):
        records(spark, {"id": number}, first=number).write.mode("append").parquet(inbox)
    job.start(
        read_parquet_stream(spark, inbox, RECORDS, batch_bytes=1), partitions=1
    ).awaitTermination()
    assert job.result().count() == len(job.output.log.batches()) == 2


def test_a_backfill_spreads_its_state_by_the_number_of_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("staylake.streaming.feeds.ROWS_PER_PARTITION", 3, raising=False)
    job = loads.MergeHosts(str(tmp_path / "job"), StarStore(spark, str(tmp_path)).hosts)
    claims = records(spark, *({"host_id": number} for number in range(31)))
    assert backfill(job, claims, "src_order", deliveries=1).count() == 31
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 11
