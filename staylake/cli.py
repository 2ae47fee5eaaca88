"""Load short-term rental listings into documents or a star, and ask questions of either."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from functools import reduce
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staylake import schemas
from staylake.operators.dimensions import next_key
from staylake.plans import (
    document_load,
    document_questions,
    hosts,
    maintenance,
    migration,
    reports,
    star_load,
    star_questions,
)
from staylake.plans.integrity import enforce_constraints
from staylake.plans.large_load import load_large_export
from staylake.plans.prepared import PreparedCollection
from staylake.plans.validation import stage_cells
from staylake.queries import get_all_queries
from staylake.scratch import scratch_scope
from staylake.session import build_session
from staylake.sources.csv_exports import list_exports, read_exports
from staylake.sources.json_lines import read_lines
from staylake.sources.large_csv import split_large_export
from staylake.sources.models import CollectionStore, Star, StarStore
from staylake.streaming import answers, events, loads
from staylake.streaming.feeds import read_parquet_stream

Store = TypeVar("Store", CollectionStore, StarStore)

DOCUMENT_QUESTIONS = {
    "popular-neighbourhoods": PreparedCollection.popular_neighbourhoods,
    "room-types": lambda prepared, _: prepared.room_types(),
    "most-reviewed": lambda prepared, _: prepared.most_reviewed(),
    "least-reviewed": lambda prepared, _: prepared.least_reviewed(),
    "available": lambda prepared, _: prepared.available(),
    "active-hosts": lambda prepared, _: prepared.active_hosts(),
}
STAR_QUESTIONS = {
    "popular-neighbourhoods": star_questions.popular_neighbourhoods,
    "room-types": lambda star, _: star_questions.room_types(star.facts),
    "most-reviewed": lambda star, _: star_questions.most_reviewed(star.reviews),
    "least-reviewed": lambda star, _: star_questions.least_reviewed(star.reviews),
    "available": lambda star, _: star_questions.available(star.facts),
    "active-hosts": lambda star, _: star_questions.active_hosts(star.hosts),
}
# Jobs that apply a running export to a store, and jobs that tidy a store on their own.
UPDATE_COMMANDS = {
    "load-documents": (CollectionStore, document_load.load_records),
    "upsert-documents": (CollectionStore, maintenance.upsert_documents),
    "load-star": (StarStore, star_load.load_records),
    "merge-hosts": (
        StarStore,
        lambda records, star: hosts.merge_hosts(records, star.hosts),
    ),
    "upsert-hosts": (
        StarStore,
        lambda records, star: hosts.upsert_hosts(records, star.hosts),
    ),
    "refresh-facts": (
        StarStore,
        lambda rows, star: maintenance.refresh_facts(rows, star.facts),
    ),
    "repair-orphans": (StarStore, maintenance.repair_orphans),
}
MAINTENANCE_COMMANDS = {
    "dedupe-documents": (
        CollectionStore,
        lambda c: maintenance.dedupe_documents(c.documents),
    ),
    "compact-dimensions": (StarStore, maintenance.compact_dimensions),
    "prune-dimensions": (StarStore, maintenance.prune_dimensions),
}
STREAM_JOBS = {
    "load-documents": lambda spark, path: loads.LoadDocuments(
        path, CollectionStore(spark, path)
    ),
    "load-star": lambda spark, path: loads.LoadStar(path, StarStore(spark, path)),
    "merge-hosts": lambda spark, path: loads.MergeHosts(
        path, StarStore(spark, path).hosts
    ),
    "drop-resends": events.DropResends,
    "price-changes": events.PriceChanges,
    "popular-neighbourhoods": answers.PopularNeighbourhoods,
    "daily-room-types": answers.DailyRoomTypes,
    "review-extremes": answers.ReviewExtremes,
    "available": answers.Available,
    "active-hosts": answers.ActiveHosts,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, show or store its result, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:31}{query.__doc__}")
        return 0

    spark = build_session()
    try:
        with scratch_scope(spark):
            result = options.run(spark, options)
            if result is not None and options.out:
                result.write.parquet(options.out)
            elif result is not None:
                result.show(options.rows, truncate=60)
    except (AnalysisException, ValueError) as error:
        print(f"staylake: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def load_documents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append CSV exports to a collection and show the verdict on each file."""
    store = CollectionStore(spark, options.collection)
    first_id = next_key(store.files.read(), "file_id")
    if options.large:
        staged = stage_cells(split_large_export(spark, options.csv, first_id))
        document_load.load_staged_documents(staged, store)
    else:
        load = (
            document_load.load_documents_once
            if options.once
            else document_load.load_documents
        )
        load(read_exports(spark, options.csv, first_id), store)
    return _with_file_names(
        store.files.read(), list_exports(spark, options.csv, first_id)
    )


def load_star(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a star and show the verdict on each file."""
    store = StarStore(spark, options.star)
    if options.large:
        staged = stage_cells(split_large_export(spark, options.csv))
        batch = star_load.load_staged_star(staged, store)
    else:
        batch = star_load.load_star(read_exports(spark, options.csv), store)
    return _with_file_names(
        store.files.read_batches(batch), list_exports(spark, options.csv)
    )


def load_both(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one CSV file of any size into both models, and show the ids without coordinates."""
    stores = CollectionStore(spark, options.collection), StarStore(spark, options.star)
    load = load_large_export(options.csv, *stores)
    if fault := load.refused.first():
        raise ValueError(
            f"Refused for {fault.model}, record {fault.record_no}: {fault.reason}"
        )
    return load.skipped


def restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append a JSON Lines dump to a collection and show its corrupt lines."""
    store = CollectionStore(spark, options.collection)
    return document_load.restore_dump(read_lines(spark, options.dump), store).refused


def update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply a running export in Parquet to a collection or a star, and show the tables' sizes."""
    kind, job = UPDATE_COMMANDS[options.job]
    store = kind(spark, options.store)
    job(spark.read.schema(schemas.RECORDS).parquet(options.records), store)
    return _count_table_rows(store)


def tidy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove repeated or unused rows from a collection or a star, and show the tables' sizes."""
    kind, job = MAINTENANCE_COMMANDS[options.job]
    store = _require_loaded(kind(spark, options.store))
    job(store)
    return _count_table_rows(store)


def migrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the listings of one model into the other, and show those that were rejected."""
    collection = CollectionStore(spark, options.collection)
    star = StarStore(spark, options.star)
    if options.direction == "to-star":
        return migration.documents_to_star(
            _require_loaded(collection).documents.read(), star
        )
    return migration.star_to_documents(_require_loaded(star).read(), collection).refused


def prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a collection's new documents to the sorted copies and counts that its questions read."""
    PreparedCollection(_open_collection(spark, options.collection)).prepare()


def ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer one question from a collection or a star."""
    if options.star:
        return STAR_QUESTIONS[options.question](
            _read_star(spark, options.star), options.min_price
        )
    prepared = PreparedCollection(_open_collection(spark, options.collection))
    return DOCUMENT_QUESTIONS[options.question](prepared, options.min_price)


def find_stays(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a neighbourhood's documents whose minimum stay is in a range."""
    prepared = PreparedCollection(_open_collection(spark, options.collection))
    return prepared.find_stays(options.neighbourhood, options.nights)


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the first rows of all five answers from a collection or a star."""
    if options.star:
        return reports.star_report(
            _read_star(spark, options.star), min_price=options.min_price
        )
    return reports.document_report(
        _open_collection(spark, options.collection), options.min_price
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over a star's tables: accommodation, host, location and reviews."""
    return star_questions.run_sql(_read_star(spark, options.star), options.statement)


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fail unless all keys hold in a star and in the records about to be appended to it."""
    incoming = spark.read.schema(schemas.RECORDS).parquet(*options.records)
    enforce_constraints(_read_star(spark, options.star), incoming)
    print("All keys hold.")


def stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job on the Parquet files that land in an inbox."""
    job = STREAM_JOBS[options.job](spark, options.folder)
    schema = (
        schemas.EXPORT_FILES
        if isinstance(job, loads.LoadDocuments)
        else schemas.RECORDS
    )
    if options.batch_bytes and job.needs_order:
        raise ValueError(
            f"{options.job} needs whole deliveries, so it takes no --batch-bytes"
        )
    arriving = read_parquet_stream(spark, options.inbox, schema, options.batch_bytes)
    job.start(arriving, options.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder; 'list' shows the names."""
    return get_all_queries()[options.name](spark, options.data)


def _open_collection(spark: SparkSession, path: str) -> CollectionStore:
    return _require_loaded(CollectionStore(spark, path))


def _read_star(spark: SparkSession, path: str) -> Star:
    return _require_loaded(StarStore(spark, path)).read()


def _require_loaded(store: Store) -> Store:
    """An unknown folder reads as empty tables, which would turn a typo into an empty answer."""
    if not store.tables[0].folders():
        model = "star" if isinstance(store, StarStore) else "collection"
        raise ValueError(f"No {model} has been loaded at {store.path}")
    return store


def _count_table_rows(store: Store) -> DataFrame:
    counts = (
        table.read().selectExpr(
            f"'{table.path.rsplit('/', 1)[1]}' AS table", "count(*) AS rows"
        )
        for table in (*store.tables, store.quarantine)
    )
    return reduce(DataFrame.union, counts)


def _with_file_names(verdicts: DataFrame, files: DataFrame) -> DataFrame:
    names = files.selectExpr(
        "file_id", "substring_index(file_name, '/', -1) AS file_name"
    )
    return names.join(verdicts, "file_id").orderBy(verdicts.verdict == "ok", "file_id")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.add_argument("--rows", type=int, default=30, help="how many rows to show")
        added.add_argument(
            "--out", help="write the whole result to this new Parquet folder"
        )
        added.set_defaults(run=run)
        return added

    for run, target in ((load_documents, "--collection"), (load_star, "--star")):
        loading = command(run)
        loading.add_argument("csv", help="a file, folder or glob")
        loading.add_argument(target, required=True, metavar="FOLDER")
        modes = loading.add_mutually_exclusive_group()
        modes.add_argument(
            "--large", action="store_true", help="split each file over many tasks"
        )
        if run is load_documents:
            modes.add_argument(
                "--once", action="store_true", help="skip files loaded before"
            )

    loading = command(load_both)
    restoring = command(restore)
    migrating = command(migrate)
    loading.add_argument("csv", help="a file")
    restoring.add_argument("dump", help="a file, folder or glob")
    migrating.add_argument("direction", choices=["to-star", "to-documents"])
    finding = command(find_stays)
    finding.add_argument("neighbourhood")
    finding.add_argument(
        "nights", nargs=2, type=int, help="the shortest and the longest"
    )
    for on_collection in (loading, restoring, migrating, finding, command(prepare)):
        on_collection.add_argument("--collection", required=True, metavar="FOLDER")

    updating, tidying = command(update), command(tidy)
    for changing, jobs in (
        (updating, UPDATE_COMMANDS),
        (tidying, MAINTENANCE_COMMANDS),
    ):
        changing.add_argument("job", choices=jobs)
        changing.add_argument("--store", required=True, metavar="FOLDER")
    updating.add_argument("records", help="a Parquet file or folder")

    asking = command(ask)
    asking.add_argument("question", choices=DOCUMENT_QUESTIONS)
    for answering in (asking, command(report)):
        model = answering.add_mutually_exclusive_group(required=True)
        model.add_argument("--collection", metavar="FOLDER")
        model.add_argument("--star", metavar="FOLDER")
        answering.add_argument(
            "--min-price", type=float, default=document_questions.PREMIUM_PRICE
        )

    stating, checking = command(sql), command(check)
    stating.add_argument("statement")
    checking.add_argument("records", nargs="*", help="Parquet files or folders")
    for on_star in (loading, migrating, stating, checking):
        on_star.add_argument("--star", required=True, metavar="FOLDER")

    streaming = command(stream)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument("--inbox", required=True, metavar="FOLDER")
    streaming.add_argument(
        "--folder", required=True, help="the job's checkpoint and tables"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    streaming.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )

    querying = command(query)
    querying.add_argument("name", choices=get_all_queries(), metavar="NAME")
    querying.add_argument("--data", required=True, metavar="FOLDER")
    return parser
