"""Load the document collection from CSV exports, a running export or a JSON Lines dump."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import all_not_null, first_null_column
from staylake.operators.joins import lookup
from staylake.operators.nesting import nest
from staylake.operators.numbering import number_rows
from staylake.plans.cleaning import DOCUMENT_REQUIRED, clean_for_documents
from staylake.plans.validation import (
    get_accepted_records,
    validate_for_documents,
    stage_records,
)
from staylake.schemas import DOCUMENT, SUB_DOCUMENTS, TEXT
from staylake.scratch import materialize
from staylake.session import run_concurrently
from staylake.sources.json_lines import parse_lines
from staylake.sources.models import CollectionStore
from staylake.sources.table import Table, new_batch_name

DOCUMENTS_PER_FILE = 20_000
FILES_PER_COMMIT = 100_000


class DocumentLoadResult(NamedTuple):
    """The loaded documents with their lineage, and the rejected input with the reasons."""

    documents: DataFrame
    refused: DataFrame


def to_documents(records: DataFrame) -> DataFrame:
    """Clean typed records and nest them into the document schema, preserving other columns."""
    return nest(clean_for_documents(records), SUB_DOCUMENTS)


def next_doc_no(collection: Table) -> int:
    """Return ``max(doc_no) + 1``. Numbers increase with each write, so only the latest is read."""
    for folder in reversed(collection.folders()):
        max_doc_no = collection.scan([folder]).agg(F.max("doc_no")).first()[0]
        if max_doc_no is not None:
            return max_doc_no + 1
    return 1


def with_doc_no(documents: DataFrame, order_col: str, collection: Table) -> DataFrame:
    """Add ``doc_no`` by offsetting the unique ``order_col`` past all stored document numbers.

    Gaps are allowed to avoid a sort.
    """
    offset = 0
    if collection.folders():
        min_order = documents.agg(F.min(order_col)).first()[0] or 0
        offset = max(0, next_doc_no(collection) - min_order)
    return documents.withColumn("doc_no", F.col(order_col) + offset)


def append_documents(
    collection: Table,
    documents: DataFrame,
    order_col: str,
    batch: str | None = None,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> DataFrame:
    """Append nested documents without deduplicating or shuffling; each task writes its own rows."""
    return collection.append(
        with_doc_no(documents, order_col, collection), batch, documents_per_file
    )


def load_documents(
    exports: DataFrame, store: CollectionStore, batch: str | None = None
) -> DocumentLoadResult:
    """Append all records from the valid exports and store each file's validation result.

    Reloading a file duplicates its documents, unless ``batch`` names the earlier load.
    """
    return load_staged_documents(stage_records(exports), store, batch)


def load_staged_documents(
    staged: DataFrame, store: CollectionStore, batch: str | None = None
) -> DocumentLoadResult:
    """Like ``load_documents``, but for exports already parsed by ``stage_records``."""
    batch = batch or new_batch_name()
    validation_results = store.files.append(validate_for_documents(staged), batch)
    return _append_accepted(staged, validation_results, store, batch)


def load_documents_once(
    exports: DataFrame, store: CollectionStore, files_per_commit: int = FILES_PER_COMMIT
) -> DocumentLoadResult:
    """Load exports idempotently, skipping committed files so an interrupted run can be resumed.

    A file whose content duplicates an earlier file, under any name, is marked 'repeat'. An
    interruption loses the work on at most ``files_per_commit`` files.
    """
    batches = list(commit_pending_files(exports, store, files_per_commit))
    rejected = store.files.read_batches(*batches).where("verdict != 'ok'")
    return DocumentLoadResult(
        _documents_with_lineage(store).read_batches(*batches), rejected
    )


def commit_pending_files(
    exports: DataFrame, store: CollectionStore, files_per_commit: int
) -> Iterator[str]:
    """Load uncommitted exports in file id ranges, yielding each batch name once it is committed.

    Validation results are written first but take effect only once the documents of the same batch
    are stored. This makes loading a file and recording it as loaded a single atomic step.
    """
    uncommitted = exports.select("file_id").join(
        get_committed_files(store), "file_id", "left_anti"
    )
    pending = number_rows(uncommitted, ["file_id"], "file_no", start=0)
    ranges = pending.groupBy(F.expr(f"file_no div {files_per_commit}"))
    for _, min_id, max_id in sorted(
        ranges.agg(F.min("file_id"), F.max("file_id")).collect()
    ):
        in_range = F.col("file_id").between(min_id, max_id)
        file_ids = pending.where(in_range)
        batch_exports = exports.where(in_range)
        flagged_files = materialize(
            _flag_duplicate_files(
                _filter_exports(batch_exports, file_ids), get_committed_files(store)
            )
        )
        staged = stage_records(
            _filter_exports(batch_exports, flagged_files.where("NOT is_repeat"))
        )
        validation_results = flagged_files.join(
            validate_for_documents(staged), "file_id", "left"
        )
        batch = new_batch_name()
        files = store.files.widened(digest=TEXT)
        stored_results = files.append(
            validation_results.fillna({"verdict": "repeat"}), batch
        )
        _append_accepted(staged, stored_results, store, batch)
        yield batch


def get_committed_files(store: CollectionStore) -> DataFrame:
    """Return the file validation results of all batches whose documents were committed."""
    return store.files.widened(digest=TEXT).read_batches(*store.documents.batch_names())


def get_file_statuses(store: CollectionStore) -> DataFrame:
    """Return each committed file's status ('loaded', 'repeat' or 'refused') and document count."""
    document_counts = _documents_with_lineage(store).read().groupBy("file_id").count()
    return (
        get_committed_files(store)
        .join(document_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            """CASE verdict WHEN 'ok' THEN 'loaded' WHEN 'repeat' THEN 'repeat'
                            ELSE 'refused' END AS status""",
            "coalesce(count, 0) AS n_documents",
        )
    )


def load_records(
    records: DataFrame, store: CollectionStore, batch: str | None = None
) -> DocumentLoadResult:
    """Load a running export, quarantining records that are missing a required value."""
    valid = to_documents(records.where(all_not_null(DOCUMENT_REQUIRED)))
    collection = store.documents.widened("src_order")
    return DocumentLoadResult(
        *run_concurrently(
            store.spark,
            lambda: append_documents(collection, valid, "src_order", batch),
            lambda: quarantine_invalid(records, store, batch),
        )
    )


def quarantine_invalid(
    records: DataFrame, store: CollectionStore, batch: str | None = None
) -> DataFrame:
    """Quarantine invalid records unchanged, with the first null required column as ``reason``."""
    checked = records.withColumn("reason", first_null_column(DOCUMENT_REQUIRED))
    return store.quarantine.append(checked.where("reason IS NOT NULL"), batch)


def restore_dump(
    lines: DataFrame, store: CollectionStore, batch: str | None = None
) -> DocumentLoadResult:
    """Load a JSON Lines dump without applying defaults, quarantining corrupt lines unchanged."""
    parsed = parse_lines(lines, DOCUMENT)
    parsed = materialize(parsed.withColumn("body", F.expr("if(readable, NULL, body)")))
    collection = store.documents.widened("line_no")
    return DocumentLoadResult(
        *run_concurrently(
            store.spark,
            lambda: append_documents(
                collection, parsed.where("readable"), "line_no", batch
            ),
            lambda: store.corrupt_lines.append(parsed.where("NOT readable"), batch),
        )
    )


def _documents_with_lineage(store: CollectionStore) -> Table:
    return store.documents.widened("file_id", "record_no")


def _append_accepted(
    staged: DataFrame, validation_results: DataFrame, store: CollectionStore, batch: str
) -> DocumentLoadResult:
    documents = to_documents(get_accepted_records(staged, validation_results))
    stored = append_documents(
        _documents_with_lineage(store), documents, "src_order", batch
    )
    return DocumentLoadResult(stored, validation_results.where("verdict != 'ok'"))


def _filter_exports(exports: DataFrame, files: DataFrame) -> DataFrame:
    """Filter exports to one commit's files. Their number is bounded, so broadcasting is safe."""
    return exports.join(F.broadcast(files.select("file_id")), "file_id", "left_semi")


def _flag_duplicate_files(exports: DataFrame, committed_files: DataFrame) -> DataFrame:
    """Flag duplicate files by SHA-256 digest to avoid shuffling their content."""
    digests = materialize(exports.selectExpr("file_id", "sha2(content, 256) AS digest"))
    all_digests = digests.selectExpr("digest", "file_id", "false AS seen").union(
        committed_files.selectExpr("digest", "file_id", "true AS seen")
    )
    first_occurrences = all_digests.groupBy("digest").agg(
        F.expr("min(file_id) AS first_id"), F.expr("any(seen) AS seen")
    )
    return lookup(digests, first_occurrences, ["digest"]).selectExpr(
        "file_id", "digest", "coalesce(seen OR file_id > first_id, false) AS is_repeat"
    )
