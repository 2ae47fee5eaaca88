"""Resumable star schema loads from CSV exports or an incremental export.

A load has three steps, all stored under one batch name:

1. *Accept*: validate values and keys, and store the cleaned records in ``store.accepted``.
2. ``write_dimensions``: insert missing hosts and the new location and review rows.
3. ``write_facts``: insert the facts, which makes the load visible and marks it complete.

Each write is atomic and is skipped if it already exists. After an interruption,
``complete_pending_loads`` therefore resumes from the stored state with the keys already assigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import all_not_null, has_coordinates
from staylake.operators.dimensions import (
    find_rows_to_insert,
    build_dimension,
    deduplicate_dimension,
    next_key,
    split_unresolved,
)
from staylake.operators.joins import lookup, lookup_each, prefilter
from staylake.plans.cleaning import STAR_REQUIRED, clean_for_tables
from staylake.plans.validation import (
    get_accepted_records,
    stage_records,
    validate_for_star,
)
from staylake.schemas import HOST_VALUES, LOCATION_VALUES, REVIEW_VALUES
from staylake.scratch import materialize
from staylake.session import run_concurrently
from staylake.sources.models import Dimension, Star, StarStore
from staylake.sources.table import Table, new_batch_name

_SURROGATE_KEYS = ("location_id", "review_id")


def load_star(exports: DataFrame, store: StarStore) -> str:
    """Load the valid CSV exports as one batch and return its name.

    The load is idempotent: rerunning it on the same exports returns the same name. File validation
    results are in ``store.files`` and the ids without coordinates in ``store.skipped``.
    """
    batch = accept_exports(exports, store)
    complete_pending_loads(store)
    return batch


def load_staged_star(staged: DataFrame, store: StarStore) -> str:
    """Load already staged exports as a new batch and return its name. See ``load_star``."""
    batch = _accept_staged(staged, store, new_batch_name())
    complete_pending_loads(store)
    return batch


def load_records(
    records: DataFrame,
    store: StarStore,
    batch: str | None = None,
    reuse_keys: bool = False,
    known: Star | None = None,
) -> str:
    """Load an incremental export and return the batch name. Invalid records are quarantined.

    With ``reuse_keys``, existing locations and review statistics keep their surrogate keys.
    Otherwise every load inserts its own rows, which avoids reading the stored dimensions.

    ``known`` is read instead of the stored star schema. It only needs the existing rows that match
    the records, and the maximum location and review keys.
    """
    batch = batch or new_batch_name()
    complete_pending_loads(store)
    if not store.accepted.has(batch):
        known = known or store.read()
        validated_df = materialize(with_rejection_reason(records, known.facts))
        store.quarantine.append(validated_df.where("reason IS NOT NULL"), batch)
        cleaned_df = clean_for_tables(validated_df.where("reason IS NULL"))
        if reuse_keys:
            locations = prefilter(known.locations, cleaned_df.select(*LOCATION_VALUES))
            reviews = prefilter(known.reviews, cleaned_df.select(*REVIEW_VALUES))
            keyed_df = resolve_keys(cleaned_df, locations, reviews)
            store.accepted.widened(*_SURROGATE_KEYS).append(keyed_df, batch)
        else:
            store.accepted.append(cleaned_df, batch)
        write_dimensions(store, batch, known)
        write_facts(store, batch)
    return batch


def accept_exports(exports: DataFrame, store: StarStore) -> str:
    """Validate and store CSV exports (step 1), unless identical exports were already accepted.

    The batch name includes fingerprints of the file ids and contents. The content hashes are
    computed during parsing, and need a separate pass only if an earlier load had the same ids.
    """
    hashed_df = exports.withColumn("digest", F.xxhash64("file_id", "content"))
    batch_prefix = f"exports-{_fingerprint(exports.select(F.xxhash64('file_id')))}-"
    if previous_batches := [
        batch
        for batch in store.accepted.batch_names()
        if batch.startswith(batch_prefix)
    ]:
        content_fingerprint = _fingerprint(hashed_df.select("digest"))
        for batch in previous_batches:
            if batch.startswith(f"{batch_prefix}{content_fingerprint}-"):
                return batch
    staged = stage_records(hashed_df, "digest")
    content_fingerprint = _fingerprint(
        staged.where("record_no = 0 OR fault IS NOT NULL").select("digest")
    )
    return _accept_staged(
        staged, store, f"{batch_prefix}{content_fingerprint}-{new_batch_name()}"
    )


def with_rejection_reason(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the ``reason`` a record is rejected from the fact table, or null if it is valid.

    In order of precedence: 'missing_value', 'no_coordinates', 'already_stored', 'repeated_id'.
    """
    invalid_reason = F.when(~all_not_null(["id", *STAR_REQUIRED]), "missing_value")
    invalid_reason = invalid_reason.when(~has_coordinates(), "no_coordinates")
    validated_df = records.withColumns(
        {"reason": invalid_reason, "accommodation_id": F.expr("string(id)")}
    )
    incoming_ids = validated_df.where("reason IS NULL").select(
        "accommodation_id", "src_order"
    )
    existing_ids = prefilter(
        facts.select("accommodation_id"), incoming_ids.select("accommodation_id")
    )
    # Only duplicate ids are joined back. Existing facts are identified by a null src_order.
    duplicate_ids = (
        incoming_ids.unionByName(existing_ids, allowMissingColumns=True)
        .groupBy("accommodation_id")
        .agg(
            F.expr("min(src_order) AS first_claim"),
            F.expr("any(src_order IS NULL) AS is_stored"),
            F.expr("count(*) AS claims"),
        )
        .where("claims > 1 AND first_claim IS NOT NULL")
    )
    reason_expr = """
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN is_stored THEN 'already_stored'
             WHEN src_order > first_claim THEN 'repeated_id'
        END AS reason"""
    joined_df = lookup(validated_df, materialize(duplicate_ids), ["accommodation_id"])
    return joined_df.selectExpr(*records.columns, reason_expr)


def complete_pending_loads(store: StarStore) -> None:
    """Write dimensions and facts (steps 2 and 3) for every accepted batch that has no facts yet."""
    completed_batches = set(store.facts.batch_names())
    for batch in store.accepted.batch_names():
        if batch not in completed_batches:
            write_dimensions(store, batch)
            write_facts(store, batch)


def write_dimensions(store: StarStore, batch: str, known: Star | None = None) -> None:
    """Write dimensions (step 2). Existing hosts never change; new ones use their first record."""
    records, known = _read_accepted_records(store, batch), known or store.read()
    incoming_hosts = records.select("host_id", *HOST_VALUES, "src_order")
    new_hosts = find_rows_to_insert(incoming_hosts, known.hosts, "host_id", "src_order")

    def append_unresolved(table: Dimension) -> DataFrame:
        unresolved_df = records.where(f"{table.key} IS NULL")
        return extend_dimension(
            table, unresolved_df, batch, known.dimensions[table.key]
        )

    run_concurrently(
        store.spark,
        lambda: store.hosts.append(new_hosts, batch),
        lambda: append_unresolved(store.locations),
        lambda: append_unresolved(store.reviews),
        lambda: store.skipped.append(records.where(~has_coordinates()), batch),
    )


def write_facts(store: StarStore, batch: str) -> None:
    """Write facts (step 3). A record missing a coordinate has dimension rows but no fact row."""
    dimension_lookups = [
        (
            table.read_batches(batch).withColumnRenamed(table.key, f"new_{table.key}"),
            table.values,
        )
        for table in (store.locations, store.reviews)
    ]
    keyed_df = lookup_each(
        _read_accepted_records(store, batch).where(has_coordinates()), dimension_lookups
    ).withColumns({key: F.coalesce(key, f"new_{key}") for key in _SURROGATE_KEYS})
    store.facts.widened("src_order").append(keyed_df, batch)


def extend_dimension(
    table: Dimension,
    records: DataFrame,
    batch: str | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Append a row per distinct tuple in cleaned records, with keys after the table's maximum key.

    Returns the new rows. If given, ``known`` supplies that maximum and the table is not read.
    """

    def build_new_rows() -> DataFrame:
        start_key = next_key(table.read() if known is None else known, table.key)
        return build_dimension(records, table.values, table.key, "src_order", start_key)

    return table.append_once(batch or new_batch_name(), build_new_rows)


def resolve_keys(
    records: DataFrame, locations: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add the lowest matching location and review keys to cleaned records. Nulls never match."""
    return lookup_each(
        records,
        [
            (deduplicate_dimension(locations, "location_id"), LOCATION_VALUES),
            (deduplicate_dimension(reviews, "review_id"), REVIEW_VALUES),
        ],
    )


def split_by_stored_keys(records: DataFrame, star: Star) -> tuple[DataFrame, DataFrame]:
    """Clean records and split them into those with both surrogate keys resolved, and the rest."""
    keyed_df = resolve_keys(clean_for_tables(records), star.locations, star.reviews)
    return split_unresolved(materialize(keyed_df), _SURROGATE_KEYS)


def read_batch_star(store: StarStore, batch: str) -> Star:
    """Return a star schema of one batch's facts, with ``src_order``, and the full dimensions."""
    facts = store.facts.widened("src_order").read_batches(batch)
    return Star(facts, store.hosts.read(), store.locations.read(), store.reviews.read())


def get_record_outcomes(store: StarStore, batch: str) -> DataFrame:
    """Return the fact and host, or rejection reason, of each record in a ``load_records`` batch."""
    loaded_df = (
        read_batch_star(store, batch)
        .joined("host_id")
        .withColumn("status", F.lit("loaded"))
    )
    quarantined_df = store.quarantine.read_batches(batch).selectExpr(
        "src_order", "reason AS status"
    )
    output_cols = (
        "accommodation_id",
        "host_id",
        *HOST_VALUES,
        "price",
        "location_id",
        "review_id",
    )
    outcomes = loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
    return outcomes.select("src_order", "status", *output_cols)


def get_inserted_rows(store: StarStore) -> DataFrame:
    """List the rows loads inserted into the four tables, and how many new facts reference each."""

    def read_inserted(table: Table) -> DataFrame:
        return table.read_batches(*table.batch_names())

    facts = read_inserted(store.facts)
    inserted_df = facts.selectExpr(
        "'fact_accommodation' AS table_name",
        "accommodation_id AS row_key",
        "1L AS n_facts",
    )
    for table in store.dimensions:
        key = table.key
        fact_counts = read_inserted(table).join(facts.groupBy(key).count(), key, "left")
        inserted_df = inserted_df.union(
            fact_counts.selectExpr(
                f"'dim_{table.name}'", f"string({key})", "coalesce(count, 0)"
            )
        )
    return inserted_df


def _accept_staged(staged: DataFrame, store: StarStore, batch: str) -> str:
    """Validate and store staged records. Pending loads finish first so their ids count as used."""
    complete_pending_loads(store)
    validation_results = store.files.append(
        validate_for_star(staged, store.facts.read()), batch
    )
    store.accepted.append(
        clean_for_tables(get_accepted_records(staged, validation_results), "id_text"),
        batch,
    )
    return batch


def _read_accepted_records(store: StarStore, batch: str) -> DataFrame:
    """Read a batch's accepted records. Location and review keys are null unless reused."""
    return store.accepted.widened(*_SURROGATE_KEYS).read_batches(batch)


def _fingerprint(digests: DataFrame) -> str:
    """Compute an order-independent fingerprint of a set of hashes."""
    count, xor_hex = (
        digests.toDF("digest").selectExpr("count(*)", "hex(bit_xor(digest))").first()
    )
    return f"{count}-{xor_hex}"
