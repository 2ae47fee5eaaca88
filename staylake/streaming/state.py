"""Stateful streaming helpers that detect new keys and track each key's previous value."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from staylake.functions.ordering import microseconds
from staylake.scratch import materialize
from staylake.streaming.newest import (
    BUCKET_STATE_SCHEMA,
    CHANGE_SCHEMA,
    advance_bucket,
    newest_of_each_key,
)


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by key, setting ``is_new`` for keys first seen in the current batch.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and can choose among them.
    ``current_timestamp()`` is the batch timestamp, which Spark preserves when it replays a batch.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        *agg_exprs, F.expr("min(_batch_time) = max(_batch_time) AS is_new")
    )


def build_versioned_record(*value_cols: str) -> Column:
    """Build a ``record`` struct that sorts by event time (``moment``, nulls first), then arrival."""
    event_time = F.coalesce(microseconds("exported_at"), F.lit(-(2**63))).alias(
        "moment"
    )
    return F.struct(event_time, "src_order", *value_cols).alias("record")


def track_latest_records(stream: DataFrame, num_buckets: int) -> DataFrame:
    """Emit ``key, current, replaced`` for each key that receives a newer record.

    The input needs a string ``key`` and a ``record`` from ``build_versioned_record``.

    An aggregation yields only a key's new value, but retracting a listing from its previous group
    also needs the old one. State is grouped into hash buckets, because a Python call per key would
    be far slower. To handle hot keys, each task first keeps only its latest record per key.
    """
    record_schema = stream.schema["record"].dataType
    entries = stream.selectExpr(
        f"pmod(xxhash64(key), {num_buckets}) AS bucket",
        "key",
        "record.moment",
        "record.src_order",
        "to_json(record) AS record",
    )
    changes = (
        entries.mapInPandas(newest_of_each_key, entries.schema)
        .groupBy("bucket")
        .applyInPandasWithState(
            advance_bucket,
            CHANGE_SCHEMA,
            BUCKET_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes.withColumns(
        {name: F.from_json(name, record_schema) for name in ("current", "replaced")}
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert ``track_latest_records`` output to rows with ``sign`` 1 (current) or -1 (replaced)."""
    deltas = changes.selectExpr(
        "stack(2, current, 1L, replaced, -1L) AS (record, sign)"
    )
    return deltas.where("record IS NOT NULL").select("record.*", "sign")


def multiplex_streams(*streams: DataFrame) -> DataFrame:
    """Union streams as one struct column each, so a batch carries both records and state output."""
    wrapped = (
        stream.select(F.struct("*").alias(f"part_{i}"))
        for i, stream in enumerate(streams)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Materialize a ``multiplex_streams`` batch once and split it into one DataFrame per stream."""
    materialized = materialize(batch_df)
    return [
        materialized.where(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in materialized.columns
    ]
