"""Executor-side pandas functions for ``state.track_latest_records``."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_STATE_SCHEMA = (
    "key array<string>, moment array<long>, src_order array<long>, record array<string>"
)
CHANGE_SCHEMA = "key string, current string, replaced string"


def newest_of_each_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each pandas batch, keeping the latest row per key."""
    for batch in batches:
        yield batch.sort_values(["moment", "src_order"]).drop_duplicates(
            "key", keep="last"
        )


def advance_bucket(
    bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each key's latest record in state and emit the new and old records of changed keys."""
    stored = {key: entry for key, *entry in zip(*state.get)} if state.exists else {}
    updates = {}
    for batch in batches:
        for key, *entry in zip(batch.key, batch.moment, batch.src_order, batch.record):
            if entry > updates.get(key, stored.get(key, [])):
                updates[key] = entry
    if updates:
        merged = stored | updates
        state.update((list(merged), *map(list, zip(*merged.values()))))
        changes = [
            (key, entry[-1], stored.get(key, [None])[-1])
            for key, entry in updates.items()
        ]
        yield pd.DataFrame(changes, columns=["key", "current", "replaced"])
