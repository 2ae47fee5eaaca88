"""Detect hot keys, which account for a large fraction of the rows, without shuffling all keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import get_shuffle_partitions

# A key with fewer rows than this won't overload a task, regardless of its relative frequency.
MIN_HOT_ROWS = 20_000
# With this many hash slots per potential hot slot, under 4% of other keys collide with a hot one.
SLOTS_PER_SHARE = 32


@dataclass(frozen=True)
class HotKeys:
    """The hash slots that contain at least ``total / one_in`` rows.

    Every key that meets this threshold hashes to one of them. ``slots`` has at most ``one_in``
    rows, each with a ``slot`` and the number of buckets (``pieces``) to split it into so that none
    exceeds half the threshold. The object is falsy if there are no hot slots.
    """

    keys: Sequence[str]
    one_in: int
    slots: pa.Table
    total: int

    def __bool__(self) -> bool:
        return len(self.slots) > 0

    def total_pieces(self) -> int:
        """Return the total number of buckets across all hot slots."""
        return pc.sum(self.slots["pieces"], min_count=0).as_py()

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of buckets for each row's key (1 unless the key is hot)."""
        slots = rows.sparkSession.createDataFrame(self.slots).toDF("_slot", "_pieces")
        join_condition = F.expr(f"_slot = {_slot(self.keys, self.one_in)}")
        joined = rows.join(F.broadcast(slots), join_condition, "left").drop("_slot")
        return joined.withColumn("_pieces", F.expr("coalesce(_pieces, 1)"))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key hashes to a hot slot and the rest."""
        annotated = self.with_pieces(rows)
        hot = annotated.where("_pieces > 1")
        ordinary = annotated.where("_pieces = 1")
        return hot.drop("_pieces"), ordinary.drop("_pieces")


def find_frequent_keys(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], one_in: int, min_rows: int = 1
) -> list[HotKeys]:
    """Find the frequent hash slots of each key set, in one pass over only the key columns."""
    slot_exprs = ", ".join(_slot(keys, one_in) for keys in key_sets)
    counts = rows.selectExpr(f"posexplode(array({slot_exprs})) AS (key_set, slot)")
    counts = counts.groupBy("key_set", "slot").count()
    hot_slots = (
        counts.withColumn(
            "total", counts.selectExpr(f"sum(count) div {len(key_sets)}").scalar()
        )
        .where(f"count >= {min_rows} AND count * {one_in} >= total")
        .withColumn("pieces", F.expr(f"int(ceil({2 * one_in} * count / total))"))
        .toArrow()
    )
    total = pc.max(hot_slots["total"]).as_py() or 0
    bucket_counts = hot_slots.select(["slot", "pieces"])
    return [
        HotKeys(
            keys,
            one_in,
            bucket_counts.filter(pc.equal(hot_slots["key_set"], index)),
            total,
        )
        for index, keys in enumerate(key_sets)
    ]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would each fill at least half a shuffle partition."""
    return find_hot_keys_per_key_set(rows, [keys])[0]


def find_hot_keys_per_key_set(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Like ``find_hot_keys``, but for any number of key sets in at most one pass."""
    one_in = 2 * get_shuffle_partitions(rows.sparkSession)
    return find_frequent_keys(rows, key_sets, one_in, MIN_HOT_ROWS) if key_sets else []


def _slot(keys: Sequence[str], one_in: int) -> str:
    return f"cast(pmod(xxhash64({', '.join(keys)}), {one_in * SLOTS_PER_SHARE}) AS int)"
