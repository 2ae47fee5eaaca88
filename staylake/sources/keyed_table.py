"""Merge-on-read tables with one row per key, where write cost scales with the changed rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from staylake.operators.selection import last_per_key
from staylake.schemas import LONG
from staylake.sources.table import Table

BATCHES_BEFORE_COMPACTION = 32


class MergeOnReadTable(ABC):
    """A table that appends changes without reading existing data and merges them by key on read.

    The appended batches are periodically compacted into one, so reads don't slow down over time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.path = path
        self.keys = list(keys)
        self.columns = schema.names
        self.log = Table(spark, path, schema).widened(
            _version=LONG, _removed=BooleanType()
        )

    def has(self, batch_id: str) -> bool:
        """Return whether the given batch has been committed."""
        return self.log.has(batch_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""

    def _append(self, rows: DataFrame, batch_id: str, remove_if: str = "false") -> None:
        if len(self.log.folders()) >= BATCHES_BEFORE_COMPACTION:
            self.log.replace(self._stamped(self.read(), "false"))
        self.log.append(self._stamped(rows, remove_if), batch_id)

    def _stamped(self, rows: DataFrame, remove_if: str) -> DataFrame:
        version = len(self.log.batches())
        return rows.withColumns(
            {"_version": F.lit(version), "_removed": F.expr(remove_if)}
        )


class KeyedTable(MergeOnReadTable):
    """A table with last-write-wins semantics per key."""

    def read(self) -> DataFrame:
        latest = last_per_key(self.log.read(), self.keys, "_version")
        return latest.where("NOT _removed").select(*self.columns)

    def upsert(self, rows: DataFrame, batch_id: str, remove_if: str = "false") -> None:
        """Upsert ``rows``, one per key; rows matching ``remove_if`` delete their key."""
        self._append(rows, batch_id, remove_if)


class CountTable(MergeOnReadTable):
    """A table that sums count deltas per key and omits keys whose counts are all zero."""

    def read(self) -> DataFrame:
        return self._summed(self.log.read())

    def add(self, deltas: DataFrame, batch_id: str) -> None:
        """Add signed ``deltas`` to the counts of their keys."""
        self._append(self._summed(deltas), batch_id)

    def _summed(self, rows: DataFrame) -> DataFrame:
        count_columns = [name for name in self.columns if name not in self.keys]
        totals = rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return totals.where(" OR ".join(f"{name} != 0" for name in count_columns))
