"""Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from staylake.schemas import build_schema
from staylake.sources.filesystem import create_marker, list_names

APPEND, REPLACE = "append", "replace"

_BATCH_NAME = re.compile(rf"\d+\.({APPEND}|{REPLACE})\.")


class Batch(NamedTuple):
    """A committed write. Its fields, joined by dots, name its folder and its commit marker."""

    number: str
    mode: str
    name: str
    attempt: str


def new_batch_name() -> str:
    """Generate a unique batch name."""
    return uuid4().hex


@dataclasses.dataclass(frozen=True)
class Table:
    """A table stored as a folder with one plain Parquet subfolder per write.

    A write is committed once its empty marker file exists in ``_finished``, so readers never see a
    partial write and a failed job leaves the table unchanged. Writing an already committed batch
    name is a no-op, which makes retries safe. Nothing is overwritten, renamed or deleted.

    ``base`` is the path to existing Parquet data that seeds the table. It is never modified, which
    allows a zero-copy clone of a large table. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    base: str | None = None

    def widened(self, *known: str, **column_types: DataType) -> Table:
        """Return this table with extra columns, which are null in rows written without them."""
        fields = [*self.schema, *build_schema(*known, **column_types)]
        return dataclasses.replace(self, schema=StructType(fields))

    def batches(self) -> list[Batch]:
        """List the committed batches, oldest first."""
        markers = list_names(self.spark, f"{self.path}/_finished")
        return [
            Batch(*marker.split(".")) for marker in markers if _BATCH_NAME.match(marker)
        ]

    def batch_names(self) -> list[str]:
        """List the names of the committed batches, oldest first."""
        return [batch.name for batch in self.batches()]

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch_name in self.batch_names()

    def folders(self) -> list[str]:
        """List the folders that make up the current snapshot."""
        active_folders = [self.base] if self.base else []
        for batch in self.batches():
            if batch.mode == REPLACE:
                active_folders = []
            active_folders.append(self._folder(batch))
        return active_folders

    def stale_folders(self) -> list[str]:
        """List folders of replaced versions and failed writes, safe to delete when no job runs."""
        names = [
            name
            for name in list_names(self.spark, self.path)
            if _BATCH_NAME.match(name)
        ]
        return sorted({f"{self.path}/{name}" for name in names} - set(self.folders()))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self.scan(self.folders())

    def read_batches(self, *names: str) -> DataFrame:
        """Read the rows written by the named batches."""
        requested = set(names)
        return self.scan(
            [self._folder(batch) for batch in self.batches() if batch.name in requested]
        )

    def scan(self, folders: list[str]) -> DataFrame:
        """Read the given folders using the table's schema."""
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(
        self, rows: DataFrame, batch_name: str | None = None, rows_per_file: int = 0
    ) -> DataFrame:
        """Append rows, matching the table's columns by name, and return them as stored."""
        return self._write(APPEND, batch_name, lambda: rows, rows_per_file)

    def append_once(
        self, batch_name: str, build_rows: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like ``append``, but skip building the rows if the batch is already committed."""
        return self._write(APPEND, batch_name, build_rows)

    def replace(self, rows: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        return self._write(REPLACE, batch_name, lambda: rows)

    def _write(
        self,
        mode: str,
        name: str | None,
        build_rows: Callable[[], DataFrame],
        rows_per_file: int = 0,
    ) -> DataFrame:
        name = name or new_batch_name()
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"A batch name takes letters, digits, '_' and '-' only: {name!r}"
            )
        committed = self.batches()
        batch = next((batch for batch in committed if batch.name == name), None)
        if batch is None:
            batch = Batch(f"{len(committed):010d}", mode, name, uuid4().hex[:8])
            conformed_df = build_rows().select(*self.schema.names).to(self.schema)
            conformed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                self._folder(batch)
            )
            create_marker(self.spark, f"{self.path}/_finished/{'.'.join(batch)}")
        return self.scan([self._folder(batch)])

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/{'.'.join(batch)}"
