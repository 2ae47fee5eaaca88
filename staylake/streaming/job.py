"""Base class for streaming jobs, with checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylake.scratch import scratch_scope
from staylake.session import get_shuffle_partitions
from staylake.sources.filesystem import create_marker, list_names
from staylake.sources.keyed_table import MergeOnReadTable
from staylake.sources.table import Table

# Late records are never dropped, so state grows with the listings and must be kept off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every partition keeps its write buffer between batches, and an executor may hold many.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

# With typical 128 MB partitions, this gives a few thousand keys per state bucket.
BUCKETS_PER_PARTITION = 128

_STREAM_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and its own tables in one folder.

    ``output`` holds the job's result and is the last table that ``store`` writes.

    Starting a job on a stopped job's folder resumes it. Spark then replays the uncommitted batch
    under the same name, and each table skips any batch it has already committed.
    """

    # Whether the result depends on records arriving in ``src_order`` across batches.
    needs_order = False

    def __init__(
        self, spark: SparkSession, path: str, output: Table | MergeOnReadTable
    ):
        self.spark = spark
        self.path = path
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformation, which may be stateful. Updated rows go to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one transformed micro-batch, using ``batch_name`` for every table."""

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.output.read()

    def state_buckets(self) -> int:
        """Return the number of state hash buckets, fixed at first start like the partition count."""
        marker_path = f"{self.path}/buckets"
        for name in filter(str.isdigit, list_names(self.spark, marker_path)):
            return int(name)
        num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(self.spark)
        create_marker(self.spark, f"{marker_path}/{num_buckets}")
        return num_buckets

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or run at the interval ``every``, e.g. ``"1 minute"``.

        The first start permanently fixes the number of state ``partitions``, which defaults to the
        session's shuffle partition count.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _stream_settings(self.spark, partitions):
            writer = (
                self.transform(stream)
                .writeStream.outputMode("update")
                .trigger(**trigger)
            )
            return writer.foreachBatch(self._on_batch).start(
                checkpointLocation=f"{self.path}/checkpoint"
            )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id persists in the checkpoint, so streams sharing a table never collide on names.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_name = f"stream-{query_id}-{batch_id}"
        if self.output.has(batch_name):
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.store(batch_df, batch_name)


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Override the session config only during query startup, which is when Spark copies it."""
    with _STREAM_START_LOCK:
        original_conf = spark.conf.getAll
        overrides = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if key not in original_conf
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)
