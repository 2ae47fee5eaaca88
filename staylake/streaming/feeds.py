"""Streaming sources: Parquet files in a landing folder, or a replay of a stored table."""

from __future__ import annotations

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.session import get_shuffle_partitions, choose_task_count
from staylake.streaming.job import StreamJob

# A task sorts all of a batch's rows for its state partition, which can take a kilobyte per row.
ROWS_PER_PARTITION = 250_000


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its subfolders.

    A micro-batch reads all available files, or about ``batch_bytes`` of them. Jobs that set
    ``needs_order`` must read all of them, and deliveries must appear atomically and in order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(input_path)


def backfill(
    job: StreamJob, df: DataFrame, order_col: str, deliveries: int = 2
) -> DataFrame:
    """Replay a stored table through a new job in ``order_col`` order and return the job's result.

    Rows are written to the job's input folder in deliveries of roughly equal size. The stream stops
    after each and resumes from its checkpoint, so a failure loses at most one delivery's work.

    Spark can't repartition streaming state later, so there is at least one partition for every
    ``ROWS_PER_PARTITION`` rows, regardless of compression or the session's shuffle partition count.
    """
    input_path = f"{job.path}/inbox"
    num_partitions = min(choose_task_count(df), get_shuffle_partitions(job.spark))
    num_partitions = max(num_partitions, ceil(df.count() / ROWS_PER_PARTITION))
    for index, delivery in enumerate(split_in_order(df, order_col, deliveries)):
        delivery.write.parquet(f"{input_path}/{index:06d}")
        job.start(
            read_parquet_stream(job.spark, input_path, df.schema),
            partitions=num_partitions,
        ).awaitTermination()
    return job.result()


def split_in_order(df: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` consecutive ranges of a non-null column."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        quantiles and df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
    )
    splits = []
    for lower, upper in pairwise([None, *sorted(set(boundaries or [])), None]):
        split_df = df if lower is None else df.where(F.col(order_col) > lower)
        splits.append(
            split_df if upper is None else split_df.where(F.col(order_col) <= upper)
        )
    return splits
