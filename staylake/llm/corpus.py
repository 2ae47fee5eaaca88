"""Shared helpers for corpus operators: document keys, materialization and result columns."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable
from contextlib import suppress
from contextvars import copy_context
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.scratch import materialize, scratch_scope
from staylake.session import estimate_size_bytes

# Spark's minimum split size for file scans.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies documents and orders them by id (nulls first), then text hash.

    Rows with the same id and text count as one document and all receive the same result.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def with_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing any existing columns with the same names."""
    name = unique_column_name(docs, "_fields")
    # The generator ensures the struct is evaluated once, however many filters and columns use it.
    struct_df = docs.select("*", F.explode(F.array(fields)).alias(name))
    field_names = struct_df.schema[name].dataType.names
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in field_names}
    ).drop(name)


def join_document_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``results`` to the documents and add the struct fields from ``build_fields``.

    ``results`` must have at most one row per ``document``. ``build_fields`` receives that row's
    other columns as a struct, which is null for unmatched documents.
    """
    key_col = unique_column_name(docs, "_document")
    result_col = unique_column_name(docs, "_found")
    cols = [name for name in results.columns if name != "document"]
    struct_df = results.select(
        F.col("document").alias(key_col), F.struct(*cols).alias(result_col)
    )
    # Compute the key before the join to avoid shuffling text that the caller doesn't need.
    joined_df = docs.withColumn(key_col, key).join(struct_df, key_col, "left")
    return with_fields(joined_df, build_fields(F.col(result_col))).drop(
        key_col, result_col
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table that fills at least one split but is too small for one split per core."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(docs)
    return (
        docs.repartition(parallelism)
        if 1 <= size / _SMALLEST_SPLIT_BYTES < parallelism
        else docs
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files, which are then no longer needed.

    Spark would keep them until garbage collection, and they can be as large as the corpus.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP) == "true":
        return materialize(rows)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, "false")


def store_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``store`` on the result of ``compute``, then delete its intermediate scratch tables."""
    caller_context = copy_context()
    with scratch_scope(spark):
        return caller_context.run(store, compute())


def read_in_single_scan(stored: list[DataFrame]) -> DataFrame:
    """Read entire materialized tables with the same schema in a single scan.

    With a union, Spark would plan the downstream steps separately for each table.
    """
    dirs = {
        unquote(file).rpartition("/")[0]
        for table in stored
        for file in table.inputFiles()
    }
    return stored[0].sparkSession.read.schema(stored[0].schema).parquet(*sorted(dirs))


def release_unused_memory(spark: SparkSession) -> None:
    """Free driver memory held by the broadcasts and generated code of completed steps.

    Spark frees them only after a garbage collection, which it triggers every 30 minutes. Until then
    they count as live objects, so the heap keeps growing in a job with many steps.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Release native memory used for compilation back to the OS. Not all JVMs support this."""
    jvm = spark.sparkContext._jvm
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # Reflect on the interface, as Py4J can't find the method on the hidden implementation class.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    return method.invoke(mbean_server, args)


def draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *columns), 11) / float(2**53)


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object from this package with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue:
    """Wrapper that unpickles to its payload. A plain broadcast pickles classes by reference."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
