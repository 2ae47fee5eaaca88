"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staylake.sources.filesystem import resolve_path

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_folder(spark: SparkSession, label: str = "step") -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/staylake-{label}-{uuid4().hex}"
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows
    downstream column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that were created inside the block.

    Results are lazy and may still read from scratch, so write or collect them inside the block.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            filesystem, path = resolve_path(spark, folder)
            filesystem.delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_local_scratch_root()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


@cache
def _get_local_scratch_root() -> str:
    folder = tempfile.mkdtemp(prefix="staylake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
