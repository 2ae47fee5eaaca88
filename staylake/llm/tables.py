"""Read corpus tables from a data directory, each stored as a ``<table>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least its ``CORPUS_SCHEMAS`` columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
