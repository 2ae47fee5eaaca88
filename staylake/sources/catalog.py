"""Table catalog for a data folder, with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake import schemas
from staylake.scratch import new_scratch_folder
from staylake.sources.models import CollectionStore, Star, StarStore

TABLE_SCHEMAS = {
    "listing_files": schemas.EXPORT_FILES,
    "export_deliveries": schemas.EXPORT_FILES,
    "listing_rows": schemas.RECORDS,
    "doc_dump": schemas.DUMP_LINES,
    "listing_docs": schemas.COLLECTION,
    "fact_accommodation": schemas.FACTS,
    "dim_host": schemas.HOSTS,
    "dim_location": schemas.LOCATIONS,
    "dim_reviews": schemas.REVIEWS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the four star schema tables from a data folder."""
    return Star(
        facts=read_table(spark, data_dir, "fact_accommodation"),
        hosts=read_table(spark, data_dir, "dim_host"),
        locations=read_table(spark, data_dir, "dim_location"),
        reviews=read_table(spark, data_dir, "dim_reviews"),
    )


def create_scratch_collection(
    spark: SparkSession, copy_of: str | None = None
) -> CollectionStore:
    """Create a writable scratch collection, empty or seeded from the data folder ``copy_of``."""
    base_path = copy_of and f"{copy_of}/listing_docs.parquet"
    return CollectionStore(spark, new_scratch_folder(spark, "collection"), base_path)


def create_scratch_star(spark: SparkSession, copy_of: str | None = None) -> StarStore:
    """Create a writable scratch star schema, empty or seeded from the data folder ``copy_of``."""
    return StarStore(spark, new_scratch_folder(spark, "star"), copy_of)
