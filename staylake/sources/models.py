"""Storage models for listings: the document collection and the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylake import schemas
from staylake.operators.joins import lookup_each
from staylake.schemas import LONG, TEXT, build_schema
from staylake.sources.table import Table

T = TypeVar("T", bound=Table)

FILE_REPORT_SCHEMA = build_schema(
    "file_id", n_records=LONG, verdict=TEXT, record_no=LONG, reason=TEXT
)


@dataclass(frozen=True)
class Star:
    """The fact table and three dimension tables of a star schema, as DataFrames."""

    facts: DataFrame
    hosts: DataFrame
    locations: DataFrame
    reviews: DataFrame

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        """Mapping from key column name to dimension DataFrame."""
        return {
            "host_id": self.hosts,
            "location_id": self.locations,
            "review_id": self.reviews,
        }

    def joined(self, *keys: str, how: str = "inner") -> DataFrame:
        """Join the facts to the dimensions identified by ``keys`` (all three by default)."""
        join_specs = [(self.dimensions[key], [key]) for key in keys or self.dimensions]
        return lookup_each(self.facts, join_specs, how)


class Dimension(Table):
    """A dimension table stored in a ``dim_<name>`` folder and keyed by its first column."""

    @property
    def name(self) -> str:
        """The dimension name: 'host', 'location' or 'reviews'."""
        return self.path.rpartition("/dim_")[2]

    @property
    def key(self) -> str:
        """The key column referenced by the fact table."""
        return self.schema.names[0]

    @property
    def values(self) -> list[str]:
        """The non-key attribute columns."""
        return self.schema.names[1:]


class CollectionStore:
    """A persisted document collection and its load audit tables.

    ``files`` holds each export's validation status and ``quarantine`` holds rejected records.
    ``base`` is the path to Parquet data containing the collection's initial documents.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path
        self.documents = Table(spark, f"{path}/documents", schemas.COLLECTION, base)
        self.tables = (self.documents,)
        self.files = Table(spark, f"{path}/files", FILE_REPORT_SCHEMA)
        self.quarantine = Table(spark, f"{path}/quarantine", schemas.RECORDS).widened(
            reason=TEXT
        )
        self.corrupt_lines = Table(spark, f"{path}/corrupt_lines", schemas.DUMP_LINES)


class StarStore:
    """A persisted star schema and its load audit tables.

    ``accepted`` stages each load's validated records so that an interrupted load can resume.
    ``files`` holds each export's validation status, ``skipped`` the ids missing a coordinate and
    ``quarantine`` the rejected records. ``base`` is a data folder with the initial contents of the
    four star schema tables.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        def make_table(table_cls: type[T], name: str, schema: StructType) -> T:
            return table_cls(
                spark, f"{path}/{name}", schema, base and f"{base}/{name}.parquet"
            )

        self.spark = spark
        self.path = path
        self.facts = make_table(Table, "fact_accommodation", schemas.FACTS)
        self.hosts = make_table(Dimension, "dim_host", schemas.HOSTS)
        self.locations = make_table(Dimension, "dim_location", schemas.LOCATIONS)
        self.reviews = make_table(Dimension, "dim_reviews", schemas.REVIEWS)
        self.dimensions = (self.hosts, self.locations, self.reviews)
        self.tables = (self.facts, *self.dimensions)

        accepted_schema = build_schema(
            "src_order",
            "accommodation_id",
            "host_id",
            *schemas.FACT_VALUES,
            *schemas.HOST_VALUES,
            *schemas.LOCATION_VALUES,
            *schemas.REVIEW_VALUES,
        )
        self.accepted = Table(spark, f"{path}/accepted", accepted_schema)
        self.files = Table(spark, f"{path}/files", FILE_REPORT_SCHEMA)
        self.skipped = Table(spark, f"{path}/skipped", build_schema("accommodation_id"))
        self.quarantine = Table(spark, f"{path}/quarantine", schemas.RECORDS).widened(
            reason=TEXT
        )

    def read(self) -> Star:
        """Read the current star schema.

        Loads write facts last and this lists their files first, so no foreign key is orphaned.
        """
        return Star(
            self.facts.read(),
            self.hosts.read(),
            self.locations.read(),
            self.reviews.read(),
        )
