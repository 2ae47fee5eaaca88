"""Builders for small test inputs. All listings, hosts and locations are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from staylake import schemas

DEFAULT_LISTING = {
    "id": 1,
    "name": "Garden flat",
    "host_id": 10,
    "host_name": "Alex",
    "neighbourhood": "Downtown",
    "latitude": 40.1,
    "longitude": -73.1,
    "room_type": "Entire home/apt",
    "price": "400",
    "minimum_nights": 2,
    "number_of_reviews": 50,
    "last_review": "2023-01-05",
    "reviews_per_month": 1.5,
    "calculated_host_listings_count": 2,
    "availability_365": 365,
    "number_of_reviews_ltm": 10,
    "city": "Northport",
}
HEADER = ",".join(schemas.LISTING_COLUMNS)


def day(day_of_month):
    """Return a timestamp for the given day in January 2023."""
    return datetime(2023, 1, day_of_month)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts. Missing keys become nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def records(spark, *overrides, first=1):
    """Build a DataFrame of export records, one per dict of overrides to ``DEFAULT_LISTING``."""
    rows = (
        {"src_order": src_order, "exported_at": day(1), **DEFAULT_LISTING, **override}
        for src_order, override in enumerate(overrides, first)
    )
    return make_df(spark, rows, schemas.RECORDS)


def to_nested_document(flat_row):
    """Convert a flat dict to a nested document, preserving explicit sub-documents, even if None."""
    subdoc_fields = schemas.SUB_DOCUMENTS.items()
    return {
        name: {field: flat_row[field] for field in fields}
        for name, fields in subdoc_fields
    } | flat_row


def documents(spark, *overrides):
    """Build a DataFrame of nested documents, one per dict of overrides to ``DEFAULT_LISTING``."""
    rows = (
        to_nested_document(
            {"doc_no": doc_no, **DEFAULT_LISTING, "price": 400.0, **override}
        )
        for doc_no, override in enumerate(overrides, 1)
    )
    return make_df(spark, rows, schemas.COLLECTION)


def make_csv_text(*overrides, columns=schemas.LISTING_COLUMNS, **dialect):
    """Build CSV text with one record per dict of overrides to ``DEFAULT_LISTING``."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(columns)
    for override in overrides:
        listing = DEFAULT_LISTING | override
        writer.writerow(
            listing.get(name.replace("accommodation_", ""), "x") for name in columns
        )
    return buffer.getvalue()


def make_exports_df(spark, *contents, file_ids=None):
    """Build a DataFrame with one export file per content string. File IDs default to 1, 2, ..."""
    rows = (
        {
            "file_id": file_id,
            "file_name": "listings.csv",
            "arrived_at": day(1),
            "content": content,
        }
        for file_id, content in zip(file_ids or range(1, len(contents) + 1), contents)
    )
    return make_df(spark, rows, schemas.EXPORT_FILES)
