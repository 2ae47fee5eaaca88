"""Column names and types of the exports, the document collection and the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# The 17 columns of a listings export, in their usual order, with their types after cleaning.
LISTING_TYPES = {
    "id": LONG,
    "name": TEXT,
    "host_id": LONG,
    "host_name": TEXT,
    "neighbourhood": TEXT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "room_type": TEXT,
    "price": DOUBLE,
    "minimum_nights": LONG,
    "number_of_reviews": LONG,
    "last_review": TEXT,
    "reviews_per_month": DOUBLE,
    "calculated_host_listings_count": LONG,
    "availability_365": LONG,
    "number_of_reviews_ltm": LONG,
    "city": TEXT,
}
LISTING_COLUMNS = tuple(LISTING_TYPES)

# Key and metadata columns used alongside the listing columns.
KEY_TYPES = {
    "accommodation_id": TEXT,
    "location_id": LONG,
    "review_id": LONG,
    "doc_no": LONG,
    "file_id": LONG,
    "record_no": LONG,
    "line_no": LONG,
    "src_order": LONG,
    "exported_at": TIMESTAMP,
}


def build_schema(*known: str, **explicit_types: DataType) -> StructType:
    """Build a schema from listing or key columns, extended or overridden by ``explicit_types``."""
    default_types = LISTING_TYPES | KEY_TYPES
    types = {name: default_types[name] for name in known} | explicit_types
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Input schemas. Export records are typed but not cleaned, so price is still a string.
EXPORT_FILES = build_schema(
    "file_id", file_name=TEXT, arrived_at=TIMESTAMP, content=TEXT
)
RECORDS = build_schema("src_order", "exported_at", *LISTING_COLUMNS, price=TEXT)
DUMP_LINES = build_schema("line_no", body=TEXT)

# The document model: six top-level fields and three sub-documents.
DOCUMENT_SCALARS = (
    "id",
    "name",
    "price",
    "minimum_nights",
    "room_type",
    "availability_365",
)
SUB_DOCUMENTS = {
    "host": ("host_name", "calculated_host_listings_count"),
    "location": ("neighbourhood", "latitude", "longitude", "city"),
    "review": (
        "number_of_reviews",
        "last_review",
        "reviews_per_month",
        "number_of_reviews_ltm",
    ),
}
_SUB_DOCUMENT_TYPES = {
    name: build_schema(*fields) for name, fields in SUB_DOCUMENTS.items()
}
DOCUMENT = build_schema(*DOCUMENT_SCALARS, **_SUB_DOCUMENT_TYPES)
COLLECTION = build_schema("doc_no", *DOCUMENT_SCALARS, **_SUB_DOCUMENT_TYPES)

# The star schema: one fact table and three dimensions.
HOST_VALUES = ("host_name", "calculated_host_listings_count")
LOCATION_VALUES = ("neighbourhood", "latitude", "longitude", "city")
REVIEW_VALUES = ("number_of_reviews", "number_of_reviews_ltm", "reviews_per_month")
FACT_VALUES = ("name", "room_type", "price", "minimum_nights", "availability_365")
HOSTS = build_schema("host_id", *HOST_VALUES)
LOCATIONS = build_schema("location_id", *LOCATION_VALUES)
REVIEWS = build_schema("review_id", *REVIEW_VALUES)
FACTS = build_schema(
    "accommodation_id", "host_id", *FACT_VALUES, "location_id", "review_id"
)
