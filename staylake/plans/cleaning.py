"""Required columns and default values for each data model.

The two models differ intentionally. The document model keeps an unparseable price as null and
allows a missing twelve-month review count; the star schema stores such a price as 0 and requires
the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import nan_to_null, to_number, to_text, zero_if_missing

_ALWAYS_REQUIRED = (
    "minimum_nights",
    "availability_365",
    "calculated_host_listings_count",
    "number_of_reviews",
)
DOCUMENT_REQUIRED = ("id", *_ALWAYS_REQUIRED)
STAR_REQUIRED = ("host_id", *_ALWAYS_REQUIRED, "number_of_reviews_ltm")

TEXT_COLUMNS = ("name", "room_type", "host_name", "neighbourhood", "city")


def clean_for_documents(records: DataFrame) -> DataFrame:
    """Clean typed records for the document model. Existing text is never trimmed or changed."""
    return records.withColumns(
        {
            **_shared_rules(),
            "price": _price(records),
            "last_review": F.expr("coalesce(last_review, '')"),
            "number_of_reviews_ltm": F.expr("coalesce(number_of_reviews_ltm, 0)"),
        }
    )


def clean_for_tables(records: DataFrame, id_column: str = "id") -> DataFrame:
    """Clean typed records for the star schema and add ``accommodation_id``, the id as a string."""
    return records.withColumns(
        {
            **_shared_rules(),
            "price": F.coalesce(_price(records), F.lit(0.0)),
            "accommodation_id": to_text(id_column),
        }
    )


def _price(records: DataFrame) -> Column:
    """Normalize the price, which is a string in exports and numeric in the other data model."""
    return (
        to_number("price")
        if ("price", "string") in records.dtypes
        else nan_to_null("price")
    )


def _shared_rules() -> dict[str, Column]:
    return {
        **{name: to_text(name) for name in TEXT_COLUMNS},
        "latitude": nan_to_null("latitude"),
        "longitude": nan_to_null("longitude"),
        "reviews_per_month": zero_if_missing("reviews_per_month"),
    }
