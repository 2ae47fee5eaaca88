"""Geospatial analysis by coordinates, since neighbourhood names are inconsistent or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.casts import MISSING_TEXT
from staylake.functions.predicates import is_above, has_valid_coordinates
from staylake.operators.components import with_component
from staylake.operators.joins import lookup
from staylake.operators.nearest import with_nearest
from staylake.operators.zoning import with_zones
from staylake.plans.document_questions import PREMIUM_PRICE
from staylake.scratch import materialize

CELLS_PER_DEGREE = 100

# Cell ids are row-major from the south-west. A padding column prevents wraparound between rows.
_SOUTH = 90 * CELLS_PER_DEGREE
_WEST = 180 * CELLS_PER_DEGREE
_GRID_ROW_STRIDE = 2 * _WEST + 2


def find_premium_hotspots(
    documents: DataFrame, min_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Find grid cells with listings above ``min_price`` and group adjacent cells into hotspots."""
    premium_locations = (
        documents.where(is_above("price", min_price))
        .select("location.*")
        .where(has_valid_coordinates())
    )
    cells = materialize(
        premium_locations.groupBy(
            F.expr(f"floor(latitude * {CELLS_PER_DEGREE}) AS cell_lat"),
            F.expr(f"floor(longitude * {CELLS_PER_DEGREE}) AS cell_lon"),
        )
        .agg(F.count("*").alias("n_listings"))
        .selectExpr(
            "*",
            f"(cell_lat + {_SOUTH}) * {_GRID_ROW_STRIDE} + cell_lon + {_WEST} AS cell",
        )
    )
    # Checking only the eastern and three northern neighbours yields each adjacent pair once.
    neighbours_sql = ", ".join(
        f"cell + {offset}"
        for offset in (1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1)
    )
    edges = cells.selectExpr(
        "cell AS a", f"explode(array({neighbours_sql})) AS b"
    ).join(cells.selectExpr("cell AS b"), "b", "left_semi")
    components = materialize(with_component(cells, "cell", edges, "hotspot"))
    totals = components.groupBy("hotspot").agg(
        F.expr("count(*) AS hotspot_cells"),
        F.expr("sum(n_listings) AS hotspot_listings"),
    )
    return lookup(components, totals, ["hotspot"], "inner").selectExpr(
        "cell_lat",
        "cell_lon",
        "n_listings",
        f"hotspot div {_GRID_ROW_STRIDE} - {_SOUTH} AS hotspot_lat",
        f"hotspot % {_GRID_ROW_STRIDE} - {_WEST} AS hotspot_lon",
        "hotspot_cells",
        "hotspot_listings",
    )


def cluster_locations(
    locations: DataFrame, k: int = 8, tolerance: float = 0.0009
) -> DataFrame:
    """Cluster each city's locations into ``k`` compact zones.

    A zone's centre is within ``tolerance`` degrees (100 m by default) of its locations' centroid.
    """
    points = locations.where(has_valid_coordinates()).selectExpr(
        "location_id", "city AS area", "latitude AS x", "longitude AS y"
    )
    return with_zones(points, k, tolerance).selectExpr(
        "location_id",
        "area AS city",
        "zone",
        "centre_x AS centre_latitude",
        "centre_y AS centre_longitude",
    )


def fill_neighbourhoods(documents: DataFrame) -> DataFrame:
    """Impute each missing neighbourhood from the nearest labelled document in the same city."""
    valid_locations = (
        documents.selectExpr("doc_no", "id", "location.*")
        .where(has_valid_coordinates() & (F.col("city") != MISSING_TEXT))
        .withColumnRenamed("city", "area")
    )
    has_neighbourhood = F.expr(f"coalesce(neighbourhood != '{MISSING_TEXT}', false)")
    sources = valid_locations.where(has_neighbourhood).withColumn(
        "source", F.struct("doc_no", "neighbourhood")
    )
    return with_nearest(valid_locations.where(~has_neighbourhood), sources).selectExpr(
        "doc_no", "id", "source.doc_no AS source_doc_no", "source.neighbourhood"
    )
