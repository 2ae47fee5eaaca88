"""Entity resolution, spatial clustering and missing value imputation."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import host_recovery, linking, places, prediction
from staylake.queries.shared_sql import DOCS, CONNECTED_COMPONENTS
from staylake.sources.catalog import read_star, read_table


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts into connected components linked by shared listing ids."""
    return linking.link_hosts(read_table(spark, data_dir, "listing_rows"))


LINK_HOSTS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT id, host_id AS node FROM listing_rows
    WHERE id IS NOT NULL AND host_id IS NOT NULL
), nodes AS (SELECT DISTINCT node FROM held
), links AS (SELECT DISTINCT x.node AS a, y.node AS b FROM held x JOIN held y USING (id)
), {CONNECTED_COMPONENTS}
SELECT node AS host_id, lowest AS group_id, group_hosts, group_listings
FROM grouped JOIN (
    SELECT lowest, count(DISTINCT node) AS group_hosts, count(DISTINCT id) AS group_listings
    FROM grouped JOIN held USING (node) GROUP BY lowest) USING (lowest)"""


def relisted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes listed under multiple ids: same host, same coordinates and a fuzzy name match."""
    return linking.find_relisted_groups(read_table(spark, data_dir, "listing_rows"))


# DuckDB computes edit distance in bytes, so map each pair's characters to single bytes first.
RELISTED_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT id AS node, host_id, latitude, longitude, string_split(
        translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '') AS letters
    FROM (FROM listing_rows QUALIFY src_order = max(src_order) OVER (PARTITION BY id))
    WHERE id IS NOT NULL AND name IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), pairs AS (
    SELECT x.node AS a, y.node AS b, x.letters AS one, y.letters AS other,
           list_distinct(x.letters || y.letters) AS alphabet
    FROM nodes x JOIN nodes y USING (host_id, latitude, longitude)
    WHERE x.node <> y.node AND abs(len(x.letters) - len(y.letters)) <= 2
), links AS (
    SELECT a, b FROM pairs WHERE levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN one IF c <> ''], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN other IF c <> ''], '')) <= 2
), {CONNECTED_COMPONENTS}
SELECT node AS id, lowest AS group_id, count(*) OVER (PARTITION BY lowest) AS group_size
FROM grouped QUALIFY group_size > 1"""


def premium_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of adjacent grid cells that contain listings priced above 300."""
    return places.find_premium_hotspots(read_table(spark, data_dir, "listing_docs"))


PREMIUM_HOTSPOTS_SQL = f"""
WITH RECURSIVE {DOCS}, nodes AS (
    SELECT *, row_number() OVER (ORDER BY cell_lat, cell_lon) AS node FROM (
        SELECT floor(latitude * 100)::BIGINT AS cell_lat,
               floor(longitude * 100)::BIGINT AS cell_lon,
               count(*) AS n_listings
        FROM docs WHERE price > 300 AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2)
), links AS (
    SELECT x.node AS a, y.node AS b FROM nodes x JOIN nodes y
    ON y.cell_lat BETWEEN x.cell_lat - 1 AND x.cell_lat + 1 AND abs(x.cell_lon - y.cell_lon) <= 1
), {CONNECTED_COMPONENTS}
SELECT cell.cell_lat, cell.cell_lon, cell.n_listings, corner.cell_lat AS hotspot_lat,
       corner.cell_lon AS hotspot_lon, count(*) OVER (PARTITION BY lowest) AS hotspot_cells,
       (sum(cell.n_listings) OVER (PARTITION BY lowest))::BIGINT AS hotspot_listings
FROM nodes cell JOIN grouped USING (node) JOIN nodes corner ON corner.node = lowest"""


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each city's locations into eight compact zones."""
    return places.cluster_locations(read_table(spark, data_dir, "dim_location"))


def fill_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing neighbourhood from the nearest listing in the same city."""
    return places.fill_neighbourhoods(read_table(spark, data_dir, "listing_docs"))


FILL_NEIGHBOURHOODS_SQL = f"""
WITH {DOCS}, placed AS (
    FROM docs WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND city <> 'nan')
SELECT u.doc_no, u.id, s.doc_no AS source_doc_no, s.neighbourhood
FROM (FROM placed WHERE coalesce(neighbourhood, 'nan') = 'nan') u
LEFT JOIN (FROM placed WHERE neighbourhood <> 'nan') s USING (city)
QUALIFY row_number() OVER (
    PARTITION BY u.doc_no
    ORDER BY (u.latitude - s.latitude) * (u.latitude - s.latitude)
             + (u.longitude - s.longitude) * (u.longitude - s.longitude), s.doc_no) = 1"""


def predict_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nightly prices from the other fields to impute those that could not be parsed."""
    return prediction.predict_prices(read_table(spark, data_dir, "listing_docs"))


def predict_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict room types from titles and prices to replace missing and misspelt values."""
    return prediction.predict_room_types(read_table(spark, data_dir, "listing_docs"))


def recover_document_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each document's host id from the star schema, with match method and confidence."""
    documents = read_table(spark, data_dir, "listing_docs")
    return host_recovery.recover_document_hosts(documents, read_star(spark, data_dir))
