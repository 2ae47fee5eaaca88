"""Tests for reports, audits and history on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from math import nan

import pytest

from staylake import schemas
from staylake.plans import (
    history,
    hosts,
    integrity,
    maintenance,
    market,
    places,
    quality,
    reports,
)
from staylake.plans.validation import audit_casts
from staylake.sources.catalog import create_scratch_star
from staylake.sources.models import Star
from tests.builders import (
    DEFAULT_LISTING,
    make_csv_text,
    documents,
    make_exports_df,
    make_df,
    records,
)
from tests.comparing import collect_sorted_tuples, collect_tuples

ENTIRE_HOME = "Entire home/apt"


def make_listings_df(spark, schema, columns, *rows):
    return make_df(
        spark,
        [DEFAULT_LISTING | dict(zip(columns.split(), row)) for row in rows],
        schema,
    )


@pytest.fixture
def star(spark):
    """Build a star schema where listing c is duplicated and e has orphan host and location keys."""
    return Star(
        make_listings_df(
            spark,
            schemas.FACTS,
            "accommodation_id host_id location_id review_id price availability_365 room_type",
            ("a", 1, 1, 1, 400.0, 10, ENTIRE_HOME),
            ("b", 1, 2, 2, 300.0, 0, ENTIRE_HOME),
            *[("c", 2, 1, 1, 700.0, 365, "Hotel room")] * 2,
            ("d", 1, 3, 2, nan, 10, ENTIRE_HOME),
            ("e", 9, 9, 1, 900.0, 0, ENTIRE_HOME),
        ),
        make_listings_df(
            spark,
            schemas.HOSTS,
            "host_id host_name calculated_host_listings_count",
            *[(1, "Alex", 2), (2, "Alex", 1), (3, "Sam", 5)],
        ),
        make_listings_df(
            spark,
            schemas.LOCATIONS,
            "location_id neighbourhood city",
            *[(1, "Old", "North"), (2, "Old", "North"), (3, "Old", "South")],
        ),
        make_listings_df(
            spark,
            schemas.REVIEWS,
            "review_id number_of_reviews",
            (1, 0),
            (2, 8),
            (3, 8),
        ),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_history_preserves_order_across_dst_gap(spark, zone):
    early, in_gap, late = (
        datetime(2023, 3, 12, *time) for time in [(1, 0), (2, 30), (3, 10)]
    )
    updates = [(late, "200"), (in_gap, "999"), (in_gap, "100"), (early, "100.0")]
    export_df = records(
        spark, *({"exported_at": ts, "price": price} for ts, price in updates)
    )
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        columns = "version", "price", "valid_from", "valid_to"
        full_history = collect_sorted_tuples(
            history.build_listing_history(export_df), *columns
        )
        history_from_gap = collect_sorted_tuples(
            history.build_listing_history(export_df.where("src_order < 4")), *columns
        )
        weekly_summary = collect_tuples(history.summarize_weekly_market(export_df))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert full_history == [(1, 100.0, early, late), (2, 200.0, late, None)]
    assert history_from_gap == [(1, 100.0, in_gap, late), (2, 200.0, late, None)]
    assert weekly_summary == [(date(2023, 3, 13), ENTIRE_HOME, 1, 1, 0, 200.0)]


def test_cast_audit_counts_only_cells_from_valid_files(spark):
    valid_csv = make_csv_text(
        *({"host_id": cell} for cell in ["7", "", "x", "1.5", str(2**31)])
    )
    audit_df = audit_casts(make_exports_df(spark, valid_csv, f"{valid_csv},"))
    counts_by_column = {name: counts for name, *counts in audit_df.collect()}
    assert counts_by_column.pop("host_id") == [5, 1, 1, 1, 1]
    assert list(counts_by_column.values()) == [[5, 0, 0, 0, 0]] * 16


def test_star_report_returns_expected_rows(star):
    assert collect_sorted_tuples(reports.star_report(star, rows=2)) == [
        ("a", 1, "Old", 2, 3, 600.0),
        ("b", 1, ENTIRE_HOME, None, 4, None),
        ("b", 2, "Hotel room", None, 2, None),
        ("c_high", 1, "2", None, 8, None),
        ("c_low", 1, "1", None, 0, None),
        ("d", 1, "c", None, 365, 700.0),
        ("d", 2, "c", None, 365, 700.0),
        ("e", 1, "Sam", None, 5, None),
        ("e", 2, "Alex", None, 2, None),
    ]


def test_reconciles_documents_with_fact_table(spark):
    prices = ("1", 0.0), ("2", 9.0), ("3", 1.0), ("5", 1.0)
    facts_df = make_listings_df(spark, schemas.FACTS, "accommodation_id price", *prices)
    overrides = (
        {"price": nan},
        {"id": 2, "name": "Attic"},
        {"id": 3},
        {"id": 3},
        {"id": 4},
    )
    assert collect_sorted_tuples(
        integrity.reconcile_models(documents(spark, *overrides), facts_df)
    ) == [
        ("1", 1, 1, "same", None),
        ("2", 1, 1, "different", "name,price"),
        ("3", 2, 1, "repeated", None),
        ("4", 1, 0, "documents_only", None),
        ("5", 0, 1, "star_only", None),
    ]


def test_host_audits_report_conflicts_count_mismatches_and_shared_names(spark, star):
    overrides = (
        {},
        {"host_name": None},
        {},
        {"calculated_host_listings_count": 3},
        {"host_id": 11},
    )
    assert collect_tuples(hosts.find_host_conflicts(records(spark, *overrides))) == [
        (10, 4, 2, 2, "Alex", 2, 2)
    ]
    assert collect_sorted_tuples(hosts.audit_host_counts(star)) == [
        (1, 2, 3, 2, "stored_lower"),
        (2, 1, 1, 1, "match"),
        (3, 5, 0, 0, "no_listings"),
        (9, None, 1, 0, "unknown_host"),
    ]
    assert collect_tuples(hosts.find_shared_host_names(star)) == [("Alex", 2, 5, 1, 3)]


def test_star_schema_reports_by_city(star):
    top_neighbourhoods_df = market.top_neighbourhoods_by_city(star)
    assert collect_tuples(top_neighbourhoods_df) == [
        ("North", 1, "Old", 3, 4, 0.75, 600.0)
    ]
    assert collect_sorted_tuples(market.review_extremes_by_city(star)) == [
        ("North", "high", 8, "b", 1),
        ("North", "low", 0, "a", 2),
        ("South", "high", 8, "d", 1),
        ("South", "low", 8, "d", 1),
    ]
    assert collect_sorted_tuples(market.top_hosts_by_city(star, k=1)) == [
        ("North", 1, 1, "Alex", 2, 2 / 3),
        ("South", 1, 1, "Alex", 1, 1.0),
    ]


def test_aggregates_documents_by_price_room_type_and_review_recency(spark):
    docs_df = documents(
        spark,
        {"price": 200.0, "last_review": "2023-01-31"},
        {"price": 400.0, "availability_365": 0},
        {
            "price": 500.0,
            "neighbourhood": "Bay",
            "room_type": None,
            "last_review": "2023-02-30",
        },
        {"price": nan, "city": "South", "last_review": ""},
    )
    assert collect_sorted_tuples(
        market.sweep_price_thresholds(docs_df, [100, 200])
    ) == [
        (100, "Bay", 2, 1, 500.0, 2),
        (100, "Downtown", 2, 2, 300.0, 1),
        (200, "Bay", 2, 1, 500.0, 1),
        (200, "Downtown", 2, 1, 400.0, 1),
    ]
    assert collect_sorted_tuples(
        market.roll_up_room_types(docs_df).where("room_type IS NULL")
    ) == [
        ("all", None, None, None, 1, 1 / 4),
        ("city", "Northport", None, None, 1, 1 / 3),
        ("neighbourhood", "Northport", "Bay", None, 1, 1.0),
    ]
    assert collect_sorted_tuples(market.summarize_review_recency(docs_df)) == [
        ("Northport", "2023-01", 2, 1),
        ("Northport", "invalid", 1, 1),
        ("South", "none", 1, 1),
    ]


def test_outliers_lie_strictly_beyond_three_interquartile_ranges(spark):
    prices = [69, 70, 100, 101, 102, 103, 104, 105, 110, 120, 140, 141, 0, -5]
    outliers_df = market.find_price_outliers(
        documents(spark, *({"price": float(p)} for p in prices))
    )
    expected = [(69.0, 100.0, 110.0, "low"), (141.0, 100.0, 110.0, "high")]
    assert collect_sorted_tuples(outliers_df, "price", "q1", "q3", "side") == expected


def test_range_rules_at_boundary_values(spark):
    never_reviewed = {"number_of_reviews": 0, "number_of_reviews_ltm": 0}
    valid_invalid_pairs = {
        "price_not_positive": ({"price": "0.01"}, {"price": "0"}),
        "nights_out_of_range": ({"minimum_nights": 365}, {"minimum_nights": 366}),
        "days_out_of_range": ({"availability_365": 0}, {"availability_365": -1}),
        "off_the_globe": ({"longitude": -180.0}, {"latitude": 90.1}),
        "at_zero_zero": ({"latitude": 0.0}, {"latitude": 0.0, "longitude": 0.0}),
        "host_id_beyond_32_bits": ({"host_id": 2**31 - 1}, {"host_id": 2**31}),
        "recent_reviews_exceed_all": (
            {"number_of_reviews": 10},
            {"number_of_reviews": 9},
        ),
        "last_review_is_no_date": (
            {"last_review": "2020-02-29"},
            {"last_review": "2021-02-29"},
        ),
        "last_review_without_reviews": (
            never_reviewed | {"last_review": None},
            never_reviewed,
        ),
    }
    export_df = records(
        spark, *(override for pair in valid_invalid_pairs.values() for override in pair)
    )
    expected = [
        ("Northport", rule, 1, 1 / 18, 2 * n)
        for n, rule in enumerate(valid_invalid_pairs, 1)
    ]
    assert collect_sorted_tuples(quality.audit_ranges(export_df)) == sorted(expected)


def test_spelling_variants_and_key_selectivity(spark):
    cities = ["São Paulo", "São Paulo", "SÃO  PAULO ", "Sao Paulo"]
    docs_df = documents(spark, *({"city": city} for city in cities))
    variants_df = quality.find_spelling_variants(docs_df, ["location.city"])
    assert collect_tuples(variants_df) == [("city", "SÃO  PAULO ", "São Paulo", 1)]
    selectivity_df = quality.compute_key_selectivity(
        docs_df, [["location.city"], ["id", "price"]]
    )
    assert collect_sorted_tuples(selectivity_df) == [
        ("id,price", 1, 1.0, 1.0),
        ("location.city", 3, 0.5, 6 / 16),
    ]


def test_export_diff_skips_malformed_version(spark):
    first_csv = make_csv_text({"id": 1}, {"id": 2}, {"id": 3})
    last_csv = make_csv_text(
        {"id": 4}, {"id": 3}, {"id": 2, "price": "400.0", "name": "Attic"}
    )
    assert collect_sorted_tuples(
        quality.diff_export_versions(make_exports_df(spark, first_csv, "", last_csv))
    ) == [
        (3, 1, "1", "removed", None),
        (3, 1, "2", "changed", "name,price"),
        (3, 1, "4", "added", None),
    ]


def test_locations_are_assigned_their_cluster_centroid(spark):
    points = (1, 40.0, -73.0), (2, 40.5, -73.5), (3, 10.0, 20.0), (4, 91.0, 0.0)
    locations_df = make_listings_df(
        spark, schemas.LOCATIONS, "location_id latitude longitude", *points
    )
    clustered_df = places.cluster_locations(locations_df, k=2)
    expected = [(1, 40.25, -73.25), (2, 40.25, -73.25), (3, 10.0, 20.0)]
    assert (
        collect_sorted_tuples(
            clustered_df, "location_id", "centre_latitude", "centre_longitude"
        )
        == expected
    )


def test_orphans_are_repaired_from_their_first_complete_record(spark, star):
    store = create_scratch_star(spark)
    for table, df in zip(store.tables, [star.facts, *star.dimensions.values()]):
        table.append(df.replace("e", "5"))
    export_df = records(
        spark,
        {"id": 5, "latitude": None},
        {"id": 5, "city": "First"},
        {"id": 5, "city": "Second", "host_id": 9, "host_name": "Kim"},
    )
    repaired = collect_sorted_tuples(maintenance.repair_orphans(export_df, store))
    assert repaired == [("host", 9, 1, 3), ("location", 9, 1, 2)]
    assert collect_sorted_tuples(store.hosts.read())[-1] == (9, "Kim", 2)
    assert collect_sorted_tuples(store.locations.read())[-1] == (
        9,
        "Downtown",
        40.1,
        -73.1,
        "First",
    )
