"""Test the physical plan properties that keep queries efficient on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from staylake.operators.dimensions import find_rows_to_insert
from staylake.plans import validation
from staylake.plans.star_questions import run_sql
from staylake.queries import get_all_queries
from staylake.queries.questions import salted_join_sql
from staylake.scratch import materialize
from staylake.sources.catalog import read_table
from staylake.sources.csv_exports import parse_exports
from staylake.sources.models import Star


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(name):
        get_all_queries()[name](spark, sample_data("sf0.01")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("doc_popular_neighbourhoods", "GreaterThan(price,300.0)"),
        ("star_popular_neighbourhoods", "GreaterThan(price,300.0)"),
        ("doc_available", "GreaterThan(availability_365,0)"),
        ("star_available", "GreaterThan(availability_365,0)"),
        ("clustered_lookup", "EqualTo(location.neighbourhood,Downtown)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert any(
        pushed in line for line in re.findall("PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    "name, read",
    [
        ("doc_active_hosts", "host:struct<host_name:string>"),
        (
            "approx_price_quantiles",
            "price:double,room_type:string,location:struct<city:string>",
        ),
        (
            "doc_popular_neighbourhoods",
            "price:double,minimum_nights:bigint,location:struct<neighbourhood:string>",
        ),
    ],
)
def test_nested_schema_is_pruned(plan_of, name, read):
    assert re.findall("ReadSchema: (.*)", plan_of(name)) == [f"struct<{read}>"]


@pytest.mark.parametrize(
    "name", ["doc_most_reviewed", "star_least_reviewed", "star_report"]
)
def test_top_n_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["top_hosts_by_city", "top_neighbourhoods_by_city"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(name))


def test_small_dimension_is_broadcast(plan_of):
    assert "BroadcastHashJoin" in plan_of("review_extremes_by_city")


def test_large_dimension_uses_salted_join(plan_of, as_if_large):
    plan = plan_of("review_extremes_by_city")
    assert re.search(r"hashpartitioning\(review_id#\d+L, _salt", plan)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert {re.sub(r"#\d+", "", columns) for columns in broadcasts} == {
        "[_slot, _pieces]"
    }
    [fact_schema] = [
        schema
        for schema in re.findall("ReadSchema: (.*)", plan)
        if "accommodation_id" in schema
    ]
    assert (
        fact_schema
        == "struct<accommodation_id:string,location_id:bigint,review_id:bigint>"
    )


def test_small_batch_filters_large_table_with_broadcast_semi_join(spark, capsys):
    batch_df = spark.range(9).selectExpr("id", "id AS src_order")
    existing_df = spark.range(10**12)
    find_rows_to_insert(batch_df, existing_df, "id", "src_order").explain()
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Range \(0, 10{12}", capsys.readouterr().out
    )


def test_large_exports_are_parsed_without_shuffle(
    spark, sample_data, capsys, monkeypatch
):
    monkeypatch.setattr("staylake.session.BYTES_PER_TASK", 1)
    parse_exports(read_table(spark, sample_data("sf0.01"), "listing_files")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(content") == 1


def test_accepted_records_are_not_shuffled(
    spark, sample_data, as_if_large, capsys, monkeypatch
):
    staged = validation.stage_records(
        read_table(spark, sample_data("sf0.01"), "listing_files")
    )
    validation_df = materialize(validation.validate_for_documents(staged))
    single_broadcast_df = validation.get_accepted_records(staged, validation_df)
    monkeypatch.setattr(validation, "FILES_PER_BROADCAST", 16)
    multi_broadcast_df = validation.get_accepted_records(staged, validation_df)
    multi_broadcast_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 3
    assert sorted(multi_broadcast_df.collect()) == sorted(single_broadcast_df.collect())


def test_document_report_pushes_down_min_max_filters(plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of("document_report"))
    )
    assert pushed_filters.count("EqualTo(review.number_of_reviews,") == 2
    assert (
        "EqualTo(availability_365," in pushed_filters
        and "GreaterThan(price,300.0)" in pushed_filters
    )


def test_market_summary_salts_hot_review_key(spark, plan_of, as_if_large):
    facts_df = spark.range(0, 6400, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 1, id) AS review_id"
    )
    reviews_df = spark.range(6400).toDF("review_id")
    sql = f"SELECT * FROM {salted_join_sql('accommodation', 'reviews', 'review_id')}"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of("sql_over_tables")
        joined_df = run_sql(Star(facts_df, reviews_df, reviews_df, reviews_df), sql)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        len(re.findall(r"hashpartitioning\((review|location)_id#\d+L, salt", plan)) == 4
    )
    assert sum(partition_sizes) == 6400 and max(partition_sizes) <= 1600
