"""Test approximate results: sketch error bounds and model accuracy on held-out data."""

from __future__ import annotations

import dataclasses
import json
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staylake.operators.nesting import flatten
from staylake.plans import estimates, prediction
from staylake.plans.cleaning import clean_for_tables
from staylake.plans.host_recovery import recover_document_hosts
from staylake.queries import steps
from staylake.schemas import LOCATION_VALUES, REVIEW_VALUES, SUB_DOCUMENTS
from staylake.sources.catalog import read_star, read_table
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.builders import documents, records
from tests.comparing import assert_same_rows, collect_sorted_tuples, collect_tuples


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), generate_edge_case_tables(seed=3)
    )


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_data):
    return awkward_dir if request.param == "awkward" else sample_data("sf0.1")


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    export_df = read_table(spark, data_dir, "listing_rows")
    distinct_cols = [
        "id",
        "host_id",
        F.struct(*LOCATION_VALUES),
        F.struct(*REVIEW_VALUES),
    ]
    city_rollup = clean_for_tables(export_df).rollup("city")
    exact_df = city_rollup.agg(F.count("*"), *map(F.count_distinct, distinct_cols))
    actual = collect_sorted_tuples(estimates.estimate_dimension_sizes(export_df))
    assert [row[1:3] for row in actual] == [
        row[:2] for row in collect_sorted_tuples(exact_df)
    ]
    for approx_row, exact_row in zip(actual, collect_sorted_tuples(exact_df)):
        assert all(
            abs(a - b) <= max(3, 0.05 * b)
            for a, b in zip(approx_row[3:], exact_row[2:])
        )
    doubled_df = estimates.estimate_dimension_sizes(
        export_df.union(export_df).repartition(5)
    )
    assert [row[3:] for row in collect_sorted_tuples(doubled_df)] == [
        row[3:] for row in actual
    ]


def test_tuples_differing_only_in_null_position_are_distinct(spark):
    swapped_df = records(
        spark,
        {"latitude": None, "longitude": 1.0},
        {"latitude": 1.0, "longitude": None},
    )
    assert estimates.estimate_dimension_sizes(swapped_df).first().est_locations == 2


def test_empty_export_returns_zero_counts(spark):
    assert collect_tuples(estimates.estimate_dimension_sizes(records(spark))) == [
        ("all", None, 0, 0, 0, 0, 0)
    ]


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    collection = read_table(spark, data_dir, "listing_docs")
    prices = defaultdict(list)
    for city, room_type, price in collect_tuples(
        flatten(collection), "city", "room_type", "price"
    ):
        if price is not None and price > 0:
            prices[city, room_type].append(price)
    actual = collect_tuples(
        estimates.estimate_price_quantiles(collection.repartition(7))
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in prices.items()
    }
    for city, room_type, n, *quantiles in actual:
        group = prices[city, room_type]
        assert quantiles == sorted(quantiles)
        for q, value in zip(estimates.PRICE_QUANTILES.values(), quantiles):
            assert value in group
            assert sum(price < value for price in group) <= (q + 0.01) * n
            assert sum(price <= value for price in group) >= (q - 0.01) * n


def test_finds_host_name_at_frequency_threshold_despite_long_tail(spark):
    name_expr = (
        "CASE WHEN id < 100 THEN 'Early' WHEN id < 199 THEN 'Short' ELSE string(id) END"
    )
    collection = spark.range(20_000).selectExpr(
        f"struct({name_expr} AS host_name) AS host"
    )
    assert collect_tuples(estimates.find_frequent_host_names(collection)) == [
        ("Early", 100, 20_000)
    ]


def by_role(collection, predictions_df, label_col):
    rows = defaultdict(list)
    for _, role, *values in collect_tuples(
        predictions_df.join(collection.select("doc_no", label_col), "doc_no")
    ):
        rows[role].append(values)
    return rows


@pytest.fixture(params=[0, 20], ids=["plain", "with filler"])
def collection(request, spark, sample_data):
    """Return the sample collection, optionally padding titles from a pool of 3,000 noise tokens."""
    token_expr = "concat(' filler', pmod(xxhash64(doc_no, place), 3000))"
    noise_expr = f"array_join(transform(array_repeat(0, {request.param}), (_, place) -> {token_expr}), '')"
    documents_df = read_table(spark, sample_data("sf0.01"), "listing_docs")
    return documents_df.withColumn("name", F.concat("name", F.expr(noise_expr)))


def test_price_model_outperforms_median_baseline(collection):
    splits = by_role(collection, prediction.predict_prices(collection), "price")
    median = statistics.median(price for _, price in splits["train"])
    model_error = statistics.mean(
        abs(math.log(pred / price)) for pred, price in splits["test"]
    )
    baseline_error = statistics.mean(
        abs(math.log(median / price)) for _, price in splits["test"]
    )
    assert model_error <= 0.65 * baseline_error


def test_room_type_model_outperforms_majority_class_baseline(collection):
    splits = by_role(collection, prediction.predict_room_types(collection), "room_type")
    [(majority_class, _)] = Counter(label for _, label in splits["train"]).most_common(
        1
    )
    error_count = sum(pred != label for pred, label in splits["test"])
    assert error_count <= 0.35 * sum(
        majority_class != label for _, label in splits["test"]
    )


def test_predicts_price_for_every_row_without_test_label_leakage(spark, awkward_dir):
    collection = read_table(spark, awkward_dir, "listing_docs")
    predictions = collect_tuples(prediction.predict_prices(collection))
    assert len(predictions) == collection.count()
    assert all(0 < price < math.inf for *_, price in predictions)
    relabelled_df = collection.withColumn(
        "price", F.expr("if(id % 5 = 0, price * 3, price)")
    )
    assert_same_rows(
        collect_tuples(prediction.predict_prices(relabelled_df)), predictions
    )


def test_predicts_room_type_for_every_row_without_test_label_leakage(
    spark, awkward_dir
):
    collection = read_table(spark, awkward_dir, "listing_docs")
    predictions = collect_tuples(prediction.predict_room_types(collection))
    assert len(predictions) == collection.count()
    assert all(room_type in prediction.ROOM_TYPES for *_, room_type in predictions)
    relabel_expr = (
        "if(id % 5 = 0 AND room_type = 'Entire home/apt', 'Shared room', room_type)"
    )
    relabelled_df = collection.withColumn("room_type", F.expr(relabel_expr))
    assert_same_rows(
        collect_tuples(prediction.predict_room_types(relabelled_df)), predictions
    )


def test_models_handle_single_row_and_empty_training_sets(spark):
    sparse_doc = {
        "id": 2,
        "name": None,
        "price": None,
        "room_type": None,
        "location": None,
    }
    one_train_df = documents(spark, {"id": 1}, sparse_doc)
    no_train_df = documents(spark, {"id": 5}, sparse_doc)
    assert collect_sorted_tuples(prediction.predict_prices(one_train_df)) == [
        (1, "train", 400.0),
        (2, "fill", 400.0),
    ]
    assert {
        pred for *_, pred in collect_tuples(prediction.predict_room_types(one_train_df))
    } == {"Entire home/apt"}
    for predict in (prediction.predict_prices, prediction.predict_room_types):
        assert collect_sorted_tuples(predict(no_train_df)) == [
            (1, "test", None),
            (2, "fill", None),
        ]


def test_recovers_hosts_for_listings_held_out_of_star(spark, sample_data):
    star = read_star(spark, sample_data("sf0.1"))
    collection = read_table(spark, sample_data("sf0.1"), "listing_docs")
    is_held_out = F.expr("pmod(xxhash64(accommodation_id), 10) = 0")
    recovered_df = recover_document_hosts(
        collection, dataclasses.replace(star, facts=star.facts.where(~is_held_out))
    )
    ground_truth_df = star.facts.where(is_held_out).selectExpr(
        "bigint(accommodation_id) AS id", "host_id AS true_host"
    )
    pairs = collect_tuples(
        recovered_df.join(ground_truth_df.distinct(), "id"), "host_id", "true_host"
    )
    match_results = [
        actual == expected for actual, expected in pairs if actual is not None
    ]
    assert len(match_results) >= 0.5 * len(pairs)
    assert statistics.mean(match_results) >= 0.9


def test_host_recovery_skips_ambiguous_name_matches(spark, awkward_dir):
    collection = read_table(spark, awkward_dir, "listing_docs")
    unmatched_df = documents(
        spark, {"doc_no": -1, "id": -1, "host_name": "Nobody", "name": "Unseen"}
    )
    recovered_df = recover_document_hosts(
        collection.union(unmatched_df), read_star(spark, awkward_dir)
    )
    rows = collect_sorted_tuples(recovered_df)
    assert len(rows) == len({row[0] for row in rows}) == collection.count() + 1
    assert rows[0] == (-1, -1, None, "unmatched", None)
    assert "name" not in {matched_by for *_, matched_by, _ in rows}


def test_sub_documents_match_cleaned_columns(spark, awkward_dir):
    flat_rows = steps.clean_for_documents(spark, awkward_dir).collect()
    cleaned = {row.src_order: row.asDict() for row in flat_rows}
    for row in steps.nest_columns(spark, awkward_dir).collect():
        flattened = row.asDict()
        for name in SUB_DOCUMENTS:
            flattened |= json.loads(flattened.pop(name))
        assert flattened == cleaned.pop(row.src_order)
    assert not cleaned
