"""Test every query against its equivalent DuckDB SQL on sample, edge-case and empty data."""

from __future__ import annotations

from contextlib import nullcontext

import pytest

from staylake.queries import get_all_queries, get_equivalent_sql
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, run_duckdb, collect_tuples
from tests.conftest import treating_data_as_large
from tests.side_by_side import run_selected_cases

QUERIES = get_all_queries()

# Queries with a guaranteed row order, mapped to the columns whose order is deterministic.
ORDERED = {
    "star_popular_neighbourhoods": slice(None),
    "doc_popular_neighbourhoods": slice(None),
    "star_room_types": slice(None),
    "doc_room_types": slice(None),
    "star_available": slice(0, 3, 2),
    "doc_available": slice(None),
    "star_active_hosts": slice(None),
    "doc_active_hosts": slice(None),
    "sort_rows": slice(None),
    "top_k": slice(None),
    "preview": slice(None),
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, session, sample_data, tmp_path_factory):
    """Run the selected queries concurrently and return the dataset name, directory and futures."""
    if request.param == "sample":
        data_dir = sample_data("sf0.01")
    else:
        tables = generate_edge_case_tables() if request.param == "awkward" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), tables)

    def run_query(name):
        result_df = QUERIES[name](session, data_dir)
        return result_df.dtypes, collect_tuples(result_df)

    with (
        treating_data_as_large(session) if request.param == "awkward" else nullcontext()
    ):
        futures = run_selected_cases(
            request, session, "name", run_query, outcomes=request.param
        )
    return request.param, data_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_equivalent_sql(outcomes, name):
    dataset, data_dir, futures = outcomes
    dtypes, rows = futures[name].result()
    assert rows or dataset == "empty"
    sql = get_equivalent_sql(QUERIES[name])
    if sql is None:
        return
    expected_dtypes, expected_rows = run_duckdb(sql, data_dir)
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)
    if name in ORDERED:
        ordered_cols = ORDERED[name]
        projections = [row[ordered_cols] for row in rows], [
            row[ordered_cols] for row in expected_rows
        ]
        assert_same_rows(*projections, ordered=True)
