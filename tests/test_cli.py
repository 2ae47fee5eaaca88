from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from staylake.cli import main
from tests.builders import make_csv_text, records


@pytest.fixture
def run(session, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a temp path and returns (exit code, output)."""

    def run_cli(*args):
        exit_code = main(
            [str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in args]
        )
        return exit_code, "".join(capsys.readouterr())

    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "good.csv").write_text(
        make_csv_text({"id": 1}, {"id": 2, "price": 90})
    )
    (tmp_path / "csv" / "bad.csv").write_text(
        make_csv_text({"id": 3, "minimum_nights": "many"})
    )
    return run_cli


def test_load_documents_once_and_ask(run, tmp_path):
    exit_code, output = run("load-documents", "@csv", "--collection", "@docs", "--once")
    assert exit_code == 0 and "minimum_nights is missing or unreadable" in output
    assert (
        run("load-documents", "@csv", "--collection", "@docs", "--once")[1].count(
            "repeat"
        )
        == 2
    )
    run("ask", "active-hosts", "--collection", "@docs", "--out", "@answer")
    result = pq.read_table(tmp_path / "answer").to_pylist()
    assert result == [{"host_name": "Alex", "calculated_host_listings_count": 2}]


def test_load_star_then_query_and_check_constraints(run, session, tmp_path):
    assert run("load-star", "@csv/good.csv", "--star", "@star", "--large")[0] == 0
    assert (
        "490.0"
        in run("sql", "SELECT sum(price) FROM accommodation", "--star", "@star")[1]
    )
    assert run("check", "--star", "@star") == (0, "All keys hold.\n")
    records(session, {"id": 2}).write.parquet(str(tmp_path / "next"))
    expected_error = (1, "staylake: incoming_duplicate_id: 2 rows\n")
    assert run("check", "@next", "--star", "@star") == expected_error


def test_restore_tidy_update_and_migrate(run, session, tmp_path):
    # Synthetic dump with a duplicate document and a truncated line.
    (tmp_path / "dump.jsonl").write_text('{"id": 7}\n{"id": 7, "na\n{"id": 7}\n')
    records(session, {"id": 8}, {"id": None}).write.parquet(str(tmp_path / "next"))

    def run_and_read_output(*args):
        assert run(*args, "--out", f"@{args[0]}")[0] == 0
        return {
            tuple(row.values()) for row in pq.read_table(tmp_path / args[0]).to_pylist()
        }

    assert run_and_read_output("restore", "@dump.jsonl", "--collection", "@docs") == {
        (2, '{"id": 7, "na')
    }
    assert ("documents", 1) in run_and_read_output(
        "tidy", "dedupe-documents", "--store", "@docs"
    )
    row_counts = run_and_read_output(
        "update", "upsert-documents", "@next", "--store", "@docs"
    )
    assert row_counts == {("documents", 2), ("quarantine", 1)}
    rejected = run_and_read_output(
        "migrate", "to-star", "--collection", "@docs", "--star", "@star"
    )
    assert rejected == {(3, 7, "latitude")}


def test_missing_store_path_fails_instead_of_returning_empty_result(run):
    exit_code, output = run("report", "--star", "@nowhere")
    assert exit_code == 1 and "No star has been loaded" in output


def test_list_shows_query_descriptions(run):
    assert "doc_room_types                 Documents per room type" in run("list")[1]


def test_load_both_then_prepare_and_find_stays(run, tmp_path):
    # Synthetic export, plus a copy truncated in the middle of its last field.
    csv_text = make_csv_text(
        {"id": 1}, {"id": 22, "latitude": "", "minimum_nights": 9, "city": "North"}
    )
    (tmp_path / "all.csv").write_text(csv_text)
    (tmp_path / "cut.csv").write_text(csv_text.replace("North\r\n", '"Nor'))
    target_args = "--collection", "@docs", "--star", "@star"
    expected_error = (1, "staylake: Refused for documents, record 2: broken quoting\n")
    assert run("load-both", "@cut.csv", *target_args) == expected_error
    assert "22|" in run("load-both", "@all.csv", *target_args)[1]
    assert run("prepare", "--collection", "@docs") == (0, "")
    run("find-stays", "Downtown", "8", "30", "--collection", "@docs", "--out", "@found")
    assert pq.read_table(tmp_path / "found")["id"].to_pylist() == [22]
