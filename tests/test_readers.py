"""Tests for the CSV export and JSON Lines readers. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import json
import os
import random

import pytest

from staylake.functions.casts import MISSING_TOKENS
from staylake.operators.nesting import flatten
from staylake.schemas import DOCUMENT, DUMP_LINES, LISTING_COLUMNS
from staylake.scratch import materialize
from staylake.sources.csv_exports import (
    StagingResult,
    read_exports,
    parse_exports,
    write_staging,
)
from staylake.sources.json_lines import parse_lines
from staylake.sources.large_csv import split_large_export
from tests.builders import HEADER, make_csv_text, make_exports_df, make_df
from tests.comparing import collect_sorted_tuples
from tests.measuring import costs

RECORD = make_csv_text({}).splitlines()[1]
MALFORMED_FILE_CASES = {
    None: (0, "no readable content"),
    "": (0, "no header"),
    "\r\n\n": (0, "no header"),
    HEADER.replace(",city", ""): (0, "header lacks or repeats city"),
    HEADER + ",accommodation_id": (0, "header lacks or repeats id"),
    HEADER.replace("price", "Price"): (0, "header lacks or repeats price"),
    f'"{HEADER}': (0, "broken quoting"),
    f"{HEADER}\n{RECORD}\n{RECORD},": (2, "18 cells instead of 17"),
    f"{HEADER}\n{RECORD}\n1,cut off": (2, "2 cells instead of 17"),
    f"{HEADER}\n \n{RECORD}": (1, "1 cells instead of 17"),
    f'{HEADER}\n"{RECORD}\n{RECORD}': (1, "broken quoting"),
    f"{HEADER}\n" + RECORD.replace("Garden", '"Garden"'): (1, "broken quoting"),
    f"{HEADER}\n" + RECORD.replace("Northport", '"Nor'): (1, "broken quoting"),
    f'{HEADER}\n{RECORD}\n1,"two\nlines"x,"\n{RECORD}': (2, "broken quoting"),
}


def test_arbitrary_text_round_trips_across_csv_layouts(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "é", "🌿", "0", "NA", "x"]
    contents, expected = [], []
    for file_id in range(1, 41):
        rows = [
            {
                name: "".join(rng.choices(tokens, k=rng.randrange(4)))
                for name in LISTING_COLUMNS
            }
            for _ in range(rng.randrange(6))
        ]
        columns = [
            rng.choice(["id", "accommodation_id"]),
            *LISTING_COLUMNS[1:],
            "extra",
            "extra",
        ]
        line_ending = rng.choice(["\n", "\r\n", "\r\n\n"])
        text = make_csv_text(
            *rows,
            columns=rng.sample(columns, len(columns)),
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        contents.append(
            rng.choice(["", line_ending])
            + text.removesuffix(rng.choice(["", line_ending]))
        )
        expected += [
            (
                file_id,
                record_no,
                *(None if cell in MISSING_TOKENS else cell for cell in row.values()),
            )
            for record_no, row in enumerate(rows, 1)
        ]
    staging = write_staging(make_exports_df(spark, *contents), str(tmp_path))
    assert collect_sorted_tuples(staging.records) == expected
    assert staging.malformed.isEmpty()


def test_long_quoted_cell_is_preserved(spark, tmp_path):
    name = 'a "b",\n' * 100_000
    staging = write_staging(
        make_exports_df(spark, make_csv_text({"name": name})), str(tmp_path)
    )
    assert staging.records.first().name == name


def test_quotes_inside_unquoted_cells_are_literal(spark, tmp_path):
    names = ['55" TV', 'a "" b', 'x"', ' "y']
    text = "\n".join([HEADER, *(RECORD.replace("Garden flat", name) for name in names)])
    staging = write_staging(make_exports_df(spark, text), str(tmp_path))
    assert collect_sorted_tuples(staging.records, "record_no", "name") == list(
        enumerate(names, 1)
    )
    assert len(list(tmp_path.glob("_finished/*"))) == 1


def test_malformed_files_are_rejected_with_reason(spark, tmp_path):
    staging = write_staging(
        make_exports_df(spark, *MALFORMED_FILE_CASES, HEADER), str(tmp_path)
    )
    assert [row[1:] for row in collect_sorted_tuples(staging.malformed)] == list(
        MALFORMED_FILE_CASES.values()
    )
    assert staging.records.isEmpty()


def test_read_exports_assigns_ids_by_mtime_and_strips_bom(spark, tmp_path):
    for mtime_offset, name in enumerate(["b.csv", "a.csv"]):
        (tmp_path / name).write_text(
            make_csv_text({"name": name}), encoding="utf-8-sig", newline=""
        )
        os.utime(tmp_path / name, (1000 + mtime_offset, 1000 + mtime_offset))
    (tmp_path / "not UTF-8.csv").write_text(
        make_csv_text({"name": "Café"}), encoding="latin-1"
    )
    (tmp_path / "100% empty.csv").touch()
    actual = collect_sorted_tuples(
        read_exports(spark, str(tmp_path)), "file_id", "content"
    )
    expected_contents = (
        make_csv_text({"name": "b.csv"}),
        make_csv_text({"name": "a.csv"}),
        None,
        "",
    )
    assert actual == list(enumerate(expected_contents, 1))


def test_filtering_malformed_files_does_not_reparse_content(spark):
    def count_split_expressions(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("_all(content")

    parsed_df = parse_exports(
        materialize(make_exports_df(spark, make_csv_text({"id": 1}, {"id": 2}), "cut"))
    )
    valid_df = StagingResult.of(parsed_df).records
    assert 0 < count_split_expressions(valid_df) <= count_split_expressions(parsed_df)
    assert collect_sorted_tuples(valid_df, "file_id", "record_no", "id") == [
        (1, 1, "1"),
        (1, 2, "2"),
    ]


def test_small_and_large_file_readers_return_same_rows(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\n", "\n\n", "\r\n", "\r", "é", "x", ',"', '",']
    names = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(1500)]
    layout = {"columns": ["extra", *LISTING_COLUMNS[:0:-1], "accommodation_id"]}
    texts = [
        make_csv_text(*({"name": name} for name in names), **layout).replace(
            "Alex", 'Al"ex'
        )
    ]
    texts += [
        f"{HEADER}\n{RECORD.replace('Garden flat', name)}\n{RECORD}"
        for name in names[:40]
    ]
    texts += [
        f"{prefix}{HEADER}\r\n{RECORD}{suffix}"
        for prefix in "\ufeff\n"
        for suffix in ("\r", "\r\n")
    ]
    for index, text in enumerate([*texts, HEADER, *MALFORMED_FILE_CASES]):
        (tmp_path / f"{index}.csv").write_bytes(
            b"id\n\xff" if text is None else text.encode()
        )
    small_reader_rows = collect_sorted_tuples(
        parse_exports(read_exports(spark, str(tmp_path)))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(str(tmp_path / "0.csv")).rdd.getNumPartitions() > 8
        large_reader_df = split_large_export(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_tuples(large_reader_df) == small_reader_rows and len(
        small_reader_rows
    ) > len(names)


def test_large_export_content_is_shuffled_once(spark, tmp_path):
    rng = random.Random(4)
    export_path = tmp_path / "export.csv"
    names = [
        rng.randbytes(500).hex() + "\n" * (index % 50 == 0) for index in range(1000)
    ]
    export_path.write_bytes(make_csv_text(*({"name": name} for name in names)).encode())
    with costs(spark) as metrics:
        valid_df = StagingResult.of(split_large_export(spark, str(export_path))).records
        assert collect_sorted_tuples(valid_df, "record_no", "name") == list(
            enumerate(names, 1)
        )
    assert 0 < metrics.shuffled_bytes < 1.5 * export_path.stat().st_size


def restore_documents(spark, *bodies):
    lines_df = make_df(
        spark, [{"line_no": n, "body": b} for n, b in enumerate(bodies)], DUMP_LINES
    )
    parsed_df = flatten(parse_lines(lines_df, DOCUMENT))
    rows = parsed_df.orderBy("line_no").drop("line_no", "body").collect()
    return [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ]


def test_line_must_contain_exactly_one_json_object(spark):
    corrupt = [
        None,
        "",
        " ",
        "null",
        "7",
        "text",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1,}',
    ]
    corrupt += [
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},"x"',
        '{"id": 1}]',
        "{'id': 1}",
    ]
    corrupt += [
        '{"id": 01}',
        '{"price": Infinity}',
        '{"price": 1NaN}',
        r'{"other": "\x"}',
    ]
    assert restore_documents(spark, *corrupt) == [{"readable": False}] * len(corrupt)
    assert (
        restore_documents(spark, "{}", ' {"price": NaN, "_id": "a"}\r\n')
        == [{"readable": True}] * 2
    )


@pytest.mark.parametrize(
    "field, values",
    [
        (
            "id",
            {
                "3": 3,
                "3.0": 3,
                "300.00": 300,
                "-0.0": 0,
                "3e2": 300,
                "812345678901234567.0": 812345678901234567,
                "8.12345678901234567e17": 812345678901234567,
                str(-(2**63)): -(2**63),
                **dict.fromkeys(
                    ["3.5", "35e-1", "1e-30", "1e30", str(2**63), '"3"', "true", "NaN"]
                ),
            },
        ),
        ("price", {"3": 3.0, "0.1": 0.1, "1e2": 100.0, "1" + "0" * 40: 1e40}),
        ("price", dict.fromkeys(['"3"', "[3]", "NaN"])),
        (
            "name",
            {r'"é🌿\n"': "é🌿\n", '"NaN"': "NaN", '""': "", "3": None, "{}": None},
        ),
    ],
)
def test_field_accepts_only_matching_json_type(spark, field, values):
    actual = restore_documents(
        spark, *(f'{{"{field}": {value}, "minimum_nights": 2}}' for value in values)
    )
    assert [row.get(field) for row in actual] == list(values.values())
    assert all(row["minimum_nights"] == 2 for row in actual)


def test_invalid_subdocument_does_not_affect_other_fields(spark):
    document = {
        "host": [{"host_name": "A"}],
        "location": "",
        "ID": 1,
        "review": {"number_of_reviews": 2e1},
    }
    actual = restore_documents(
        spark,
        json.dumps(document),
        '{"review": {"number_of_reviews": 2e1}, "a": 1, "a": 2}',
    )
    assert actual == [{"readable": True, "number_of_reviews": 20}] * 2
