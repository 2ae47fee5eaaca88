from __future__ import annotations

import math
import random
import re
from decimal import Decimal

import pytest

from staylake.functions import casts
from staylake.functions.text import ascii_lower, month_of_date, words
from staylake.queries import steps
from staylake.schemas import TEXT, build_schema
from staylake.scratch import materialize
from tests.builders import make_csv_text, make_exports_df, make_df
from tests.comparing import collect_tuples

EDGE_CASES = [
    *(
        " 120 ",
        ".5",
        "75.",
        "1e3",
        "+7",
        "-0",
        "007",
        "1.9",
        "-1.9",
        "2.0",
        "12E-1 ",
        "0e999",
    ),
    *(
        "$90",
        "1,200",
        "12d",
        "12f",
        "inf",
        "NaN",
        "0x1F",
        "١٢٠",
        "\t5",
        "5\n",
        "1 2",
        ".",
        "e5",
    ),
    *("", " ", "-", "1e", "1..2", "1e999", "1e-999"),
    *("812345678901234567", "8.12345678901234567e17"),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1), f"{2**63 - 1}.9"),
    *(
        str(2**31 - 1),
        str(2**31),
        f"{-(2**31)}.5",
        "0." + "9" * 45,
        "1" + "0" * 45 + "e-44",
    ),
]


def evaluate_casts(spark, texts, *columns):
    df = materialize(
        make_df(spark, [{"text": text} for text in texts], build_schema(text=TEXT))
    )
    return {text: values for text, *values in collect_tuples(df, "text", *columns)}


def reference_parse_number(text):
    match = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    if not match or not math.isfinite(float(text)):
        return [None, None, None, False]
    exact = Decimal(text)
    truncated = int(exact)
    int_values = [
        truncated if -(2**bits) <= truncated < 2**bits else None for bits in (63, 31)
    ]
    return [float(text), *int_values, exact != truncated]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_casts_match_exact_arithmetic_reference(spark, ansi):
    rng = random.Random(1)
    texts = EDGE_CASES + [
        "".join(rng.choices("0011599.e-+ ", k=rng.randint(1, 6))) for _ in range(3000)
    ]
    cast_fns = [casts.to_number, casts.to_integer, casts.to_int32, casts.has_fraction]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        actual = evaluate_casts(
            spark, texts, *(cast_fn("text") for cast_fn in cast_fns)
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert actual == {text: reference_parse_number(text) for text in texts}


def test_to_integers_matches_to_integer(spark):
    actual = evaluate_casts(
        spark, [*EDGE_CASES, None], casts.to_integers("text"), casts.to_integer("text")
    )
    assert all(array == [scalar] for array, scalar in actual.values())


@pytest.mark.parametrize(
    "query, column",
    [
        (steps.cast_double, "latitude"),
        (steps.cast_int32, "host_id"),
        (steps.cast_long, "id"),
    ],
)
def test_cast_does_not_reparse_export_per_record(spark, tmp_path, query, column):
    csv_text = make_csv_text(*({column: number} for number in range(1, 5001)))
    make_exports_df(spark, csv_text, "cut").write.parquet(
        str(tmp_path / "listing_files.parquet")
    )
    result_df = query(spark, str(tmp_path))
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Filter .*regexp_extract_all\(content", plan)
    actual = sorted(collect_tuples(result_df, "record_no", f"{column}_value"))
    assert actual == [(number, number) for number in range(1, 5001)]


def test_only_exact_missing_tokens_become_null(spark):
    near_matches = [" ", "na", "NA ", "none", "Null", "NAN"]
    actual = evaluate_casts(
        spark, [*casts.MISSING_TOKENS, *near_matches], casts.missing_to_null("text")
    )
    assert sorted(value for [value] in actual.values() if value is not None) == sorted(
        near_matches
    )


def test_to_text_replaces_only_nulls_with_placeholder(spark):
    actual = evaluate_casts(spark, [None, "", " a "], casts.to_text("text"))
    assert actual == {None: ["nan"], "": [""], " a ": [" a "]}


def test_month_of_date_requires_valid_date(spark):
    valid = ["2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "1900-02-29",
        "2022-7-4",
        "0000-01-01",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-13-01",
    ]
    expected = {text: [text[:7]] for text in valid} | {text: [None] for text in invalid}
    assert evaluate_casts(spark, valid + invalid, month_of_date("text")) == expected


def test_only_ascii_letters_are_lowercased(spark):
    actual = evaluate_casts(
        spark, ["CAFÉ 2BR, İ!", None], ascii_lower("text"), words("text")
    )
    assert actual == {
        "CAFÉ 2BR, İ!": ["cafÉ 2br, İ!", ["cafÉ", "2br", "İ"]],
        None: [None, []],
    }
