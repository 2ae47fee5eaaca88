"""Test the corpus queries and pipeline on the sample tables."""

from __future__ import annotations

import html
import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer
from staylake.llm import queries
from staylake.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from staylake.llm.tokenizing import default_tokenizer_path
from tests.comparing import SPARK_TYPES, assert_same_rows, collect_tuples
from tests.llm.corpora import collect_ordered_by_id
from tests.llm.test_simhash import plain_fingerprint


@pytest.fixture
def data_dir(sample_data):
    return sample_data("sf0.001")


@pytest.fixture
def texts(spark, data_dir):
    return dict(
        collect_tuples(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, id="overlap"
        ),
        pytest.param(queries.archived_pages, queries.ARCHIVED_PAGES_SQL, id="archives"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        result_df = query(spark, data_dir)
        types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


def test_main_texts_extracts_article_content(spark, data_dir):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = collect_ordered_by_id(read_corpus_table(spark, data_dir, "pages"), "html")
    assert collect_ordered_by_id(queries.main_texts(spark, data_dir), "text") == list(
        map(extract_article, pages)
    )


def test_fingerprints_are_formatted_as_hex(spark, data_dir, texts):
    actual = dict(
        collect_tuples(
            queries.near_duplicate_groups(spark, data_dir), "doc_id", "fingerprint"
        )
    )
    assert actual == {
        doc_id: f"{plain_fingerprint(text) % 2**64:016x}"
        for doc_id, text in texts.items()
    }


def test_piece_checksums_match_token_ids(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_token_ids, "<u4").tobytes())


def test_pseudonymization_removes_pii(spark, data_dir, texts):
    pii_pattern = re.compile(
        r"\S+@[\w.]+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) 555-\d{4}|\b[0-9a-f]{40}\b"
    )
    pii_values = set(pii_pattern.findall(" ".join(texts.values())))
    output_text = " ".join(
        collect_ordered_by_id(queries.pseudonymized_texts(spark, data_dir), "text")
    )
    assert pii_values and not any(value in output_text for value in pii_values)
