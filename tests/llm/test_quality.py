"""Quality filter tests: counts against a Python reference, predictions against held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from staylake.llm.isolation_forest import IsolationForest
from staylake.llm.quality import DEFAULT_THRESHOLD, assess_quality, calibrate_threshold
from staylake.llm.tables import read_corpus_table
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_corpus_df,
    random_paragraph,
    space_words,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def plain_counts(text):
    words = space_words(text)
    lines = [line for line in (text or "").split("\n") if space_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "é🌿 ",
        "\n",
        " \n",
        "\r\n",
        "#<",
        " ",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    eight_words = "a b c d e f g h"
    boundary_text = " ".join(
        [f"{eight_words} i", "x", f"{eight_words} i", *map(str, range(41))]
    )
    texts += [
        None,
        "",
        " ",
        eight_words,
        eight_words,
        "x " * 9,
        boundary_text,
        random_paragraph(rng, 30_000),
    ]
    result_df = assess_quality(
        make_corpus_df(spark, texts), table(spark, [], LABEL_SCHEMA)
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_ordered_by_id(result_df, *columns) == list(map(plain_counts, texts))
    assert plain_counts(boundary_text)[-2:] == (18, False)
    assert result_df.where(
        "base_failed AND (kept OR anomaly_score IS NOT NULL)"
    ).isEmpty()


def test_isolation_forest_scores_outliers_highest():
    points = np.random.default_rng(2).normal(size=(1000, 3))
    points[:5] += 9 * np.eye(3)[[0, 1, 2, 0, 1]]
    scores = IsolationForest.grow(points, 100, 256, 0).scores(points)
    assert scores[:5].min() > np.quantile(scores[5:], 0.99) and np.median(scores) < 0.5


@pytest.mark.parametrize("size", [0, 1, 50])
def test_identical_points_get_neutral_anomaly_score(size):
    forest = IsolationForest.grow(np.ones((size, 2)), 10, 256, 0)
    assert forest.scores(np.ones((3, 2))) == pytest.approx(0.5)


@pytest.mark.parametrize(
    "labels, threshold",
    [
        ([1, 1, 0, 0], 0.499),
        ([1, 1, 1, 1], 0.8),
        ([1, 1, 1, 0], DEFAULT_THRESHOLD),
        ([None, 7, None, None], DEFAULT_THRESHOLD),
    ],
)
def test_calibrates_threshold_from_labels(spark, labels, threshold):
    scores = [((n,), score) for n, score in enumerate([0.4, 0.45, 0.5, 0.8])]
    scored_df = spark.createDataFrame(
        scores, "document struct<id: long>, anomaly_score double"
    )
    labels_df = spark.createDataFrame(
        [*enumerate(labels), (None, 0)], "id long, good int"
    )
    assert calibrate_threshold(scored_df, labels_df) == threshold


def test_predictions_agree_with_held_out_labels(spark, sample_data):
    docs_df = read_corpus_table(spark, sample_data("sf0.01"), "documents")
    labels_df = read_corpus_table(spark, sample_data("sf0.01"), "labels")
    assessed_df = assess_quality(docs_df, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    holdout_df = assessed_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    confusion = Counter(collect_ordered_by_id(holdout_df, "quality", "kept"))
    assert confusion[1, False] <= 0.02 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False] and confusion[0, False] >= 5
