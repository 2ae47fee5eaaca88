"""Test language identification against a reference backoff model and on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
import regex

from staylake.llm.language import (
    SMOOTHING_COUNT,
    identify_languages,
    train_language_model,
)
from staylake.llm.queries import predicted_languages
from staylake.llm.tables import read_corpus_table
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_corpus_df,
    random_paragraph,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The cat sat on the mat, and the dog was walking.", "en"),
    ("Nothing is worth thinking of", "en"),
    ("Die Katze saß auf der Matte über der Zeitung.", "de"),
    ("Кошка сидела на коврике", "ru"),
]


def plain_prediction(text):
    def tokenize(raw_text):
        return regex.findall(r"\p{L}+", raw_text.lower())

    def extract_terms(word, n):
        return (
            [f" {word} "[pos : pos + n] for pos in range(len(word) + 3 - n)]
            if n
            else [word]
        )

    counts = defaultdict(Counter)
    for example, language in EXAMPLES:
        for n in range(6):
            counts[n, language].update(
                term for word in tokenize(example) for term in extract_terms(word, n)
            )
    log_probs = dict.fromkeys(["de", "en", "ru"], 0.0)
    for word in tokenize(text):
        for n in (0, 5, 4, 3, 2, 1):
            known_terms = [
                t
                for t in extract_terms(word, n)
                if any(counts[n, lang][t] for lang in log_probs)
            ]
            unseen_prob = SMOOTHING_COUNT / max(
                counts[n, lang].total() for lang in log_probs
            )
            for language in log_probs:
                term_counts = counts[n, language]
                for term in known_terms:
                    log_probs[language] += math.log(
                        term_counts[term] / term_counts.total() or unseen_prob
                    ) / len(known_terms)
            if known_terms:
                break
    best_lang = max(log_probs, key=log_probs.get)
    return best_lang, pytest.approx(
        1 / sum(math.exp(v - log_probs[best_lang]) for v in log_probs.values()), 1e-4
    )


def test_predictions_match_reference_backoff_model(spark):
    ignored_rows = [(None, "fr"), ("", "fr"), ("le chat", None), EXAMPLES[0]]
    model = train_language_model(table(spark, EXAMPLES + ignored_rows, LABELLED_SCHEMA))
    texts = [
        "THE Katze",
        "barking",
        "Leitung—ÜBUNG",
        "мошка",
        "zq",
        "漢字",
        "1 " * 500_000 + "der",
    ]
    expected = list(map(plain_prediction, [*texts[:-1], "der"]))
    non_alpha_texts = [None, "", "12 — 34 🌿"]
    result_df = identify_languages(
        make_corpus_df(spark, texts + non_alpha_texts), model
    )
    assert (
        collect_ordered_by_id(result_df, "lang_pred", "score")
        == expected + [("und", 0.0)] * 3
    )
    assert [language for language, _ in expected[1:4]] == ["en", "de", "ru"]


def test_empty_model_predicts_undetermined(spark):
    model = train_language_model(
        table(spark, [("123", "en"), ("words", None)], LABELLED_SCHEMA)
    )
    assert collect_ordered_by_id(
        identify_languages(make_corpus_df(spark, ["words"]), model), "lang_pred"
    ) == ["und"]


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    rng = random.Random(1)
    rows = [(random_paragraph(rng), "common") for _ in range(400)] + [
        ("hello " * 9000, "rare")
    ]
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA), sample_bytes=8000)
    assert model.languages == ["common", "rare"]
    assert 500 < sum(map(len, model.levels[0]["term"].to_pylist())) < 5000


def test_accuracy_on_held_out_documents(spark, sample_data):
    docs_df = read_corpus_table(spark, sample_data("sf0.01"), "documents")
    predictions_df = predicted_languages(spark, sample_data("sf0.01")).join(
        docs_df, "doc_id"
    )
    rows = collect_ordered_by_id(
        predictions_df.where("held_out"), "lang", "lang_pred", "score"
    )
    assert 200 < len(rows) < 300 and all(0 <= score <= 1 for *_, score in rows)
    assert sum(label == prediction for label, prediction, _ in rows) >= 0.97 * len(rows)
