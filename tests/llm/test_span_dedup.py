"""Span deduplication tests against a sequential Python reference implementation."""

from __future__ import annotations

import random
import re

from staylake.llm.span_dedup import remove_repeated_spans
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_corpus_df,
    random_paragraph,
    random_sentence,
    space_words,
    word,
)


def reference_span_dedup(texts):
    seen, results = set(), []
    for text in texts:
        segments = re.split(r"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text or "")
        sentences = [words for words in map(space_words, segments) if words]
        span_words = {
            (start, stop): tuple(
                word for sentence in sentences[start:stop] for word in sentence
            )
            for stop in range(len(sentences) + 1)
            for start in range(stop)
        }
        spans = {
            (a, b)
            for (a, b), words in span_words.items()
            if len(words) >= (15 if b - a >= 3 else 24)
        }
        removed = set()
        for start, stop in sorted(spans):
            if (start + 1, stop) not in spans or (start, stop - 1) not in spans:
                removed.update(
                    range(start, stop) if span_words[start, stop] in seen else ()
                )
                seen.add(span_words[start, stop])
        results.append(
            [w for n, words in enumerate(sentences) if n not in removed for w in words]
        )
    return results


def test_span_dedup_matches_python_reference(spark, as_if_large):
    rng = random.Random(1)
    sentences = [
        random_sentence(rng, rng.choice([1, 2, 5, 9, 16, 24])) for _ in range(60)
    ]
    sentences = [sentence + rng.choice(["", "", '"', ")"]) for sentence in sentences]

    def generate_text():
        starts = rng.choices(range(len(sentences)), k=3)
        sampled = [
            sentence
            for start in starts
            for sentence in sentences[start : start + rng.randint(1, 6)]
        ]
        return "".join(
            sentence + rng.choice([" ", " ", "  ", "\n", "\r\n"])
            for sentence in sampled
        )

    texts = [None, "", " \n", "Go on. " * 30, *[random_paragraph(rng)] * 60]
    texts += [generate_text() for _ in range(80)]
    deduplicated_df = remove_repeated_spans(make_corpus_df(spark, texts))
    actual = collect_ordered_by_id(
        deduplicated_df, "text", "n_removed_words", "removed_spans"
    )
    assert [space_words(text) for text, _, _ in actual] == reference_span_dedup(texts)
    for original, (cleaned, n_removed, spans) in zip(texts, actual):
        assert n_removed == len(space_words(original)) - len(space_words(cleaned))
        assert n_removed == sum(
            len(space_words(original[start:stop])) for start, stop in spans
        )
        assert n_removed or cleaned == original


def test_removes_duplicate_passage_and_preserves_surrounding_layout(spark):
    rng = random.Random(2)
    passage = random_paragraph(rng)
    long_text = random_paragraph(rng, 30_000)
    cases = {
        f"First. {passage}": f"First. {passage}",
        f"É one.\n\n{passage} Two.": "É one.\n\nTwo.",
        f"Three. {passage}\n  Four.\n": "Three.\n  Four.\n",
        f"{passage.replace(' ', '  ')} Five.": "Five.",
        f"{long_text} {passage}": long_text,
        passage: "",
        "Yes. No. Thank you.": "Yes. No. Thank you.",
        "Well. Yes. No. Thank you.": "Well. Yes. No. Thank you.",
    }
    assert collect_ordered_by_id(
        remove_repeated_spans(make_corpus_df(spark, cases)), "text"
    ) == list(cases.values())


def test_detects_unpunctuated_duplicate_inside_other_sentences(spark):
    rng = random.Random(3)
    passages = [random_sentence(rng, 51).rstrip(".") for _ in range(30)]
    texts = [
        f"{word(rng)} {passage} {random_paragraph(rng, 2)}" for passage in passages * 2
    ]
    n_removed = collect_ordered_by_id(
        remove_repeated_spans(make_corpus_df(spark, texts)), "n_removed_words"
    )
    assert (
        max(n_removed[:30]) == 0 and 15 <= min(n_removed[30:]) <= max(n_removed) <= 53
    )


def test_deduplicates_long_word_or_phrase_runs_across_documents(spark):
    # Synthetic junk text.
    runs = [
        f"{phrase} " * 200 for phrase in ("ka", "lo", "mi", "ren", "tu sa", "vel or ni")
    ]
    texts = [
        f"{prefix} {run}{suffix}" for prefix, suffix in ("AB", "CD") for run in runs
    ]
    actual = collect_ordered_by_id(
        remove_repeated_spans(make_corpus_df(spark, texts)), "text"
    )
    assert all(text.startswith(f"A {run[:2]}") for text, run in zip(actual, runs))
    assert all(len(space_words(text)) <= 8 for text in actual[len(runs) :])
