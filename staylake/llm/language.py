"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (VarDial 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.corpus import (
    draw,
    broadcast_with_code,
    repartition_if_small,
    store,
    with_fields,
)
from staylake.llm.words import Words, byte_set, slice_by_bytes, make_text_udf
from staylake.operators.joins import lookup

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 1000
# Pseudocount for a term unseen in a language, relative to the language with the most training data.
SMOOTHING_COUNT = 0.2

_CANDIDATE_LETTER_BYTES = byte_set(rb"[A-Za-z\x80-\xFF]")
_TERM_COUNTS_SCHEMA = "language string, level int, term string, n long"
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words (level 0) and character n-grams (level n).

    Each level has the columns ``term``, ``language`` (an index into ``languages``) and ``gain``,
    the term's log frequency minus that of an unseen term.
    """

    languages: list[str]
    levels: list[pa.Table]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        tokens = Words.of(texts, _CANDIDATE_LETTER_BYTES)
        token_ids, word_token_ids, words = _extract_words(tokens)
        token_gains = _sum_rows(
            word_token_ids, self._word_gains(words), token_ids.max(initial=-1) + 1
        )
        text_indices = tokens.owners()
        totals = np.column_stack(
            [np.bincount(text_indices, g[token_ids], len(texts)) for g in token_gains.T]
        )
        has_letter = (
            np.bincount(
                text_indices[np.isin(token_ids, word_token_ids)], minlength=len(texts)
            )
            > 0
        )

        top_languages = np.array(self.languages, object)[totals.argmax(axis=1)]
        probability = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        has_prediction = has_letter & (len(self.levels[0]) > 0)
        languages = pa.array(
            np.where(has_prediction, top_languages, UNDETERMINED), pa.string()
        )
        scores = np.where(has_prediction, probability, 0)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = self._term_gains(0, words)
        for level in range(MAX_NGRAM_LENGTH, 0, -1):
            unseen = np.flatnonzero(~gains.any(axis=1))
            if not len(unseen):
                break
            word_indices, ngrams = _ngrams(words.take(unseen), level)
            ngram_gains = self._term_gains(level, ngrams)
            n_known = np.bincount(word_indices, ngram_gains.any(axis=1), len(unseen))
            gains[unseen] = (
                _sum_rows(word_indices, ngram_gains, len(unseen))
                / n_known.clip(1)[:, None]
            )
        return gains

    def _term_gains(self, level: int, terms: pa.Array) -> np.ndarray:
        """Return a term-by-language gain matrix, with all-zero rows for out-of-vocabulary terms."""
        table = self.levels[level]
        encoded = terms.dictionary_encode()
        term_indices = pc.index_in(table["term"], encoded.dictionary)
        matched = table.append_column("place", term_indices).filter(
            term_indices.is_valid()
        )
        gains = np.zeros((len(encoded.dictionary), len(self.languages)), np.float32)
        gains[matched["place"].to_numpy(), matched["language"].to_numpy()] = matched[
            "gain"
        ].to_numpy()
        return gains[encoded.indices.to_numpy()]


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_bytes: int = 16_000_000,
) -> LanguageModel:
    """Train a model from the word and n-gram counts in a sample of whole labelled documents.

    The ``sample_bytes`` budget is split evenly across languages, and each may exceed its quota by
    one document. This bounds the size of the model, which is broadcast. Rows with a null label or
    no text are ignored, and duplicates count once. With no training data, the model predicts
    ``und``.
    """
    texts = labelled_docs.select(
        F.col(label_col).cast("string"), F.col(text_col).cast("string")
    )
    texts = texts.toDF("language", "text").where("language IS NOT NULL AND text != ''")
    word_counts = store(
        _sum_term_counts(
            _sample_per_language(texts, sample_bytes).mapInArrow(
                _count_words, _TERM_COUNTS_SCHEMA
            )
        )
    )
    term_counts = store(
        word_counts.union(
            _sum_term_counts(word_counts.mapInArrow(_count_ngrams, _TERM_COUNTS_SCHEMA))
        )
    )

    totals = term_counts.groupBy("level", "language").agg(F.sum("n").alias("total"))
    totals = totals.withColumn(
        "largest", F.max("total").over(Window.partitionBy("level"))
    )
    gain_expr = f"float(ln(n / total) - ln({SMOOTHING_COUNT}D / largest)) AS gain"
    counts_with_totals = lookup(term_counts, store(totals), ["level", "language"])
    table = counts_with_totals.selectExpr(
        "language", "level", "term", gain_expr
    ).toArrow()

    languages = sorted(table["language"].unique().to_pylist()) or [UNDETERMINED]
    table = table.set_column(
        0, "language", pc.index_in(table["language"], pa.array(languages))
    )
    levels = [
        table.filter(pc.equal(table["level"], n)) for n in range(MAX_NGRAM_LENGTH + 1)
    ]
    return LanguageModel(languages, [level.combine_chunks() for level in levels])


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text and without a shuffle.

    Words are lower-cased runs of letters. A word in any language's vocabulary contributes its log
    frequency to each language. Other words back off to the mean over their longest known n-grams.
    Ties go to the language that sorts first. Null texts and texts with no letters get ``und``
    with score 0. Duplicate rows are preserved.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda batch: broadcast_model.value.predict(batch), _PREDICTION_SCHEMA
    )
    return with_fields(
        repartition_if_small(docs), predict_udf(F.make_valid_utf8(text_col))
    )


def _sample_per_language(texts: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's distinct texts in ``draw`` order until its byte quota is reached."""
    candidates = texts.withColumns(
        {"draw": draw("text"), "size": F.octet_length("text")}
    )
    stats = candidates.groupBy("language").agg(
        F.sum("size").alias("total"), F.min("draw").alias("low")
    )
    stats = store(stats)
    n_languages = stats.count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"A model holds {MAX_LANGUAGES} languages at most, not {n_languages}"
        )
    quota = sample_bytes // max(n_languages, 1)
    # Downsample to about twice the quota first, so a common language doesn't overload one task.
    downsampled = lookup(candidates, stats, ["language"]).where(
        f"draw <= greatest(low, {2 * quota} / total)"
    )
    window = Window.partitionBy("language").orderBy("draw")
    with_running_total = downsampled.distinct().withColumn(
        "filled", F.sum("size").over(window)
    )
    sampled = with_running_total.where(f"filled - size <= {quota}").select(
        "language", F.make_valid_utf8("text")
    )
    return sampled.repartition(texts.sparkSession.sparkContext.defaultParallelism)


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language", "level", "term").agg(F.sum("n").alias("n"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, all_texts = batch.columns
        for language in languages.unique():
            texts = all_texts.filter(pc.equal(languages, language))
            for chunk in slice_by_bytes(texts):
                token_ids, word_token_ids, words = _extract_words(
                    Words.of(texts[chunk], _CANDIDATE_LETTER_BYTES)
                )
                counts = np.bincount(token_ids)[word_token_ids]
                yield _build_term_count_batch(
                    pa.repeat(language, len(words)), 0, words, pa.array(counts)
                )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for word_counts in batches:
        for level in range(1, MAX_NGRAM_LENGTH + 1):
            word_indices, ngrams = _ngrams(word_counts["term"], level)
            languages, counts = (
                word_counts.select(["language", "n"]).take(word_indices).columns
            )
            yield _build_term_count_batch(languages, level, ngrams, counts)


def _build_term_count_batch(
    languages: pa.Array, level: int, terms: pa.Array, counts: pa.Array
) -> pa.RecordBatch:
    levels = np.full(len(terms), level, np.int32)
    return pa.record_batch(
        {"language": languages, "level": levels, "term": terms, "n": counts}
    )


def _extract_words(tokens: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the tokens and split each distinct token into lower-cased words.

    Return each token's dictionary id, the id of each word's source token, and the words.
    """
    encoded = tokens.values().dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    split_tokens = pc.split_pattern_regex(lowercased, r"[^\p{L}\p{M}]+")
    words = split_tokens.flatten()
    has_letter = pc.match_substring_regex(words, r"\p{L}")
    word_token_ids = pc.list_parent_indices(split_tokens).filter(has_letter)
    return (
        encoded.indices.to_numpy(),
        word_token_ids.to_numpy(),
        words.filter(has_letter),
    )


def _ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, pa.Array]:
    """Return the source word indices and character n-grams of the space-padded words."""
    padded = [f" {word} " for word in words.to_numpy(zero_copy_only=False)]
    ngrams = [
        word[start : start + n] for word in padded for start in range(len(word) - n + 1)
    ]
    counts = (np.fromiter(map(len, padded), np.int64, len(padded)) - n + 1).clip(0)
    return np.repeat(np.arange(len(padded)), counts), pa.array(ngrams, pa.string())


def _sum_rows(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    )
