"""Assess document quality with two fixed rules and an isolation forest over rule statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.corpus import (
    document_key,
    draw,
    repartition_if_small,
    store,
    with_fields,
    join_document_results,
)
from staylake.llm.isolation_forest import IsolationForest
from staylake.llm.rule_statistics import rule_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Isolation forest features, each in [0, 1]. Duplicate lines are excluded because line
# deduplication removes them without dropping the document.
RATIO_FEATURES = {
    "symbols_per_word": "least(1, n_symbols / n_words)",
    "capitals": "n_capitals / word_chars",
    "digits": "n_digits / word_chars",
    "punctuation": "1 - (n_letters + n_digits) / word_chars",
    "word_length": "least(1, word_chars / n_words / 30)",
    "doubled_words": "n_doubled_words / n_words",
    "variety": "ln(n_distinct_words) / ln(n_words)",
}
# An isolation forest is scale-invariant, so it would also isolate harmless variation among normal
# documents. It only receives each ratio's deviation from the corpus median beyond this tolerance.
TOLERANCE = 0.1

# Scores are rounded to thousandths. The default threshold applies unless the labels favor another.
_SCORE_STEPS = 1000
DEFAULT_THRESHOLD = 0.6


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    n_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add the ``rule_statistics`` columns, ``base_failed``, ``anomaly_score`` and ``kept``.

    A document fails the base rules if it has fewer than 20 words or over 30% of its words are in
    repeated windows, so null and empty texts fail. Failed documents have a null score. The rest are
    kept unless their score exceeds the threshold that misclassifies the fewest labelled documents.
    ``labels`` holds the id and 1 for good or 0 for bad. Null ids and other label values are
    ignored, and duplicate labels each count. Duplicate documents count once and get the same result.

    Statistics, medians and the threshold are computed without sampling. Only the forest is trained
    on a sample, of at most ``n_trees * rows_per_tree`` documents.
    """
    texts = repartition_if_small(
        docs.select(document_key(id_col, text_col).alias("document"), text_col)
    )
    stats = with_fields(texts.toDF("document", "text"), rule_statistics("text")).drop(
        "text"
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    rule_results = store(
        stats.distinct().withColumn("base_failed", F.expr(base_failed))
    )

    passed = rule_results.where("NOT base_failed")
    deviations = _feature_deviations(passed)
    sample = _sample_training_rows(passed, deviations, n_trees * rows_per_tree)
    score = _anomaly_score(
        IsolationForest.grow(sample, n_trees, rows_per_tree, seed), deviations
    )
    scored = store(
        rule_results.withColumn("anomaly_score", F.when(~F.col("base_failed"), score))
    )

    threshold = calibrate_threshold(
        scored, labels.select(id_col, label_col).toDF("id", "good")
    )
    is_kept = F.coalesce(F.col("anomaly_score") <= threshold, F.lit(False))
    results = scored.withColumn("kept", is_kept)
    return join_document_results(
        docs, document_key(id_col, text_col), results, lambda result: result
    )


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, closest to the default on ties.

    Collects at most one pair of label counts to the driver for each of the 1,001 possible scores.
    """
    label_counts = (
        scored.where("anomaly_score IS NOT NULL")
        .join(labels, F.col("document.id") == F.col("id"))
        .groupBy("anomaly_score")
        .agg(*(F.count_if(F.col("good").cast("int") == label) for label in (0, 1)))
    )
    bad_counts, good_counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for score, n_bad, n_good in label_counts.collect():
        score_bin = round(score * _SCORE_STEPS)
        bad_counts[score_bin], good_counts[score_bin] = n_bad, n_good
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_thresholds = np.flatnonzero(errors == errors.min()) / _SCORE_STEPS
    return float(best_thresholds[np.abs(best_thresholds - DEFAULT_THRESHOLD).argmin()])


def _feature_deviations(passed: DataFrame) -> Column:
    # Rounded ratios have at most 101 distinct values, so exact medians need little memory.
    medians = passed.selectExpr(
        *(f"median(round({ratio}, 2))" for ratio in RATIO_FEATURES.values())
    ).first()
    deviation_exprs = [
        f"if(base_failed, 0D, greatest(0D, abs({ratio} - {median or 0}D) - {TOLERANCE}D))"
        for ratio, median in zip(RATIO_FEATURES.values(), medians)
    ]
    return F.array(*map(F.expr, deviation_exprs))


def _sample_training_rows(
    passed: DataFrame, deviations: Column, sample_size: int
) -> np.ndarray:
    """Return the features of the ``sample_size`` documents with the lowest ``draw`` values.

    Prefiltering avoids fetching a full top-k list from every task.
    """
    fraction = (2 * sample_size + 50) / max(passed.count(), 1)
    candidates = passed.select(
        draw("document").alias("draw"), deviations.alias("point")
    )
    features = (
        candidates.where(F.col("draw") < fraction)
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()["point"]
    )
    return _to_feature_matrix(features.combine_chunks())


def _anomaly_score(forest: IsolationForest, deviations: Column) -> Column:
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(
            np.rint(forest.scores(_to_feature_matrix(features)) * _SCORE_STEPS)
            / _SCORE_STEPS
        )

    return F.arrow_udf(score_batch, "double")(deviations)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES))
