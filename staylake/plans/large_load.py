"""Load a full-market export from a single CSV file of any size into both models."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from staylake.operators.dimensions import next_key
from staylake.plans.document_load import load_staged_documents
from staylake.plans.star_load import load_staged_star
from staylake.plans.validation import stage_cells
from staylake.session import run_concurrently
from staylake.sources.large_csv import split_large_export
from staylake.sources.models import CollectionStore, StarStore


class LargeLoadResult(NamedTuple):
    """Loaded rows, rejection reasons per ``model``, and ids skipped for missing coordinates."""

    documents: DataFrame
    facts: DataFrame
    refused: DataFrame
    skipped: DataFrame


def load_large_export(
    path: str, collection: CollectionStore, star: StarStore
) -> LargeLoadResult:
    """Parse the file once, in parallel. Each model validates it and accepts or rejects it whole."""
    file_id = next_key(collection.files.read(), "file_id")
    staged = stage_cells(split_large_export(star.spark, path, file_id))
    document_result, batch = run_concurrently(
        star.spark,
        partial(load_staged_documents, staged, collection),
        partial(load_staged_star, staged, star),
    )
    star_rejections = (
        star.files.read_batches(batch)
        .where("verdict != 'ok'")
        .selectExpr("'star'", "*")
    )
    rejections = document_result.refused.selectExpr("'documents' AS model", "*").union(
        star_rejections
    )
    facts = star.facts.read_batches(batch)
    skipped = star.skipped.read_batches(batch)
    return LargeLoadResult(document_result.documents, facts, rejections, skipped)
