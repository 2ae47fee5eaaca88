"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.corpus import (
    document_key,
    repartition_if_small,
    store,
    store_and_clean_up,
    join_document_results,
)
from staylake.llm.edit_join import find_near_duplicate_lines
from staylake.operators.joins import lookup

_DIGEST_EXPR = "unhex(md5(text)) AS digest"


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int | None = None,
) -> DataFrame:
    """Remove duplicate lines from the text, and add ``n_lines`` and ``removed_lines``.

    A line is removed if an earlier line in any document is within the edit distance threshold:
    one edit per 16 characters of the shorter line, capped at ``max_edits`` if given. Short lines
    are therefore only removed as exact duplicates, and no two retained lines are similar. Lines
    are split on ``\\n`` and ordered by ``document_key``, then by zero-based line number.
    ``removed_lines`` lists the numbers of the removed lines.

    Whitespace-only lines are always retained. Null text stays null, and null or empty text has
    zero lines. Lines are compared in full regardless of length. Duplicate rows get the same result.
    """
    doc_key = document_key(id_col, text_col)
    lines = (
        repartition_if_small(docs.select(doc_key, text_col).toDF("document", "whole"))
        .selectExpr("document", r"posexplode(split(whole, '\n')) AS (number, text)")
        .where(r"text RLIKE '\\S'")
        .selectExpr("struct(document, number) AS place", "text")
    )
    duplicates = store_and_clean_up(
        docs.sparkSession, lambda: _find_duplicate_lines(lines, max_edits)
    )
    occurrences = lookup(
        store(lines.selectExpr(_DIGEST_EXPR, "place")), duplicates, ["digest"], "inner"
    )
    removals = occurrences.where("NOT place <=> stays_at").groupBy("place.document")
    removals = store(
        removals.agg(F.sort_array(F.collect_set("place.number")).alias("numbers"))
    )
    return join_document_results(
        docs,
        doc_key,
        removals,
        lambda result: _remove_lines(text_col, result["numbers"]),
    )


def _find_duplicate_lines(lines: DataFrame, max_edits: int | None) -> DataFrame:
    """Return the ``digest`` of each line with at least one occurrence to remove.

    ``stays_at`` is the position of the first occurrence, which is retained. It is null for near
    duplicates, whose occurrences are all removed.
    """
    agg_exprs = F.expr("min(place) AS rank"), F.expr("count(*) > 1 AS repeated")
    distinct_lines = lines.groupBy(F.length("text").alias("size"), "text").agg(
        *agg_exprs
    )
    distinct_lines = store(distinct_lines.sortWithinPartitions("size"))

    exact_duplicates = distinct_lines.where("repeated").selectExpr(_DIGEST_EXPR, "rank")
    near_duplicates = find_near_duplicate_lines(distinct_lines, max_edits).selectExpr(
        _DIGEST_EXPR
    )
    retained_position = F.expr(
        "if(count(rank) = count(*), first(rank), NULL) AS stays_at"
    )
    return (
        exact_duplicates.unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy("digest")
        .agg(retained_position)
    )


def _remove_lines(text_col: str, line_numbers: Column) -> Column:
    text = F.col(text_col)
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1

    def join_retained_lines(lines: Column) -> Column:
        retained_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(retained_numbers, lambda number: lines[number]), "\n"
        )

    deduplicated = F.transform(F.array(F.split(text, "\n")), join_retained_lines)[0]
    return F.struct(
        F.when(line_numbers.isNull(), text).otherwise(deduplicated).alias(text_col),
        F.when(text != "", n_lines).otherwise(0).cast("long").alias("n_lines"),
        F.coalesce(line_numbers, F.array().cast("array<int>")).alias("removed_lines"),
    )
