"""Queries that take ``(spark, data_dir)`` and run a corpus operator over its full input table.

Where a query can be expressed in SQL, the constant that follows it holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.decontamination import find_benchmark_overlap
from staylake.llm.language import identify_languages, train_language_model
from staylake.llm.line_dedup import remove_repeated_lines
from staylake.llm.main_text import extract_main_text
from staylake.llm.packing import END_OF_DOCUMENT_ID, pack_documents
from staylake.llm.pseudonyms import pseudonymize
from staylake.llm.quality import assess_quality
from staylake.llm.simhash import group_near_duplicates
from staylake.llm.span_dedup import remove_repeated_spans
from staylake.llm.tables import read_corpus_table
from staylake.llm.tokenizing import default_tokenizer_path
from staylake.llm.warc import read_archives, resolve_revisits, write_archives
from staylake.scratch import new_scratch_folder

# Spark redacts configs with "secret" in their name from its logs. The example key is public, so
# anyone can reverse pseudonyms generated with it.
PSEUDONYM_KEY_SETTING = "spark.staylake.pseudonyms.secret"
EXAMPLE_PSEUDONYM_KEY = "example key, not for real data"


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    labels = read_corpus_table(spark, data_dir, "labels")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = assess_quality(_read_documents(spark, data_dir), labels)
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines: those within one edit per 16 characters of an earlier line."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that appear earlier in the corpus from each document."""
    deduplicated = remove_repeated_spans(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed_spans")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts JOIN sizes ON NOT is_item OR n = least(len(words), 10)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each chunk's position."""
    docs = _read_documents(spark, data_dir)
    return pack_documents(docs, default_tokenizer_path(), END_OF_DOCUMENT_ID).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "context", "step_id"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_PSEUDONYM_KEY).encode()
    pseudonymized = pseudonymize(_read_documents(spark, data_dir), key)
    return pseudonymized.select("doc_id", "text", "n_pseudonyms", "pseudonyms")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and list the records."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_size = F.length("payload").cast("long")
    payload_cols = {"payload_bytes": payload_size, "payload_digest": F.sha1("payload")}
    records = (
        read_archives(spark, archive_dir).withColumns(payload_cols).drop("payload")
    )
    return resolve_revisits(records, carried=list(payload_cols)).selectExpr(
        "bigint(page_id) AS page_id",
        *payload_cols,
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(last_id > page_id AND strlen(payload) >= 1000, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id FROM pages)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
