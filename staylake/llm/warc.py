"""Read and write web archives (WARC 1.1) with payload deduplication."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.corpus import repartition_if_small, store, join_document_results
from staylake.llm.words import SLICE_BYTES, make_text_udf
from staylake.operators.joins import lookup, prefilter
from staylake.sources.filesystem import list_names, resolve_path

# Standard WARC profile for revisits with the same payload as the record they refer to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

# Maps the reader's output columns to their WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "stated_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
}

_COMPRESSION_LEVEL = 3
_GZIP_FORMAT = 31
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    records_per_archive: int = 5000,
) -> None:
    """Write each row as an individually gzipped record to ``.warc.gz`` files in a new directory.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id
    becomes the response and the rest become revisits that refer to it. Only headers are shuffled
    by digest, after map-side aggregation, so heavily duplicated payloads don't cause skew.

    Text payloads are encoded as UTF-8, and null payloads are written as empty. Null URLs become
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Null ids sort
    first. Duplicate rows are preserved. ``captured_at`` defaults to the current time.
    """
    records = _build_records(
        repartition_if_small(pages.select(id_col, url_col, payload_col))
    )
    revisits = _find_revisits(store(records.drop("payload")), min_revisit_bytes)
    annotated = join_document_results(
        records,
        F.col("record_id"),
        revisits,
        lambda result: F.struct(result.alias("original")),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = make_text_udf(_gzip_members, "binary")(_serialize_record(date))
    # Spark's text writer commits whole tasks on any file system and writes the bytes unchanged.
    writer = annotated.select(members.cast("string")).write.option("lineSep", "\0")
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, compression="none"
    )
    _rename_part_files(pages.sparkSession, output_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a directory, returning one row per record.

    The columns are ``archive``, the ``HEADER_FIELDS`` columns as strings, and ``payload`` (the
    record's content block without HTTP headers). Each file must be under 2 GB. A corrupt archive
    fails the job with an error that names the file.
    """
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    records = files.select("path", "content").mapInArrow(
        _parse_archives, "archive string, header string, payload binary"
    )
    fields = [
        F.nullif(
            F.regexp_extract("header", rf"(?i)\n{field}:[ \t]*([^\r\n]*)", 1), F.lit("")
        )
        for field in HEADER_FIELDS.values()
    ]
    return records.select("archive", *fields, "payload").toDF(
        "archive", *HEADER_FIELDS, "payload"
    )


def resolve_revisits(
    records: DataFrame, carried: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return responses and revisits, filling each revisit's ``carried`` columns from its response.

    Adds ``refers_to``, the page id of the referenced response, which is null for responses. If a
    revisit's response is missing from ``records``, its ``carried`` columns and ``refers_to`` are
    null.
    """
    records = store(records)
    responses = records.where("record_type = 'response'").drop("refers_to")
    revisits = store(
        records.where("record_type = 'revisit'").drop("refers_to", *carried)
    )
    key = "original_record_id"
    candidates = responses.select("record_id", "page_id", *carried).toDF(
        key, "refers_to", *carried
    )
    originals = prefilter(candidates, revisits.select(key)).dropDuplicates([key])
    return responses.unionByName(
        lookup(revisits, originals, [key]), allowMissingColumns=True
    )


def _build_records(pages: DataFrame) -> DataFrame:
    encoded_url = r"""if(url RLIKE '[\\x00-\\x20]', array_join(transform(split(url, ''),
        c -> if(ascii(c) <= 32, format_string('%%%02X', ascii(c)), c)), ''), url)"""
    records = pages.toDF("page_id", "url", "payload").selectExpr(
        "page_id",
        f"coalesce(nullif({encoded_url}, ''), '{NO_URL}') AS url",
        "coalesce(binary(payload), X'') AS payload",
    )
    records = records.selectExpr(
        "*", "sha1(payload) AS digest", "length(payload) AS size"
    )
    # Use a name-based UUID so that ids are deterministic across task retries.
    name_hash = F.md5(F.concat_ws(" ", "page_id", "url", "digest"))
    uuid = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return records.withColumn("record_id", F.format_string("<urn:uuid:%s>", uuid))


def _find_revisits(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each revisit's record id (``document``) to the record id and URL of its response."""
    eligible = headers.where(F.col("size") >= min_revisit_bytes)
    original = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    originals = (
        eligible.groupBy("digest").agg(original, F.count("*").alias("n")).where("n > 1")
    )
    matches = lookup(
        eligible.select("digest", "record_id"), store(originals), ["digest"], "inner"
    )
    revisits = matches.where("record_id != original.record_id")
    columns = "record_id AS document", "original.record_id", "original.url"
    return store(revisits.selectExpr(*columns).distinct())


def _serialize_record(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    return F.concat(
        _serialize_header("WARC/1.1", fields), http_header, payload, F.lit(b"\r\n\r\n")
    )


def _serialize_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header and its trailing blank line to bytes, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{k}: "), F.lit(v).cast("string")) for k, v in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the final zero byte, which the writer's line separator restores."""
    members = []
    for record in records.to_numpy(zero_copy_only=False):
        member = zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_FORMAT)
        # The final byte is the high byte of the uncompressed size, so it is nonzero for records
        # of 16 MB or more. Append an empty member to end on a zero.
        if member[-1]:
            member += zlib.compress(b"", _COMPRESSION_LEVEL, _GZIP_FORMAT)
        members.append(member[:-1])
    return pa.array(members, pa.binary())


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    for name in list_names(spark, output_dir):
        if name.startswith("part-") and name.endswith(".txt"):
            filesystem, src_path = resolve_path(spark, f"{output_dir}/{name}")
            _, dst_path = resolve_path(
                spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not filesystem.rename(src_path, dst_path):
                raise OSError(f"Could not rename {src_path} to {dst_path}")


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for header, payload in _parse_archive(content.as_buffer()):
                    rows.append({"archive": path, "header": header, "payload": payload})
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
            except (EOFError, OSError, ValueError, zlib.error) as exc:
                raise ValueError(f"Damaged archive {path}: {exc}") from exc
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _parse_archive(content: pa.Buffer) -> Iterator[tuple[str, bytes]]:
    """Yield the header and payload of each record.

    Records are framed by ``Content-Length``, so payloads may contain arbitrary bytes.
    """
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    header = b""
    while line := stream.readline():
        if line.strip():
            header += line
        elif header:
            length_match = _CONTENT_LENGTH.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError("a record has no valid header")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                break
            start = (
                _BLANK_LINE.search(block).end()
                if _HTTP_CONTENT_TYPE.search(header)
                else 0
            )
            yield header.decode(errors="replace"), block[start:]
            header = b""
    if header:
        raise ValueError("its last record is cut off")
