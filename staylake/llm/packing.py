"""Tokenize documents and pack them into training sequences of several context sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from staylake.llm.corpus import broadcast_with_code
from staylake.llm.tiers import plan_steps
from staylake.llm.tokenizing import Encoder
from staylake.session import get_shuffle_partitions

END_OF_DOCUMENT_ID = 1

# Estimated per-row overhead, so that shards of very small documents are also bounded in size.
_ROW_BYTES = 200
# Sequence and step ids hold the shard in the high bits and a per-shard counter in the low bits.
_SHARD_SHIFT = 32
_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "context",
    "step_id",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: Sequence[int] = (512, 1024, 2048),
    tokens_per_step: int = 16_384,
    shard_bytes: int = 8_000_000,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    The output columns are the document id; ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, which end with ``eos_id``; ``sequence_id`` and ``offset``; the sequence's
    ``context`` size and ``step_id``; and the token ``ids``, as little-endian unsigned 32-bit
    integers. Other columns are dropped.

    A single shuffle hash-partitions documents into shards of about ``shard_bytes``, which also
    mixes sources for training. Each shard is packed by ``tiers.plan_steps``, so it has at most one
    sequence that needs padding. The result is independent of the input partitioning.

    Null or empty text is encoded as just ``eos_id``. Long texts are split, with every token in
    exactly one piece. Duplicate rows and null document ids are preserved.
    """
    if min(tiers) < 1:
        raise ValueError(f"Tiers must be positive, not {tiers}")
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("id"), F.make_valid_utf8(text_col).alias("text")
    )
    row_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)) + _ROW_BYTES
    n_shards = math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / shard_bytes)
    encoder = broadcast_with_code(spark, Encoder(tokenizer_path))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("hash")
        encoded = encoder.value.encode(shard["text"].combine_chunks())
        tokenized_docs = [
            np.append(token_ids, eos_id).astype("<u4") for token_ids in encoded
        ]
        base_id = key[0].as_py() << _SHARD_SHIFT
        return _pieces(shard["id"], tokenized_docs, base_id, tiers, tokens_per_step)

    schema = StructType([StructField("id", texts.schema["id"].dataType)])
    for name in _NUMERIC_COLUMNS:
        schema.add(name, "long")
    return (
        texts.withColumn("hash", F.xxhash64("id", "text"))
        .withColumn("shard", F.pmod("hash", F.lit(n_shards)).cast("int"))
        .repartitionById(min(n_shards, get_shuffle_partitions(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema.add("ids", "binary"))
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``context`` and its ``piece_lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("step_id", "sequence_id", "context").agg(
        sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    n_bytes = (4 * F.col("context")).cast("int")
    padding = F.lit(pad_id.to_bytes(4, "little"))
    columns = {
        "ids": F.rpad(token_ids, n_bytes, padding),
        "piece_lengths": F.col("pieces.length"),
    }
    return sequences.withColumns(columns).drop("pieces")


def _pieces(
    doc_ids: pa.ChunkedArray,
    tokenized_docs: list[np.ndarray],
    base_id: int,
    tiers: Sequence[int],
    tokens_per_step: int,
) -> pa.Table:
    steps = plan_steps(
        [len(token_ids) for token_ids in tokenized_docs], tiers, tokens_per_step
    )
    sequences = (
        (step_id, context, sequence)
        for step_id, (context, step) in enumerate(steps, base_id)
        for sequence in step
    )
    doc_indices, rows, token_bytes = [], [], []
    for sequence_id, (step_id, context, sequence) in enumerate(sequences, base_id):
        offset = 0
        for length, doc_index, start in sequence:
            token_ids = tokenized_docs[doc_index]
            doc_indices.append(doc_index)
            rows.append(
                (start, length, len(token_ids), sequence_id, offset, context, step_id)
            )
            token_bytes.append(token_ids[start : start + length].tobytes())
            offset += length
    numeric_columns = dict(zip(_NUMERIC_COLUMNS, np.array(rows, np.int64).T))
    return pa.table(
        {
            "id": doc_ids.take(doc_indices),
            **numeric_columns,
            "ids": pa.array(token_bytes, pa.binary()),
        }
    )
