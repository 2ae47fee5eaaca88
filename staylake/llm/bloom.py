"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle.

Based on Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007). Each
64-bit hash selects one word and sets a few bits in it. An undersized filter produces more false
positives, but never a false negative.

Spark builds a broadcast on the driver, using several times its size in memory. Only small filters
are therefore broadcast; large ones are distributed between executors with a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter size limits in 64-bit words: 12 MB in general, and 2 MB for a broadcast.
MOST_WORDS = 1_500_000
MOST_BROADCAST_WORDS = 250_000
# Words are aggregated into strips, strips into blocks, and blocks into a single array.
_STRIP_WORDS, _BLOCK_STRIPS = 16, 64
_BLOCK_WORDS = _STRIP_WORDS * _BLOCK_STRIPS


def bits(hash_expr: str) -> str:
    """Return SQL for a bitmask with exactly four bits set, chosen by the hash's lowest 16 bits."""
    positions = (
        f"{16 * n} | int(shiftright({hash_expr}, {4 * n}) & 15)" for n in range(4)
    )
    return "({})".format(
        " | ".join(f"shiftleft(1L, {position})" for position in positions)
    )


def has_all_bits(mask: str, word: str = "word") -> str:
    """Return SQL that checks whether every bit of ``mask`` is set in ``word``."""
    return f"({mask} & ~{word} = 0)"


def colocated_hash(block_hash: str, value_hash: str) -> str:
    """Return SQL that combines two hashes into one mapping to the same block as ``block_hash``."""
    return f"({block_hash} & shiftleft(-1L, 40) | shiftrightunsigned({value_hash}, 24))"


def hash_partition(rows: DataFrame, hash_expr: str, num_partitions: int) -> DataFrame:
    """Repartition rows by a hash and add the partition id as the ``task`` column."""
    keyed_df = rows.withColumn(
        "task", F.expr(f"int(pmod({hash_expr}, {num_partitions}))")
    )
    return keyed_df.repartitionById(num_partitions, "task")


def with_filters(
    rows: DataFrame, filters_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each row from ``hash_partition`` to the ``zone`` and ``words`` of every filter.

    Filters are replicated once per partition. With whole-stage codegen, the joined rows and any
    rows exploded from them reference ``words`` without copying it. Drop the column before the next
    join or shuffle.
    """
    if rows.sparkSession.conf.get("spark.sql.codegen.wholeStage").lower() != "true":
        raise RuntimeError(
            "Large filters need spark.sql.codegen.wholeStage, which is the default."
        )
    replicas = filters_df.withColumn(
        "task", F.expr(f"explode(sequence(0, {num_partitions - 1}))")
    )
    return rows.join(
        replicas.repartitionById(num_partitions, "task").hint("shuffle_hash"), "task"
    )


@dataclass(frozen=True)
class BloomFilterLayout:
    """Layout of blocked Bloom filters over hash column ``on``, each of about ``words`` words."""

    on: str
    words: int

    @property
    def word(self) -> str:
        """SQL that looks up the hash's word in a row returned by ``with_filters``."""
        return f"words[{self._block} * {_BLOCK_WORDS} + {self._place}]"

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add ``block``, the index of the filter block that contains the hash's word."""
        return rows.withColumn("block", F.expr(self._block))

    def entries(self, hashes: DataFrame) -> DataFrame:
        """Return the entries for a single filter, with each bitmask derived from its own hash."""
        return self.with_block(
            hashes.selectExpr("0 AS zone", self.on, f"{bits(self.on)} AS bits")
        )

    def build_blocks(self, entries: DataFrame) -> DataFrame:
        """Build each ``zone``'s blocks by ORing the entries' ``bits``. Requires ``with_block``."""
        strip = f"int({self._place} div {_STRIP_WORDS})"
        offset = f"{self._place} % {_STRIP_WORDS}"
        word_aggs = ", ".join(
            f"bit_or(if(place = {n}, bits, 0L))" for n in range(_STRIP_WORDS)
        )
        strips = (
            entries.selectExpr(
                "zone", "block", "bits", f"{strip} AS strip", f"{offset} AS place"
            )
            .groupBy("zone", "block", "strip")
            .agg(F.expr(f"array({word_aggs}) AS words"))
        )
        return _concat_filter_chunks(strips, "strip", _BLOCK_STRIPS, _STRIP_WORDS)

    def build(self, entries: DataFrame) -> DataFrame:
        """Build complete filters for ``with_filters``, one row per ``zone`` that has entries."""
        return _concat_filter_chunks(
            self.build_blocks(entries), "block", self._blocks, _BLOCK_WORDS
        )

    def with_word(self, rows: DataFrame, blocks: DataFrame) -> DataFrame:
        """Add each row's ``word`` with a broadcast join, dropping rows whose block is empty."""
        joined_df = self.with_block(rows).join(
            F.broadcast(blocks.drop("zone")), "block"
        )
        return joined_df.selectExpr(*rows.columns, f"words[{self._place}] AS word")

    @property
    def _blocks(self) -> int:
        # Round the size so that filters share generated code, which is slow until JIT warm-up.
        return min(1 << self.words.bit_length(), MOST_WORDS) // _BLOCK_WORDS + 1

    @property
    def _block(self) -> str:
        return (
            f"int(shiftright(shiftrightunsigned({self.on}, 40) * {self._blocks}, 24))"
        )

    @property
    def _place(self) -> str:
        return f"int(shiftright({self.on}, 32) & {_BLOCK_WORDS - 1})"


def bloom_prefilter(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Keep all rows whose hash is in ``hashes``, plus a few false positives.

    ``hashes`` is a materialized DataFrame with a single column.
    """
    [hash_col] = hashes.columns
    layout = BloomFilterLayout(hash_col, min(hashes.count() // 4, MOST_BROADCAST_WORDS))
    blocks = layout.build_blocks(layout.entries(hashes))
    return (
        layout.with_word(rows, blocks).where(has_all_bits(bits(hash_col))).drop("word")
    )


def _concat_filter_chunks(
    df: DataFrame, index_col: str, count: int, chunk_words: int
) -> DataFrame:
    """Concatenate the ``words`` of ``count`` chunks in index order, zero-filling missing chunks."""
    group_cols = df.drop(index_col, "words").columns
    ordered_chunks = f"""transform(sequence(0, {count - 1}),
        n -> coalesce(pieces[n], array_repeat(0L, {chunk_words})))"""
    return (
        df.groupBy(group_cols)
        .agg(F.expr(f"collect_list(struct({index_col}, words)) AS pieces"))
        .selectExpr(*group_cols, "explode(array(map_from_entries(pieces))) AS pieces")
        .selectExpr(*group_cols, f"flatten({ordered_chunks}) AS words")
    )
