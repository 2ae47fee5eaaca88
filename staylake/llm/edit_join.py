"""Find near-duplicate lines with an edit-distance self-join, using only Spark built-in functions.

Based on Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins" (2011).

A line with a budget of ``e`` edits is split into ``e + 1`` segments. Treating the line as circular,
those edits always leave some segment intact and the next with at most one edit (Qin and Xiao,
"Pigeonring", 2018), so half of that next segment is intact too. Each line is indexed by every
segment combined with either half of the next, and probes with the window at every offset. Before
the join shuffle, Bloom filters drop windows and segments that have no match at a nearby offset in a
line of similar length. A hit is kept only if the edit budget covers both its shift in position and
the difference between the lines' character histograms, so a frequent phrase alone produces few
candidate pairs. Every candidate is then verified exactly.

Highly similar lines enter the join as a single cluster, or family. Their pairs are never
enumerated: each unmatched line searches its candidate families and stops at the first match.
"""

from __future__ import annotations

from collections import deque
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.bloom import (
    MOST_WORDS,
    BloomFilterLayout,
    bits,
    hash_partition,
    has_all_bits,
    colocated_hash,
    bloom_prefilter,
    with_filters,
)
from staylake.llm.corpus import (
    read_in_single_scan,
    release_unused_memory,
    store,
    store_and_clean_up,
)
from staylake.llm.edit_distance import (
    exceeds_edits_by_affix,
    exceeds_edits_by_histogram,
    char_histogram,
    bigram_sketch,
    within_edits,
)
from staylake.llm.line_families import partition_with_family, find_families, pool_keys
from staylake.operators.joins import lookup
from staylake.operators.numbering import number_rows
from staylake.session import get_shuffle_partitions

# A line is allowed one edit per this many characters.
CHARS_PER_EDIT = 16
# Maximum lines per bucket. Larger buckets are split without losing matches.
BUCKET_LINES = 1000
_NEIGHBOURS = 32
_PIECE_CHARS = 4
# Searches with more comparisons are split into tiles, up to this replication of the searched lines.
_TILE_PAIRS, _FEW_COPIES = 10_000, 32
# Longer lines allow so many edits that their sketches cannot prune any candidates.
_SKETCHED_CHARS = 160
# Number of most frequent characters counted in each candidate line's histogram.
_TALLIED_LETTERS = 20
# Keys with at most this many indexed lines yield too few pairs to justify histograms in the join.
_FEW_HOLDERS = 4
# Lines are indexed one length range at a time to keep the filters and scratch tables small.
_PASSES = 32
_SMALLEST_PASS_CHARS = 48_000_000
# Each pass also probes some lines of the next, so use few passes until their filters are full.
_FEW_PASSES = 8
# A pass splits its lines into zones, each with a Bloom filter that holds this many characters.
_MOST_ZONES = 8
_ZONE_CHARS = MOST_WORDS * CHARS_PER_EDIT
# Every task needs a copy of the pass's filters, so the task count grows only for large inputs.
_FEW_TASKS, _TASK_CHARS = 16, 64_000_000
# Windows are hashed in batches of this size before lookup, so their memory latencies overlap.
_WINDOWS_AT_ONCE = 8


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int | None = None
) -> DataFrame:
    """Return the ``text`` of each line that is similar to a line with a lower ``rank``.

    ``lines`` holds distinct texts with their ``size`` in characters, ideally stored sorted by size.
    Two lines are similar if they differ by at most one edit per ``CHARS_PER_EDIT`` characters of
    the shorter line, capped at ``max_edits`` if given.
    """
    if max_edits is not None and max_edits < 0:
        raise ValueError(f"The number of edits must be 0 or more, not {max_edits}")
    lines = lines.selectExpr("xxhash64(text) AS line", "rank", "text", "size")
    lines = lines.where(f"size >= {CHARS_PER_EDIT}")
    spark = lines.sparkSession
    banded_lines = lines.selectExpr("*", f"{_length_band('size')} AS band")
    families = store_and_clean_up(spark, partial(find_families, banded_lines))
    histogram = F.expr(f"{char_histogram('text', _most_common_chars(lines))} AS tally")
    passes = deque(_plan_size_ranges(lines))
    candidate_batches = []
    find_next_batch = partial(
        _find_candidates, lines, families, histogram, max_edits, passes
    )
    while passes:
        candidate_batches.append(store_and_clean_up(spark, find_next_batch))
    candidates = reduce(DataFrame.union, candidate_batches)
    release_unused_memory(spark)

    candidate_ids = candidates.selectExpr(
        "explode(array_compact(array(line, other))) AS line"
    )
    sketch = F.expr(
        f"if(size < {_SKETCHED_CHARS}, {bigram_sketch('text')}, NULL) AS sketch"
    )
    lines = store(
        _semi_join_lines(lines, candidate_ids.union(families.select("line"))).select(
            "*", sketch, histogram
        )
    )
    links = store(_drop_subsumed_links(candidates.where("other IS NOT NULL")))
    pairs = links.where("NOT pooled").select("line", "other")
    pairs = pairs.union(families.where("line != head").select("line", "head"))
    duplicates = _verified(
        _filter_by_histogram(pairs, lines, max_edits), lines, max_edits
    )
    release_unused_memory(spark)

    groups = _groups(
        links.where("pooled"), candidates.where("other IS NULL"), families, lines
    )
    duplicates = duplicates.union(_search_groups(*groups, lines, duplicates, max_edits))
    return lines.join(duplicates, "line", "left_semi").select("text")


def _semi_join_lines(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Filter ``lines`` to those in ``line_ids``, without shuffling the text of the others."""
    line_ids = store(line_ids.select("line").distinct())
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    return bloom_prefilter(lines, line_ids).join(line_ids, "line")


def _most_common_chars(lines: DataFrame) -> list[bytes]:
    """Estimate the most frequent characters by sampling one per line. Affects performance only."""
    samples_by_char = lines.groupBy(
        F.expr("binary(substr(text, int(pmod(line, size)) + 1, 1)) AS letter")
    )
    top_chars = (
        samples_by_char.count()
        .orderBy(F.desc("count"), "letter")
        .take(_TALLIED_LETTERS)
    )
    return [bytes(row.letter) for row in top_chars] or [b" "]


def _allowed_edits(size: str, max_edits: int | None) -> str:
    edits_by_length = f"int({size} div {CHARS_PER_EDIT})"
    return (
        edits_by_length
        if max_edits is None
        else f"least({edits_by_length}, {max_edits})"
    )


def _length_band(size: str) -> str:
    """Round a length down to its three highest bits. Similar lines are at most one band apart."""
    return f"({size}) & shiftleft(7, length(bin({size})) - 3)"


def _length_bucket(size: str) -> str:
    """Round a length up in steps of 6.5%. Similar lines are at most one bucket (``grade``) apart."""
    return f"bigint(pow(2, int(11 * log2({size}) + 1) / 11)) + 1"


def _indexed_width(size: str) -> str:
    """Return SQL for the indexed width of a segment. Its steps are more than a length band apart."""
    edits = _allowed_edits(size, None)
    return f"int({edits} * {CHARS_PER_EDIT} div ({edits} + 1))"


def _plan_size_ranges(lines: DataFrame) -> list[tuple[int, int, int]]:
    """Return (min size, max size, total characters) for each pass. The ranges cover all lines."""
    size_bins = lines.groupBy(F.expr("int(32 * log2(size)) AS step"))
    bin_stats = sorted(
        size_bins.agg(F.min("size"), F.max("size"), F.sum("size"))
        .drop("step")
        .collect()
    )
    remaining_chars = sum(n_chars for *_, n_chars in bin_stats)
    filter_capacity = _MOST_ZONES * _ZONE_CHARS
    chars_per_pass = max(
        remaining_chars / _PASSES,
        min(remaining_chars / _FEW_PASSES, filter_capacity),
        _SMALLEST_PASS_CHARS,
    )
    ranges = []
    for first, last, n_chars in bin_stats:
        is_small_remainder = remaining_chars < chars_per_pass / 8
        remaining_chars -= n_chars
        if ranges and (
            ranges[-1][2] + n_chars / 2 <= chars_per_pass or is_small_remainder
        ):
            first, _, accumulated_chars = ranges.pop()
            n_chars += accumulated_chars
        ranges.append((first, last, n_chars))
    return ranges or [(CHARS_PER_EDIT, CHARS_PER_EDIT, 0)]


def _find_candidates(
    lines: DataFrame,
    families: DataFrame,
    tally: Column,
    max_edits: int | None,
    passes: deque[tuple[int, int, int]],
) -> DataFrame:
    """Pair each indexed line (``other``) with every ``line`` at least as long that shares a key.

    Either side may be a whole family. Lines in an oversized bucket are instead returned
    individually, with a null ``other``. They are later searched as a group, so they are not paired
    with each other under any other key. Lines in the same family are not paired either.

    The join has many stages, so ``passes`` are batched until their probe count reaches the number
    of keys that one pass indexes. The processed passes are removed from the queue.
    """
    first = passes[0][0]
    posting_batches = []
    total_probes = 0
    while passes:
        min_size, last, n_chars = passes.popleft()
        postings, n_probes = _build_postings(
            lines, families, max_edits, min_size, last, n_chars
        )
        posting_batches.append(postings)
        release_unused_memory(lines.sparkSession)
        total_probes += n_probes
        if total_probes >= 2 * n_chars // CHARS_PER_EDIT:
            break
    postings = pool_keys(read_in_single_scan(posting_batches))
    index = postings.where("indexed")
    probes = postings.where("NOT indexed")
    return _match_postings(
        index, probes, lines.where(_probe_condition(first, last)), tally, max_edits
    )


def _probe_condition(first: int, last: int) -> str:
    """Return a SQL predicate for lines that could match a line in the size range that is no longer."""
    return f"size BETWEEN {first} AND {last + last // CHARS_PER_EDIT}"


def _build_postings(
    lines: DataFrame,
    families: DataFrame,
    max_edits: int | None,
    first: int,
    last: int,
    n_chars: int,
) -> tuple[DataFrame, int]:
    """Materialize one pass's Bloom-filtered index and probe postings; return them and the probe count."""
    edits = _allowed_edits("size", max_edits)
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_cores, _FEW_TASKS), n_chars // _TASK_CHARS)
    extract_segments = partial(
        _window_keys, count=f"{edits} + 1", start=f"n * size div ({edits} + 1)"
    )
    min_match_size = f"int(size - size div {CHARS_PER_EDIT + 1})"
    length_bucket = f"{_length_bucket('size')} AS grade"

    def prepare_index_lines(df: DataFrame) -> DataFrame:
        df = df.where(f"size BETWEEN {first} AND {last}")
        return _with_circular_text(
            df.selectExpr("*", f"{_indexed_width('size')} AS width", length_bucket)
        )

    # Carry the size bounds as columns so every pass reuses the code compiled for the first.
    lines_with_bounds = lines.selectExpr(
        "*", f"{first} AS first_size", f"{last} AS last_size"
    )
    match_size_bounds = (
        f"greatest(first_size, {min_match_size})",
        "least(last_size, size)",
    )
    widths = f"explode(array_distinct(array({', '.join(map(_indexed_width, match_size_bounds))}))) AS width"
    probe_lines = partition_with_family(lines_with_bounds, families, n_tasks).where(
        _probe_condition(first, last)
    )
    probe_lines = probe_lines.selectExpr(
        "*", length_bucket, f"{_length_bucket(min_match_size)} AS lower_grade", widths
    )
    is_indexed = f"size <= last_size AND width = {_indexed_width('size')}"
    probe_lines = probe_lines.selectExpr(
        "*", f"if({is_indexed}, {edits} + 1L, 0L) AS n_segments"
    )
    lines_with_family = partition_with_family(lines, families, n_tasks)
    segments = extract_segments(
        prepare_index_lines(hash_partition(lines, "line", n_tasks))
    )
    probes = _aggregate_positions(
        _build_probes(_with_circular_text(probe_lines), segments, n_chars, n_tasks)
    )
    probes = store(probes.selectExpr("*", "false AS indexed"))
    n_probes = probes.count()
    probe_bloom = BloomFilterLayout("key", n_probes // 4)
    index = extract_segments(
        with_filters(
            prepare_index_lines(lines_with_family),
            probe_bloom.build(probe_bloom.entries(probes)),
            n_tasks,
        )
    )
    index = index.withColumn(
        "key", F.expr(f"explode(array({', '.join(_continuation_hashes(0))}))")
    )
    index = _aggregate_positions(
        index.where(has_all_bits(bits("key"), probe_bloom.word))
    )
    return store(index.selectExpr("*", "true AS indexed")).union(probes), n_probes


def _match_postings(
    index: DataFrame,
    probes: DataFrame,
    lines: DataFrame,
    tally: Column,
    max_edits: int | None,
) -> DataFrame:
    """Return candidate pairs, plus the lines that fall in oversized buckets.

    Pairs that share a frequent key are also filtered by the character histogram ``tally``.
    """
    key_counts = index.groupBy("key").count()
    frequent_keys = store(
        key_counts.where(f"count > {min(_FEW_HOLDERS, BUCKET_LINES)}")
    )
    if frequent_keys.isEmpty():
        return _probe_index(index, probes, max_edits)

    frequent_postings = store(
        bloom_prefilter(index.union(probes), frequent_keys.select("key"))
    )
    histograms = _semi_join_lines(lines, frequent_postings.where("NOT pooled")).select(
        "line", tally
    )
    frequent_postings = store(
        lookup(frequent_postings, frequent_keys, ["key"], "inner").join(
            histograms, "line", "left"
        )
    )
    skewed_lines = store(
        frequent_postings.where(f"count > {BUCKET_LINES}").select("line").distinct()
    )

    def probe_without_skewed_pairs(index: DataFrame, probes: DataFrame) -> DataFrame:
        skewed_index, regular_index = (
            index.join(skewed_lines, "line", how) for how in ("left_semi", "left_anti")
        )
        pairs = _probe_index(regular_index, probes, max_edits)
        return pairs.union(
            _probe_index(
                skewed_index, probes.join(skewed_lines, "line", "left_anti"), max_edits
            )
        )

    find_pairs = (
        partial(_probe_index, max_edits=max_edits)
        if skewed_lines.isEmpty()
        else probe_without_skewed_pairs
    )
    pairs = find_pairs(index.join(frequent_keys, "key", "left_anti"), probes)
    pairs = pairs.union(
        find_pairs(
            frequent_postings.where("indexed"), frequent_postings.where("NOT indexed")
        )
    )
    return pairs.unionByName(skewed_lines, allowMissingColumns=True)


def _build_probes(
    lines: DataFrame, segments: DataFrame, n_chars: int, n_tasks: int
) -> DataFrame:
    """Return probe keys for the windows that may match one of ``segments``, excluding self-matches.

    Each segment sets bits in two Bloom filter words. The first records that it exists. The second,
    selected by the position hash ``placed``, records its continuations and whether another segment
    has the same position hash.
    """
    n_zones = min(max(round(n_chars / _ZONE_CHARS), 1), _MOST_ZONES)
    bloom = BloomFilterLayout("key", n_chars // CHARS_PER_EDIT // n_zones)
    duplicate_mask = (
        f"({bits('shiftright(placed, 8)')} | {bits('shiftright(placed, 16)')})"
    )
    own_zone, (first_half_hash, second_half_hash) = (
        f"int(at * {n_zones}L div size)",
        _continuation_hashes(0),
    )
    own_cell_hash = _cell_hash("grade", 0)
    entries = segments.selectExpr(
        "*",
        f"{own_cell_hash} AS placed",
        f"{first_half_hash} AS near",
        f"{second_half_hash} AS far",
    )
    continuation_bits = f"{bits('near')} | {bits('far')} AS sequels"
    entries = bloom.with_block(
        entries.selectExpr(f"{own_zone} AS zone", "key", "placed", continuation_bits)
    )
    position_bits = F.expr(
        f"{bits('placed')} | bit_or(sequels) | if(count(*) > 1, {duplicate_mask}, 0L) AS bits"
    )
    entries = (
        entries.repartition("block")
        .groupBy("zone", "block", "key", "placed")
        .agg(position_bits)
    )
    entry_structs = f"struct(key, {bits('key')} AS bits), struct(placed AS key, bits)"
    filters = bloom.build(
        entries.selectExpr("zone", "block", f"inline(array({entry_structs}))")
    )

    # Relative to the middle of its line, an intact segment shifts by at most half the edit budget.
    # Zone boundaries also shift, because the other line may be shorter.
    edits = f"bigint({_allowed_edits('size', None)})"
    low = f"(2L * zone * size - {edits} * greatest({n_zones}, 2 * zone)) div {2 * n_zones}"
    high = f"""(2L * (zone + 1) * size + {edits} * greatest({n_zones}, 2 * ({n_zones - 1} - zone)))
        div {2 * n_zones}"""
    offset_range = (
        f"struct(greatest({low}, 0) AS low, least({high}, size - width) AS high)"
    )
    lines = with_filters(lines, filters, n_tasks).selectExpr(
        "*", f"inline(array({offset_range}))"
    )

    is_own_segment = f"pmod(-at * n_segments, size) < n_segments AND zone = {own_zone}"
    cell_hashes = (
        _cell_hash(length_bucket, side)
        for length_bucket in ("grade", "lower_grade")
        for side in (-1, 1)
    )
    return (
        _bloom_filtered_windows(lines.where("low <= high"), bloom)
        .selectExpr(
            "*", f"posexplode(array({', '.join(cell_hashes)})) AS (cell, placed)"
        )
        .withColumn("word", F.expr(BloomFilterLayout("placed", bloom.words).word))
        .where(has_all_bits(bits("placed")))
        .where(
            f"{has_all_bits(duplicate_mask)} OR NOT ({is_own_segment} AND placed = {own_cell_hash})"
        )
        .withColumn("grade", F.expr("if(cell < 2, grade, lower_grade)"))
        .selectExpr(
            "*",
            f"explode(array({', '.join(_continuation_hashes(0, -1, 1))})) AS sequel",
        )
        .where(has_all_bits(bits("sequel")))
        .selectExpr("task", "sequel AS key", "line", "size", "at", "family", "members")
    )


def _cell_hash(length_bucket: str, side: int) -> str:
    """Return SQL hashing a window with its length bucket and position cell, shifted toward ``side``.

    A cell spans an intact segment's maximum shift in both directions, so two cells cover all of its
    possible matches.
    """
    edits = f"({length_bucket} div {CHARS_PER_EDIT})"
    cell = f"(2 * (at + {length_bucket}) - size + {side} * {edits}) div (2 * {edits})"
    return colocated_hash("key", f"xxhash64(key, {length_bucket}, {cell})")


def _with_circular_text(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with ``ring``, the text followed by its own prefix so windows wrap around."""
    # UTF-32 is fixed-width, so seeking to an offset doesn't require scanning the text.
    ring = F.expr(
        f"encode(concat(text, left(text, {CHARS_PER_EDIT})), 'UTF-32') AS ring"
    )
    # A generator makes Spark evaluate the fields once per line instead of once per window.
    fields = F.struct(*lines.drop("text", "rank", "task").columns, ring)
    return lines.select(*_partition_columns(lines), F.inline(F.array(fields)))


def _window_keys(rings: DataFrame, count: str, start: str) -> DataFrame:
    """Hash ``count`` windows per ring into ``key``. ``start`` is SQL for the offset of window ``n``."""
    return (
        rings.selectExpr("*", f"explode(sequence(0L, {count} - 1)) AS n").selectExpr(
            "*", f"int({start}) AS at"
        )
        # Without explode, Spark would inline the hash into a filter once per reference to the key.
        .selectExpr(
            "*", "explode(array(xxhash64(substr(ring, 4 * at + 1, 4 * width)))) AS key"
        )
    )


def _bloom_filtered_windows(rings: DataFrame, bloom: BloomFilterLayout) -> DataFrame:
    """Return the windows that pass the Bloom filter, at offsets from ``low`` to just past ``high``."""
    batch_offsets = range(_WINDOWS_AT_ONCE)
    keys = ", ".join(
        f"xxhash64(substr(ring, byte + {4 * n}, bytes))" for n in batch_offsets
    )
    words = ", ".join(
        BloomFilterLayout(f"keys[{n}]", bloom.words).word for n in batch_offsets
    )
    return (
        rings.selectExpr(
            "*",
            f"explode(sequence(int(low), int(high), {len(batch_offsets)})) AS start",
        )
        .selectExpr("*", "4 * start + 1 AS byte", "4 * width AS bytes")
        .selectExpr("*", f"explode(array(array({keys}))) AS keys")
        .selectExpr("*", f"posexplode(array({words})) AS (n, word)")
        .selectExpr("*", "keys[n] AS key", "start + n AS at")
        .where(has_all_bits(bits("key")))
    )


def _continuation_hashes(*shifts: int) -> list[str]:
    """Return SQL hashes of a window and its length bucket with each half of the next window.

    The second half is hashed once for each of ``shifts``.
    """
    half_width = "shiftright(width, 1)"
    starts = [
        (1, "at + width"),
        *((2, f"at + width + {half_width} + {shift}") for shift in shifts),
    ]
    return [
        f"xxhash64(key, grade, {n}, substr(ring, 4 * ({offset}) + 1, 4 * {half_width}))"
        for n, offset in starts
    ]


def _aggregate_positions(windows: DataFrame) -> DataFrame:
    """Aggregate to one row per line and key with its offset range, as a key can repeat in a line."""
    offset_bounds = F.min("at").alias("low"), F.max("at").alias("high")
    group_cols = "task", "key", "line", "size", "family", "members"
    return windows.groupBy(*group_cols).agg(*offset_bounds).drop("task")


def _partition_columns(rows: DataFrame) -> list[str]:
    """Return the ``task`` partition column, if present. Keeping it avoids another shuffle."""
    return [name for name in rows.columns if name == "task"]


def _probe_index(
    index: DataFrame, probes: DataFrame, max_edits: int | None
) -> DataFrame:
    """Return candidate pairs of a probe ``line`` (a) and an indexed ``other`` (b) that is no longer.

    An intact segment's shifts relative to the start and the end sum to at most the edit budget.
    """
    edits = _allowed_edits("least(a.longest, b.longest)", max_edits)
    min_length_diff = "greatest(a.size - b.longest, 0)"
    max_length_diff = f"least(a.longest - b.size, {edits})"
    join_condition = f"""
        a.key = b.key AND a.family != b.family AND {min_length_diff} <= {edits}
        AND (b.size < a.longest OR b.size = a.longest AND b.family < a.family)
        AND 2L * (a.high - b.low) >= {min_length_diff} - {edits}
        AND 2L * (a.low - b.high) <= {max_length_diff} + {edits}
        AND NOT {_histogram_mismatch(index, edits)}"""
    hits = probes.alias("a").join(index.alias("b"), F.expr(join_condition))
    return hits.selectExpr(
        "a.line",
        "b.line AS other",
        "least(a.family, b.family) AS lower_family",
        "greatest(a.family, b.family) AS upper_family",
        "a.pooled OR b.pooled AS pooled",
        "a.line = a.family AND b.line = b.family AS whole",
    ).distinct()


def _histogram_mismatch(lines: DataFrame, edits: str) -> str:
    """Return SQL testing if the histograms of ``a`` and ``b`` rule out a match; false if pooled."""
    if "tally" not in lines.columns:
        return "false"
    fields = lines.schema["tally"].dataType.names
    return exceeds_edits_by_histogram(
        "a.tally", "b.tally", fields, "a.size - b.size", edits
    )


def _filter_by_histogram(
    pairs: DataFrame, lines: DataFrame, max_edits: int | None
) -> DataFrame:
    """Prune pairs by character histogram, so text is shuffled only for the remaining pairs."""
    other_lines = lines.withColumnRenamed("line", "other")
    joined = pairs.join(lines.alias("a"), "line").join(other_lines.alias("b"), "other")
    is_mismatch = _histogram_mismatch(
        lines, _allowed_edits("least(a.size, b.size)", max_edits)
    )
    return store(joined.where(f"NOT {is_mismatch}").select("line", "other"))


def _drop_subsumed_links(links: DataFrame) -> DataFrame:
    """Drop links between parts of two families that are already linked at the family level."""
    family_links = links.where("whole")
    join_keys = ["lower_family", "upper_family"]
    return family_links.unionByName(
        links.where("NOT whole").join(family_links, join_keys, "left_anti")
    )


def _groups(
    links: DataFrame, skewed_lines: DataFrame, families: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (``group``, ``line``) memberships and the (``group``, ``target``) pairs to search.

    A group is a family, a single line linked to a family, or a length band of ``skewed_lines``.
    """
    both_directions = "array(struct(line, other), struct(other AS line, line AS other))"
    targets = links.selectExpr(f"inline({both_directions}) AS (group, target)")
    members = families.selectExpr("family AS group", "line")
    family_groups = families.where("line = head").selectExpr("family AS group")
    singletons = targets.join(family_groups, "group", "left_anti").selectExpr(
        "group", "group AS line"
    )
    if not skewed_lines.isEmpty():
        family_members = (
            skewed_lines.selectExpr("line AS group")
            .join(members, "group")
            .select("line")
        )
        skewed_lines = lines.join(
            skewed_lines.select("line").union(family_members), "line", "left_semi"
        )
        bands = map(
            _length_band, ("size", f"int(size - size div {CHARS_PER_EDIT + 1})")
        )
        members = members.union(
            skewed_lines.selectExpr(f"explode(array({', '.join(bands)}))", "line")
        )
    targets = targets.union(members.select("group", "group"))
    return store(members.union(singletons).distinct()), store(targets.distinct())


def _search_groups(
    members: DataFrame,
    targets: DataFrame,
    lines: DataFrame,
    settled: DataFrame,
    max_edits: int | None,
) -> DataFrame:
    """Return each ``line`` not in ``settled`` that matches an earlier line in a target group.

    In a large group, close variants usually match a neighbour when sorted by text or by reversed
    text. The remaining lines search the group by their rare segments, if they have enough of them.
    """
    large_groups = store(
        members.groupBy("group").count().where(f"count > {BUCKET_LINES}")
    )
    ranked_members = store(members.join(lines.select("line", "rank", "size"), "line"))
    group_stats = map(
        F.expr,
        ("min(rank) AS earliest", "min(size) AS shortest", "max(size) AS longest"),
    )
    group_stats = store(
        ranked_members.groupBy(F.col("group").alias("target")).agg(*group_stats)
    )
    targets = targets.join(group_stats, "target")
    edits = _allowed_edits("size", max_edits)
    may_match = (
        f"earliest < rank AND shortest <= size + {edits} AND longest >= size - {edits}"
    )

    def get_pending_queries(duplicates: DataFrame) -> DataFrame:
        unmatched = ranked_members.join(duplicates, "line", "left_anti").join(
            targets, "group"
        )
        return store(unmatched.where(may_match).selectExpr("target AS group", "line"))

    if large_groups.isEmpty():
        return _matched(
            *_tile_for_block_join(get_pending_queries(settled), members, lines),
            max_edits,
        )

    large_group_lines = store(members.join(large_groups, "group").join(lines, "line"))
    duplicates = settled.limit(0)
    for sort_key in (F.col("text"), F.reverse("text")):
        blocks = number_rows(large_group_lines, ["group", sort_key], "position")
        blocks = blocks.selectExpr("*", f"position div {_NEIGHBOURS} AS tile")
        unmatched = blocks.join(settled.union(duplicates), "line", "left_anti")
        duplicates = duplicates.union(_matched(unmatched, blocks, max_edits))

    queries = get_pending_queries(settled.union(duplicates))
    rare_segments = _select_rarest_segments(
        queries.join(large_groups, "group").join(lines, "line"),
        large_group_lines,
        max_edits,
    )
    if not rare_segments.isEmpty():
        queries = queries.join(rare_segments, ["group", "line"], "left_anti")
        queries = store(
            queries.union(rare_segments.selectExpr("explode(pieces)", "line"))
        )
        lines_to_index = large_group_lines.join(
            rare_segments.select("group").distinct(), "group"
        )
        ngram_index = _pieces(lines_to_index, "size - width + 1", "n").select(
            "piece", "line"
        )
        members = members.union(store(ngram_index.distinct()))
    return duplicates.union(
        _matched(*_tile_for_block_join(queries, members, lines), max_edits)
    )


def _pieces(lines: DataFrame, count: str, start: str) -> DataFrame:
    """Extract character n-grams from each ``line``, hashing each with its ``group`` as ``piece``."""
    passthrough_cols = "group", "count", "line", "size"
    rings = _with_circular_text(
        lines.selectExpr(*passthrough_cols, "text", f"{_PIECE_CHARS} AS width")
    )
    return _window_keys(rings, count, start).selectExpr(
        *passthrough_cols, "xxhash64(group, key) AS piece"
    )


def _select_rarest_segments(
    seekers: DataFrame, members: DataFrame, max_edits: int | None
) -> DataFrame:
    """Select each query line's ``edits + 1`` rarest segments; any similar line contains one of them.

    This separates lines that share only a template. Query lines are omitted when scanning the whole
    group is faster: either many members contain their segments, or too few query lines benefit to
    justify building an index.
    """
    extract_segments = partial(_pieces, count="size div width", start="n * width")
    repeat_counts = (
        extract_segments(members)
        .groupBy("piece")
        .agg(F.expr("count(*) - 1 AS repeats"))
    )
    sorted_by_frequency = (
        "sort_array(collect_list(struct(coalesce(repeats, 0) AS repeats, piece)))"
    )
    # Scale up the counts, since n-grams were counted only at segment boundaries.
    estimated_matches = (
        f"{_PIECE_CHARS} * aggregate(rarest.repeats, 0L, (total, more) -> total + more)"
    )
    rare_segments = store(
        extract_segments(seekers)
        .join(store(repeat_counts), "piece", "left")
        .groupBy("group", "count", "line", "size")
        .agg(
            F.expr(
                f"slice({sorted_by_frequency}, 1, {_allowed_edits('size', max_edits)} + 1) AS rarest"
            )
        )
        .where(f"2 * {estimated_matches} < count")
        .selectExpr("group", "line", "array_distinct(rarest.piece) AS pieces")
    )
    groups_to_index = (
        rare_segments.groupBy("group")
        .count()
        .where(f"count > {_NEIGHBOURS}")
        .select("group")
    )
    return rare_segments.join(store(groups_to_index), "group")


def _tile_for_block_join(
    seekers: DataFrame, members: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Attach text to both sides and assign bounded tiles covering each group's query-member pairs."""
    counts = seekers.selectExpr("group", "1 AS seeks").union(
        members.selectExpr("group", "0")
    )
    counts = counts.groupBy("group").agg(
        F.expr("sum(seeks) AS n"), F.expr("sum(1 - seeks) AS m")
    )
    rows_by_cost = (
        f"least(ceil(n * least(m, {BUCKET_LINES}) / {_TILE_PAIRS}), {_FEW_COPIES})"
    )
    n_rows = f"greatest(ceil(n / {BUCKET_LINES}), {rows_by_cost})"
    n_columns = f"ceil(m / {BUCKET_LINES})"
    grid_shapes = counts.where("n > 0 AND m > 0")
    grid_shapes = store(
        grid_shapes.selectExpr("group", f"{n_rows} AS rows", f"{n_columns} AS columns")
    )

    def assign_tiles(df: DataFrame, row_expr: str, column_expr: str) -> DataFrame:
        tiles = df.join(grid_shapes, "group").join(lines, "line")
        tiles = tiles.selectExpr("*", f"{row_expr} AS row", f"{column_expr} AS column")
        return tiles.select(
            F.xxhash64("group", "row", "column").alias("tile"), *lines.columns
        )

    return (
        assign_tiles(seekers, "pmod(line, rows)", "explode(sequence(0, columns - 1))"),
        assign_tiles(members, "explode(sequence(0, rows - 1))", "pmod(line, columns)"),
    )


def _matched(
    seekers: DataFrame, members: DataFrame, max_edits: int | None
) -> DataFrame:
    """Return each ``line`` in ``seekers`` that is similar to an earlier member of its ``tile``."""
    # Tiles are CPU-heavy for their size, so stop Spark from coalescing partitions by byte size.
    n_partitions = get_shuffle_partitions(seekers.sparkSession)
    seekers, members = (
        df.repartition(n_partitions, "tile") for df in (seekers, members)
    )
    join_condition = f"a.tile = b.tile AND if(b.rank < a.rank, {_is_similar(members, max_edits)}, false)"
    matched = seekers.alias("a").join(
        members.alias("b"), F.expr(join_condition), "left_semi"
    )
    return store(matched.select("line"))


def _is_similar(lines: DataFrame, max_edits: int | None) -> str:
    """Return SQL testing if the sketched lines ``a`` and ``b`` are similar, cheapest checks first."""
    edits = _allowed_edits("least(a.size, b.size)", max_edits)
    return f"""CASE
        WHEN abs(a.size - b.size) > {edits} THEN false
        WHEN bit_count(a.sketch ^ b.sketch) + abs(a.size - b.size) > 4 * {edits} THEN false
        WHEN {_histogram_mismatch(lines, edits)} THEN false
        WHEN {exceeds_edits_by_affix("a.text", "b.text", "a.size - b.size", edits)} THEN false
        ELSE {within_edits("a.text", "b.text", edits)} END"""


def _verified(pairs: DataFrame, lines: DataFrame, max_edits: int | None) -> DataFrame:
    """Verify candidate pairs and return the later ``line`` of each similar pair.

    One match is enough, so each line is compared with its earliest candidate first. The remaining
    candidates are checked only if that fails, stopping at the first match.
    """
    other_lines = lines.withColumnRenamed("line", "other")
    is_similar = _is_similar(lines, max_edits)

    def with_lines(df: DataFrame) -> DataFrame:
        return df.join(lines.alias("a"), "line").join(other_lines.alias("b"), "other")

    ordered_pairs = with_lines(pairs).selectExpr(
        "if(a.rank > b.rank, line, other) AS line",
        "if(a.rank > b.rank, other, line) AS other",
        "least(a.rank, b.rank) AS earlier",
    )
    earliest_pairs = ordered_pairs.groupBy("line").agg(
        F.min_by("other", "earlier").alias("other")
    )
    initial_matches = store(with_lines(earliest_pairs).where(is_similar).select("line"))
    remaining_pairs = ordered_pairs.select("line", "other").join(
        initial_matches, "line", "left_anti"
    )
    remaining_pairs = remaining_pairs.join(
        earliest_pairs, ["line", "other"], "left_anti"
    )
    remaining_pairs = remaining_pairs.join(other_lines, "other").alias("b")
    remaining_matches = lines.alias("a").join(
        remaining_pairs, F.expr(f"a.line = b.line AND {is_similar}"), "left_semi"
    )
    return initial_matches.union(store(remaining_matches.select("line")))
