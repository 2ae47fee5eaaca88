"""Bounded edit distance as Spark SQL expressions, using a banded bit-parallel algorithm.

Based on Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
"""

from __future__ import annotations

from itertools import batched

# The band has 2 * max_edits + 1 diagonals, and adding its bit vectors must fit a signed 64-bit int.
MAX_BANDED_EDITS = 30
# The sweep unrolls every diagonal in SQL, so wider bands fall back to Spark's levenshtein().
_SWEEP_EDIT_THRESHOLD = 2
# levenshtein() takes quadratic time, so long strings are first compared chunk by chunk.
_LONG_CHARS = 1000
_PIECE_CHARS = 128
_ANCHOR_CHARS = 16


def within_edits(a: str, b: str, edits: str) -> str:
    """Return SQL that tests for an edit distance of at most ``edits``, a per-row limit of any size."""
    banded_check = f"{banded_distance(a, b, _SWEEP_EDIT_THRESHOLD)} <= {edits}"
    fallback_check = f"""CASE
        WHEN length(pair[0]) > {_LONG_CHARS} AND {within_edits_by_chunks("pair[0]", "pair[1]", edits)}
        THEN true
        ELSE levenshtein(pair[0], pair[1], {edits}) >= 0 END"""
    return f"if({edits} <= {_SWEEP_EDIT_THRESHOLD}, {banded_check}, {_let('pair', _strip_common_affixes(a, b), fallback_check)})"


def exceeds_edits_by_affix(a: str, b: str, length_diff: str, edits: str) -> str:
    """Return SQL for a fast check that the distance exceeds ``edits``; false is inconclusive.

    Removing the same number of characters from the same end of both strings never increases their
    distance, so only short prefixes and suffixes are compared. ``length_diff`` is the length of
    ``a`` minus the length of ``b``.
    """
    affix_len_a, affix_len_b = (
        f"2 * {edits} + greatest({sign}({length_diff}), 0)" for sign in "+-"
    )
    checks = (
        f"""{side}({a}, {_ANCHOR_CHARS}) != {side}({b}, {_ANCHOR_CHARS})
            AND levenshtein({side}({a}, {affix_len_a}), {side}({b}, {affix_len_b}), {edits}) < 0"""
        for side in ("left", "right")
    )
    return f"({edits} <= {_PIECE_CHARS} AND ({' OR '.join(checks)}))"


def within_edits_by_chunks(a: str, b: str, edits: str) -> str:
    """Return SQL for a fast check that the distance is at most ``edits``; false is inconclusive.

    For any split of the two strings, the sum of the chunk distances is an upper bound on the full
    distance. Each chunk of ``b`` ends at the nearest offset where it realigns with ``a``.
    """
    anchor_len = _ANCHOR_CHARS
    window_len = _PIECE_CHARS + 2 * _ANCHOR_CHARS
    chunk_sizes = ", ".join(
        str(_PIECE_CHARS + n)
        for n in sorted(range(-anchor_len, anchor_len + 1), key=abs)
    )
    is_aligned = f"substr(next[1], n + 1, {anchor_len}) = substr(next[0], {_PIECE_CHARS + 1}, {anchor_len})"
    split_offset = f"coalesce(get(filter(array({chunk_sizes}), n -> {is_aligned}), 0), {_PIECE_CHARS})"
    chunk_a = f"substr(next[0], 1, {_PIECE_CHARS})"
    chunk_b = "substr(next[1], 1, cut)"
    distance = f"if({chunk_a} = {chunk_b}, 0, levenshtein({chunk_a}, {chunk_b}))"
    next_state = _let(
        "cut",
        split_offset,
        f"named_struct('at', s.at + cut, 'spent', s.spent + {distance})",
    )
    windows = f"array(substr({a}, start + 1, {window_len}), substr({b}, s.at + 1, {window_len}))"
    return f"""aggregate(
        sequence(0, length({a}), {_PIECE_CHARS}), named_struct('at', 0, 'spent', 0),
        (s, start) -> if(s.spent > {edits}, s, {_let("next", windows, next_state)}),
        s -> s.spent + greatest(0, length({b}) - s.at) <= {edits})"""


def banded_distance(a: str, b: str, max_edits: int) -> str:
    """Return SQL for the edit distance in code points; above ``max_edits``, any larger value."""
    if not 0 <= max_edits <= MAX_BANDED_EDITS:
        raise ValueError(
            f"The number of edits must be from 0 to {MAX_BANDED_EDITS}, not {max_edits}"
        )
    char_arrays = f"transform({_strip_common_affixes(a, b)}, middle -> array_remove(split(middle, ''), ''))"
    distance = _let("pair", char_arrays, _sweep_band("pair[0]", "pair[1]", max_edits))
    return (
        f"if(abs(length({a}) - length({b})) > {max_edits}, {max_edits + 1}, {distance})"
    )


def bigram_sketch(text: str) -> str:
    """Return SQL for a 64-bit sketch in which each bit is the parity of a bucket of character bigrams.

    A substitution flips at most four bits, and an insertion or deletion at most three.
    """
    bigram_bits = "transform(letters, (letter, i) -> shiftleft(1L, hash(letter, get(letters, i + 1))))"
    return _let(
        "letters",
        f"split({text}, '')",
        f"aggregate({bigram_bits}, 0L, (all, one) -> all ^ one)",
    )


def char_histogram(text: str, chars: list[bytes]) -> str:
    """Return SQL that counts each of the UTF-8 ``chars`` in a string, two counts per 64-bit word.

    Each count is encoded as a run of ones shifted through its half of the word, wrapping at 64.
    Adding or removing one occurrence therefore flips exactly one bit.
    """

    def encode_count(char: bytes, bit_offset: int) -> str:
        without_char = f"replace({text}, string(X'{char.hex()}'))"
        count = f"int((octet_length({text}) - octet_length({without_char})) div {len(char)} % 64)"
        return f"shiftleft(shiftrightunsigned(shiftleft({2**32 - 1}L, {count}), 32), {bit_offset})"

    words = (
        " | ".join(map(encode_count, char_pair, (0, 32)))
        for char_pair in batched(chars, 2)
    )
    return f"struct({', '.join(words)})"


def exceeds_edits_by_histogram(
    a: str, b: str, fields: list[str], length_diff: str, edits: str
) -> str:
    """Return SQL for a fast check that the distance exceeds ``edits``; false is inconclusive.

    ``a`` and ``b`` are nullable character histograms with the given ``fields``. An edit changes at
    most two counts, or one count and the length.
    """
    hamming_distance = " + ".join(
        f"bit_count({a}.{field} ^ {b}.{field})" for field in fields
    )
    return f"(({hamming_distance} + abs({length_diff}) > 2 * {edits}) IS TRUE)"


def common_prefix_length(a: str, b: str) -> str:
    """Return SQL for the common prefix length. For equal strings it may exceed their length."""
    candidate_len = "n + shiftleft(1, bit)"
    return f"""aggregate(sequence(int(log2(length({a}) + 1)), 0, -1), 0,
        (n, bit) -> if(substr({a}, 1, {candidate_len}) = substr({b}, 1, {candidate_len}), {candidate_len}, n))"""


def _sweep_band(row_chars: str, column_chars: str, max_edits: int) -> str:
    """Return SQL that sweeps the distance matrix by column, with one bit per diagonal of the band.

    ``up`` and ``down`` flag cells that are one more or one less than the cell above, and ``level``
    flags cells equal to their upper-left neighbour. The distance is tracked along the diagonal that
    ends in the last cell. It never decreases, so updates stop once it exceeds ``max_edits``.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    above_matrix_mask = (1 << max_edits) - 1
    length_diff = f"(size({row_chars}) - size({column_chars}))"
    initial_state = f"""named_struct('top', {-max_edits}, 'up', {band_mask - above_matrix_mask}L,
                             'down', {above_matrix_mask}L, 'distance', abs({length_diff}))"""

    match_mask = " | ".join(
        f"if(get({row_chars}, s.top + {n}) = letter, {1 << n}L, 0L)"
        for n in range(width)
    )
    diagonal_zero = _let(
        "same",
        match_mask,
        f"((((same & s.up) + s.up) ^ s.up) | same | s.down) & {band_mask}L",
    )
    horizontal_pos = "(s.down | ~(level | s.up))"
    horizontal_neg = "(level & s.up)"
    next_state = f"""named_struct(
        'top', s.top + 1,
        'up', ({horizontal_neg} | ~(shiftright(level, 1) | {horizontal_pos})) & {band_mask}L,
        'down', shiftright(level, 1) & {horizontal_pos},
        'distance', s.distance + 1 - bit_get(level, {max_edits} + {length_diff}))"""
    step = (
        f"if(s.distance > {max_edits}, s, {_let('level', diagonal_zero, next_state)})"
    )
    return f"aggregate({column_chars}, {initial_state}, (s, letter) -> {step}, s -> s.distance)"


def _strip_common_affixes(a: str, b: str) -> str:
    """Return SQL that strips the common prefix and suffix, which preserves the edit distance."""
    return _let(
        "rest",
        _strip_prefix_and_reverse(a, b),
        _strip_prefix_and_reverse("rest[0]", "rest[1]"),
    )


def _strip_prefix_and_reverse(a: str, b: str) -> str:
    """Return SQL that strips the common prefix from both strings and reverses them."""
    reversed_suffixes = (
        f"array(reverse(substr({a}, common + 1)), reverse(substr({b}, common + 1)))"
    )
    return _let("common", common_prefix_length(a, b), reversed_suffixes)


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
