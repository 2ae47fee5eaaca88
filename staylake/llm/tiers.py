"""Pack document chunks into context windows of several sizes, without padding.

Based on Yao et al., "Hierarchical Balance Packing" (2025).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple


class Piece(NamedTuple):
    """A document chunk of ``length`` tokens at offset ``start``. Chunks sort by length."""

    length: int
    document: int
    start: int


Window = list[Piece]


def plan_steps(
    lengths: Sequence[int], tiers: Sequence[int], tokens_per_step: int
) -> Iterator[tuple[int, Sequence[Window]]]:
    """Pack documents of the given lengths and yield each training step's window size and windows.

    A step contains windows of one size totalling ``tokens_per_step`` tokens, or fewer at the end
    of a tier. Windows are batched by attention cost to balance the load across devices. Only the
    last window can be partial; it goes to the longest tier unless it exactly fills another.
    """
    longest_tier = max(tiers)
    windows_by_tier = {tier: [] for tier in sorted(tiers, reverse=True)}
    for window in _pack(lengths, list(windows_by_tier)):
        windows_by_tier.get(
            _count_tokens(window), windows_by_tier[longest_tier]
        ).append(window)
    for tier, windows in windows_by_tier.items():
        for step in batched(
            sorted(windows, key=attention_cost), max(tokens_per_step // tier, 1)
        ):
            yield tier, step


def attention_cost(window: Window) -> int:
    """Count the token pairs that attend to each other, with no attention across chunks."""
    return sum(chunk.length**2 for chunk in window)


def _pack(lengths: Sequence[int], tiers: list[int]) -> Iterator[Window]:
    """For each tier, longest first, pack the chunks too long for the next tier and fill gaps."""
    pending = sorted(
        Piece(min(tiers[0], length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, tiers[0])
    )
    for window_size, next_size in zip(tiers, [*tiers[1:], 0]):
        while pending and pending[-1].length > next_size:
            split_index = bisect_left(pending, (next_size + 1,))
            tier_chunks = pending[split_index:]
            pending = pending[:split_index]
            yield from _fill_gaps(
                _best_fit(tier_chunks, window_size), window_size, pending
            )


def _best_fit(chunks: list[Piece], window_size: int) -> list[Window]:
    """Pack sorted chunks into windows using best-fit decreasing."""
    windows, gaps = [], []
    for chunk in reversed(chunks):
        gap_index = bisect_left(gaps, (chunk.length,))
        if gap_index == len(gaps):
            gaps.append((window_size, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(gap_index)
        windows[window_index].append(chunk)
        if gap > chunk.length:
            insort(gaps, (gap - chunk.length, window_index))
    return windows


def _fill_gaps(
    windows: list[Window], window_size: int, fillers: list[Piece]
) -> Iterator[Window]:
    """Fill windows with the longest chunks in ``fillers`` that fit, splitting one if none does.

    When ``fillers`` is exhausted, the least full window is unpacked to supply more chunks.
    """
    unfilled = deque(sorted(windows, key=_count_tokens))
    while unfilled:
        window = unfilled.pop()
        gap = window_size - _count_tokens(window)
        while gap and (fillers or unfilled):
            if not fillers:
                fillers.extend(sorted(unfilled.popleft()))
            chunk = fillers.pop(max(bisect_left(fillers, (gap + 1,)) - 1, 0))
            if chunk.length > gap:
                insort(
                    fillers,
                    Piece(chunk.length - gap, chunk.document, chunk.start + gap),
                )
                chunk = chunk._replace(length=gap)
            window.append(chunk)
            gap -= chunk.length
        yield window


def _count_tokens(window: Window) -> int:
    return sum(chunk.length for chunk in window)
