"""Binary labelling of a small graph using a minimum s-t cut."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    A positive terminal is the capacity from the source to its node, and a negative one is the
    capacity from the node to the sink. Edges are undirected ``(node, node, capacity)`` tuples. The
    maximum flow is computed using shortest augmenting paths. If there are several minimum cuts,
    the one with the smallest source side is chosen.
    """
    excess = list(terminals)
    residual = [Counter() for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            path = _find_augmenting_path(start, excess, residual, on_source_side)
            if path:
                end = path[0][1]
                flow = min(
                    excess[start], -excess[end], *(residual[u][v] for u, v in path)
                )
                excess[start] -= flow
                excess[end] += flow
                for u, v in path:
                    residual[u][v] -= flow
                    residual[v][u] += flow
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[Counter], on_source_side: list[bool]
) -> list[tuple[int, int]]:
    """Return the shortest path to a node with residual capacity to the sink, last edge first.

    If there is none, mark every visited node in ``on_source_side`` and return an empty list. No
    later augmentation can reconnect those nodes to the sink, so later searches skip them.
    """
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            path = []
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            return path
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    for node in queue:
        on_source_side[node] = True
    return []
