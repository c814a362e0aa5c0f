"""Brute-force reference implementations of the graph and string algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def _build_adjacency(memberships: Iterable[tuple[str, object]]) -> dict[str, set[str]]:
    nodes_by_key = defaultdict(set)
    adjacency = defaultdict(set)
    for node, link_key in memberships:
        nodes_by_key[link_key].add(node)
    for nodes in nodes_by_key.values():
        for node in nodes:
            adjacency[node] |= nodes
    return adjacency


def _hops_from(start: str, adjacency: dict[str, set[str]]) -> dict[str, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def connected_components(memberships: Iterable[tuple[str, object]]) -> dict[str, str]:
    """Map each node to the smallest node ID in its connected component."""
    adjacency = _build_adjacency(memberships)
    return {node: min(_hops_from(node, adjacency)) for node in adjacency}


def find_nearest_origins(
    memberships: Iterable[tuple[str, object]], origins: Iterable[str]
) -> list[tuple[str, int, str]]:
    adjacency = _build_adjacency(memberships)
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in _hops_from(origin, adjacency).items():
            candidates_by_node[node].append((hops, origin))
    return [(node, *min(candidates)) for node, candidates in candidates_by_node.items()]
