"""Pure-Python reference implementations of graph algorithms."""

from collections.abc import Hashable, Iterable

Edges = list[tuple[Hashable, Hashable]]


def components(edges: Edges) -> set[frozenset]:
    """Return the connected components, treating edges as undirected."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, [node]) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def nearest(edges: Edges, sources: Iterable[Hashable]) -> list[tuple]:
    """Return (node, hops, nearest source) per reachable node, breaking ties by smallest source."""
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited.update(
            {node: (node, hops, source) for node, source in frontier.items()}
        )
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    return list(visited.values())
