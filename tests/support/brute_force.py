"""Brute-force reference implementations of the graph algorithms."""

from collections import defaultdict
from collections.abc import Iterable, Mapping


def resolve_parent_chains(parents: Mapping) -> set[tuple]:
    """Return ``(node, outcome, top ancestor, depth)`` by following each node's parent pointers."""
    results = set()
    for node in parents:
        current, visited = node, {node}
        while parents[current] in parents and parents[current] not in visited:
            current = parents[current]
            visited.add(current)
        if parents[current] in visited:
            results.add((node, "cycle", None, None))
        else:
            results.add(
                (
                    node,
                    "root" if parents[current] is None else "orphan",
                    current,
                    len(visited) - 1,
                )
            )
    return results


def all_pairs_distances(edges: Iterable[tuple]) -> set[tuple]:
    """Return ``(src, dst, distance)`` using a breadth-first search from every node."""
    successors = defaultdict(set)
    for src, dst in edges:
        if src is not None and dst is not None:
            successors[src].add(dst)
    results = set()
    for src in list(successors):
        visited, frontier, distance = set(), successors[src], 1
        while frontier:
            results |= {(src, dst, distance) for dst in frontier}
            visited |= frontier
            frontier, distance = (
                set().union(*(successors[dst] for dst in frontier)) - visited,
                distance + 1,
            )
    return results


def components(edges: Iterable[tuple]) -> set[tuple]:
    """Return ``(node, component's minimum node, component size, degree)`` using flood fill."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src is not None and dst is not None and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    results, unvisited = set(), set(neighbours)
    while unvisited:
        members, frontier = set(), {min(unvisited)}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - members
        component_id = min(members)
        results |= {
            (node, component_id, len(members), len(neighbours[node]))
            for node in members
        }
        unvisited -= members
    return results


def steps_to(edges: Iterable[tuple], targets: Iterable) -> dict:
    """Map each node that can reach a target to its shortest distance, using a reverse BFS."""
    predecessors = defaultdict(set)
    for src, dst in edges:
        predecessors[dst].add(src)
    distances, frontier, depth = {}, set(targets), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = (
            set().union(*(predecessors[dst] for dst in frontier)) - set(distances),
            depth + 1,
        )
    return distances
