"""Per-shard approximate nearest neighbour graph, built with greedy search and robust pruning.

This implements the Vamana graph (Subramanya et al., "DiskANN", 2019). Nodes are inserted in batches
whose searches are vectorised, so each search step is one array operation for the whole batch.

A *link* is a packed int64 that sorts by cosine distance (one minus cosine similarity). From high to
low bits it holds the float32 distance, the node id plus one, and a flag that a search sets once it
has expanded the node.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Number of searches per batch, and number of entry points each search starts from.
_BATCH, _STARTS = 256, 16

# Sentinel for a missing link: infinite distance, node -1, and already marked as expanded.
_NULL_LINK = np.int64(0x7F800000 << 32 | 1)


class ProximityGraph(NamedTuple):
    """Unit ``vectors``, adjacency lists (``edges``, -1 padded) and entry points (``starts``)."""

    vectors: np.ndarray
    edges: np.ndarray
    starts: np.ndarray

    def nearest(self, queries: np.ndarray, count: int, beam: int) -> np.ndarray:
        """Return the ``count`` nearest nodes found for each unit query vector, padded with -1."""
        batches = (
            queries[offset : offset + _BATCH]
            for offset in range(0, len(queries), _BATCH)
        )
        beams = (self.search(batch, max(beam, count))[0] for batch in batches)
        return np.vstack([_decode_node(links[:, :count]) for links in beams])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding each query's nearest unexpanded node until its ``beam``
        nearest are all expanded. Return links to those nodes and to every expanded node.
        """
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), np.bool_)
        seen[:, [*self.starts, -1]] = True
        beams = np.full((len(queries), beam), _NULL_LINK)
        expanded = []
        candidates = _encode_links(queries @ self.vectors[self.starts].T, self.starts)
        while True:
            beams = np.sort(np.hstack([beams, candidates]))[:, :beam]
            next_index = (beams & 1).argmin(axis=1, keepdims=True)
            current = beams[rows, next_index]
            is_active = current & 1 == 0
            if not is_active.any():
                return beams, np.hstack(expanded)
            beams[rows, next_index] |= 1
            expanded.append(np.where(is_active, current, _NULL_LINK))
            nodes = np.where(is_active, self.edges[_decode_node(current[:, 0])], -1)
            cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
            candidates = np.where(
                seen[rows, nodes], _NULL_LINK, _encode_links(cosines, nodes)
            )
            seen[rows, nodes] = True


@dataclass(frozen=True)
class RobustPruning:
    """Graph builder and its construction parameters.

    Attributes:
        degree: Maximum out-degree of a node.
        beam: Beam width of the searches that generate candidate edges.
        alpha: Pruning factor. A selected neighbour eliminates a farther candidate only if it is at
            least ``alpha`` times closer to that candidate than the node itself is.
    """

    degree: int = 32
    beam: int = 40
    alpha: float = 1.2

    def __post_init__(self):
        if min(self.degree, self.beam, self.alpha) < 1:
            raise ValueError("degree, beam and alpha must be at least 1")

    def build(self, vectors: np.ndarray) -> ProximityGraph:
        """Build a graph over distinct unit vectors. Every node is reachable from an entry point."""
        order = np.random.default_rng(0).permutation(len(vectors))
        # Spare capacity beyond the degree lets a node accumulate several edges between prunes.
        links = np.full((len(vectors), self.degree + self.degree // 2), _NULL_LINK)
        edges, n_inserted = _decode_node(links), 1
        while n_inserted < len(vectors):
            new_nodes = order[
                n_inserted : n_inserted + min(n_inserted // 4 + 1, _BATCH)
            ]
            graph = ProximityGraph(vectors, edges, order[: min(n_inserted, _STARTS)])
            new_links = self.prune(
                vectors, np.sort(graph.search(vectors[new_nodes], self.beam)[1])
            )
            links[new_nodes, : self.degree] = new_links
            changed = np.append(
                new_nodes, self._link_back(vectors, links, new_nodes, new_links)
            )
            edges[changed] = _decode_node(links[changed])
            n_inserted += len(new_nodes)

        over_degree = np.flatnonzero((links != _NULL_LINK).sum(axis=1) > self.degree)
        links[over_degree, : self.degree] = self.prune(vectors, links[over_degree])
        edges = _decode_node(links[:, : self.degree])
        return ProximityGraph(vectors, edges, _select_entry_points(edges, order))

    def prune(self, vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select up to ``degree`` links from each row of sorted, distinct candidates.

        The first pass keeps candidates closer to the node than to any neighbour already selected,
        which diversifies edge directions. The second, relaxed by ``alpha``, fills remaining slots.
        """
        pruned = np.full((len(candidates), self.degree), _NULL_LINK)
        for offset in range(0, len(candidates), _BATCH):
            links = candidates[offset : offset + _BATCH]
            links = links[:, (links != _NULL_LINK).any(axis=0)]
            points = vectors.take(_decode_node(links), axis=0)
            node_dist = _decode_distance(links).T
            pairwise_dist = 1 - points @ points.mT
            min_dist = np.full(links.shape, np.inf, np.float32)
            is_selected = np.zeros(node_dist.shape, bool)
            free_slots = np.full(len(links), self.degree)
            for factor in (1, self.alpha):
                for i in range(len(node_dist)):
                    is_diverse = (
                        factor * min_dist[:, i] > node_dist[i]
                    ) & ~is_selected[i]
                    rows = np.flatnonzero(is_diverse & (free_slots > 0))
                    is_selected[i, rows], free_slots[rows] = True, free_slots[rows] - 1
                    min_dist[rows, i:] = np.minimum(
                        min_dist[rows, i:], pairwise_dist[rows, i, i:]
                    )
            selected = np.sort(np.where(is_selected.T, links, _NULL_LINK))[
                :, : self.degree
            ]
            pruned[offset : offset + _BATCH, : selected.shape[1]] = selected
        return pruned

    def _link_back(
        self,
        vectors: np.ndarray,
        links: np.ndarray,
        new_nodes: np.ndarray,
        new_links: np.ndarray,
    ) -> np.ndarray:
        """Add reverse edges to the new nodes, prune on overflow, and return the updated nodes."""
        sources, columns = np.nonzero(new_links != _NULL_LINK)
        forward = new_links[sources, columns]
        backward = forward >> 32 << 32 | (new_nodes[sources] + 1) << 1
        order = _decode_node(forward).argsort(kind="stable")
        targets, group_starts, rows = np.unique(
            _decode_node(forward)[order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(order)) - group_starts[rows]
        incoming = np.full((len(targets), slots.max() + 1), _NULL_LINK)
        incoming[rows, slots] = backward[order]

        capacity = links.shape[1]
        merged = np.sort(np.hstack([links[targets], incoming]))
        overflows = merged[:, capacity] != _NULL_LINK
        merged[overflows, : self.degree] = self.prune(vectors, merged[overflows])
        merged[overflows, self.degree :] = _NULL_LINK
        links[targets] = merged[:, :capacity]
        return targets


def _select_entry_points(edges: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the first nodes inserted, plus extra entry points until every node is reachable."""
    is_reached = np.append(np.zeros(len(edges), np.bool_), True)
    entry_points, frontier = [], order[:_STARTS]
    while len(frontier):
        entry_points += frontier.tolist()
        while len(frontier):
            is_reached[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~is_reached[neighbours]]
        frontier = np.flatnonzero(~is_reached)[:1]
    return np.array(entry_points, np.int32)


def _encode_links(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distances = np.maximum(1 - cosines, 0, dtype=np.float32)
    return distances.view(np.int32).astype(np.int64) << 32 | (nodes + 1) << 1


def _decode_node(links: np.ndarray) -> np.ndarray:
    return (links.astype(np.int32) >> 1) - 1


def _decode_distance(links: np.ndarray) -> np.ndarray:
    return (links >> 32).astype(np.int32).view(np.float32)
