"""A robust-pruned proximity graph (Subramanya et al., 2019) over the vectors of one shard.

Inner product similarity ranks both the search beam and a node's candidate neighbours. Pruning
depends only on edge direction, so it uses distances between unit vectors and ignores norms. Search
and pruning are vectorized over batches of points, with one matrix row per point.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from tariffmill.llm.batches import run_indices, concat_ranges, find_runs

NO_NODE = -1
POINTS_PER_BATCH = 128


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each node keeps up to ``degree`` edges from the candidates found by a search of width ``beam``.
    A candidate is pruned if a selected neighbour is ``relaxation`` times closer to it than the node.
    """

    degree: int = 32
    beam: int = 48
    relaxation: float = 1.2
    n_entries: int = 32
    seed: int = 0


class Graph(NamedTuple):
    """A graph of ``points``, with ``edges`` padded by :data:`NO_NODE` and search ``entries``."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes and all expanded nodes for each query, both padded.

        Each step expands the best unexpanded node in the beam, until none remain.
        """
        padding = np.full(max(beam - len(self.entries), 0), NO_NODE)
        start_nodes = np.tile(np.append(self.entries, padding), (len(queries), 1))
        scores = np.where(
            start_nodes != NO_NODE, queries @ self.points[start_nodes[0]].T, -np.inf
        )
        scores, nodes = _select_top_k(beam, scores, start_nodes)
        is_open = nodes != NO_NODE
        # Column 0 is reserved for NO_NODE.
        is_visited = np.zeros((len(queries), len(self.points) + 1), bool)
        is_visited[:, np.append(self.entries, NO_NODE) + 1] = True
        expanded = []
        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            best_idx = np.where(is_open[rows], scores[rows], -np.inf).argmax(axis=1)
            is_open[rows, best_idx] = False
            expanded.append(np.full(len(queries), NO_NODE))
            expanded[-1][rows] = nodes[rows, best_idx]
            neighbours = self.edges.take(nodes[rows, best_idx], axis=0)
            flat_idx = neighbours + (rows[:, None] * is_visited.shape[1] + 1)
            is_new = ~is_visited.take(flat_idx)
            is_visited.ravel()[flat_idx] = True
            neighbour_scores = (
                self.points.take(neighbours, axis=0) @ queries[rows, :, None]
            )[:, :, 0]
            scores[rows], nodes[rows], is_open[rows] = _select_top_k(
                beam,
                np.hstack([scores[rows], np.where(is_new, neighbour_scores, -np.inf)]),
                np.hstack([nodes[rows], np.where(is_new, neighbours, NO_NODE)]),
                np.hstack([is_open[rows], is_new]),
            )
        return nodes, np.stack(expanded, axis=1)


def build_graph(vectors: np.ndarray, building: GraphConfig) -> Graph:
    """Build a graph by batched random-order insertion. Every node is reachable from an entry."""
    order = np.random.default_rng(building.seed).permutation(len(vectors))
    # Extra capacity lets reverse edges accumulate, to avoid re-pruning a node for each one.
    edges = np.full((len(vectors), building.degree * 3 // 2), NO_NODE, np.int32)
    scaled = vectors / np.abs(vectors).max()
    # Edges only guide the search, so single precision is enough to select them.
    points = scaled.astype(np.float32)
    directions = _l2_normalize(scaled).astype(np.float32)
    n_inserted = 1
    while n_inserted < len(order):
        graph = Graph(points, edges, order[: min(n_inserted, building.n_entries)])
        nodes = order[
            n_inserted : n_inserted + min(n_inserted // 8 + 1, POINTS_PER_BATCH)
        ]
        _, candidates = graph.search(points[nodes], building.beam)
        prune = partial(_prune_edges, graph, directions, building)
        prune(nodes, candidates)
        _add_reverse_edges(graph, nodes, prune)
        n_inserted += len(nodes)
    # Vectors with the largest norms are the most likely results for any query.
    top_norm_nodes = np.argsort(-np.linalg.norm(scaled, axis=1), kind="stable")[
        : building.n_entries
    ]
    entries = np.union1d(order[: building.n_entries], top_norm_nodes)
    return Graph(
        vectors, edges, np.union1d(entries, _find_unreachable_nodes(edges, entries))
    )


def _select_top_k(
    k: int, scores: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Select each row's top ``k`` ``scores`` and the matching elements of ``aligned_arrays``."""
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    flat_idx = columns + np.arange(len(scores))[:, None] * scores.shape[1]
    return [matrix.ravel()[flat_idx] for matrix in (scores, *aligned_arrays)]


def _prune_edges(
    graph: Graph,
    directions: np.ndarray,
    building: GraphConfig,
    nodes: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Replace each node's edges with a diverse subset of its candidates, nearest first.

    A candidate's *occlusion factor* is its distance to the node divided by its distance to the
    closest selected neighbour. Unoccluded candidates (factor below 1) take priority over those
    within the relaxation, so a dense cluster keeps its edges to the rest of the graph.
    """
    scores = (graph.points.take(candidates, axis=0) @ graph.points[nodes, :, None])[
        :, :, 0
    ]
    candidates = np.take_along_axis(candidates, np.argsort(-scores, axis=1), axis=1)
    unit_vectors = directions.take(candidates, axis=0)
    rows = np.arange(len(nodes))
    distances = _unit_sphere_distances(
        (unit_vectors @ directions[nodes, :, None])[:, :, 0]
    )
    pairwise_cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1).copy()
    occlusion = np.where(candidates == NO_NODE, np.inf, 0.0).astype(np.float32)
    graph.edges[nodes] = NO_NODE
    for slot in range(building.degree):
        is_eligible = occlusion < building.relaxation
        best_idx = (is_eligible.astype(np.int8) + (occlusion < 1)).argmax(axis=1)
        graph.edges[nodes, slot] = np.where(
            is_eligible[rows, best_idx], candidates[rows, best_idx], NO_NODE
        )
        occlusion = np.maximum(
            occlusion,
            distances / _unit_sphere_distances(pairwise_cosines[rows, best_idx]),
        )
        occlusion[rows, best_idx] = np.inf


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("...i,...i", points, points))
    return points / np.maximum(norms, np.finfo(float).tiny)[..., None]


def _unit_sphere_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to distances between unit vectors: at most 2, and clamped above 0."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-30))


def _add_reverse_edges(
    graph: Graph, nodes: np.ndarray, prune: Callable[[np.ndarray, np.ndarray], None]
) -> None:
    """Add reverse edges to the new nodes, and prune neighbours that exceed their edge capacity."""
    rows, slots = np.nonzero(graph.edges[nodes] != NO_NODE)
    sources = nodes[rows]
    destinations = graph.edges[nodes[rows], slots]
    order = np.argsort(destinations, kind="stable")
    run_starts, counts = find_runs(destinations[order])
    neighbours = destinations[order][run_starts]
    capacity = graph.edges.shape[1]
    degrees = (graph.edges[neighbours] != NO_NODE).sum(axis=1)
    padded_edges = np.pad(
        graph.edges[neighbours], ((0, 0), (0, counts.max())), constant_values=NO_NODE
    )
    padded_edges[run_indices(counts), concat_ranges(degrees, counts)] = sources[order]
    graph.edges[neighbours] = padded_edges[:, :capacity]
    over_capacity = np.flatnonzero(degrees + counts > capacity)
    for start in range(0, len(over_capacity), POINTS_PER_BATCH):
        batch = over_capacity[start : start + POINTS_PER_BATCH]
        prune(neighbours[batch], padded_edges[batch])


def _find_unreachable_nodes(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    is_visited = np.zeros(len(edges) + 1, bool)
    is_visited[NO_NODE] = True
    frontier = entries
    while len(frontier):
        is_visited[frontier] = True
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[~is_visited[neighbours]]
    return np.flatnonzero(~is_visited)
