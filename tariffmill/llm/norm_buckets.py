"""Top-k inner product search over sparse vectors bucketed by norm (Teflioudi et al., 2015).

Documents are processed in descending order of norm. Each query tracks its current top k, and the
k-th score is its pruning threshold. By Cauchy-Schwarz, a query can stop at the first bucket whose
norms are too small to reach that threshold. Within a bucket, per-coordinate bounds prune most
vectors and only the rest are scored. Bounds are floats with a tolerance; scores are exact integers.

All values must be positive.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from tariffmill.llm.batches import run_indices, concat_ranges, find_runs

# Well above the rounding error of a bound, so vectors exactly at the threshold are never pruned.
BOUND_TOLERANCE = 1e-7
# Coordinates are scanned until the rest can contribute at most this fraction of the threshold.
UNSCANNED_FRACTION = 0.5


class SparseVector(NamedTuple):
    """A sparse vector with distinct ``coordinates`` and their integer ``values``."""

    coordinates: np.ndarray
    values: np.ndarray


class Bucket:
    """An inverted index over one or more vectors, given as concatenated entries and ``sizes``."""

    def __init__(
        self,
        ids: np.ndarray,
        norms: np.ndarray,
        sizes: np.ndarray,
        entries: SparseVector,
    ):
        self.ids, self.lengths = ids, norms
        flat_keys = entries.coordinates.astype(np.int64) * len(ids) + run_indices(sizes)
        order = np.argsort(flat_keys)
        self._cells = flat_keys[order]
        self._values = entries.values[order].astype(np.int64)
        self._firsts, self._sizes = find_runs(entries.coordinates[order])
        self._coordinates = self._cells[self._firsts] // len(ids)
        self._peaks = np.maximum.reduceat(self._values, self._firsts)

    def survivors(self, query: SparseVector, threshold: float) -> np.ndarray:
        """Return the candidate rows whose inner product with ``query`` may reach ``threshold``.

        Partial scores are summed over the coordinates with the largest possible contribution. The
        rest are bounded by the bucket's per-coordinate maxima and by each row's residual norm.
        """
        positions, is_present = _search_sorted(self._coordinates, query.coordinates)
        positions = positions[is_present]
        weights = query.values[is_present].astype(float)
        upper_bounds = weights * self._peaks[positions]
        order = np.argsort(upper_bounds)
        n_unscanned = np.searchsorted(
            np.cumsum(upper_bounds[order]), UNSCANNED_FRACTION * threshold
        )
        unscanned = order[:n_unscanned]
        scanned = order[n_unscanned:]

        sizes = self._sizes[positions[scanned]]
        entries = concat_ranges(self._firsts[positions[scanned]], sizes)
        rows = self._cells[entries] % len(self.ids)
        values = self._values[entries].astype(float)
        partial_scores = np.bincount(
            rows, values * np.repeat(weights[scanned], sizes), len(self.ids)
        )
        residual_sq_norms = self.lengths**2 * (1 + BOUND_TOLERANCE) - np.bincount(
            rows, values**2, len(self.ids)
        )
        norm_bounds = np.linalg.norm(weights[unscanned]) * np.sqrt(residual_sq_norms)
        return np.flatnonzero(
            partial_scores + np.minimum(norm_bounds, upper_bounds[unscanned].sum())
            >= threshold
        )

    def scores(self, query: SparseVector, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner products of ``query`` with the given rows."""
        positions, is_present = _search_sorted(self._coordinates, query.coordinates)
        positions = positions[is_present]
        weights = query.values[is_present]
        sizes = self._sizes[positions]
        if len(rows) * len(positions) < sizes.sum():
            flat_keys = self._coordinates[positions, None] * len(self.ids) + rows
            entries, has_entry = _search_sorted(self._cells, flat_keys)
            return weights @ (self._values[entries] * has_entry)
        entries = concat_ranges(self._firsts[positions], sizes)
        totals = np.zeros(len(self.ids), np.int64)
        products = self._values[entries] * np.repeat(weights, sizes)
        np.add.at(totals, self._cells[entries] % len(self.ids), products)
        return totals[rows]


class TopKResults:
    """The running top ``k`` ``ids`` and ``scores`` per query, with ties broken by the smaller id.

    ``floors`` are lower bounds that ``k`` vectors elsewhere are known to reach. Lower scores are
    discarded.

    ``work`` counts the query-vector pairs that were ``offered``, that passed the bucket's norm
    check (``bounded``), and that were ``scored`` exactly.
    """

    def __init__(
        self, queries: list[SparseVector], k: int, floors: np.ndarray | int = 1
    ):
        self._queries, self._k = queries, k
        self._lengths = np.array(
            [np.linalg.norm(query.values.astype(float)) for query in queries]
        )
        self._floors = np.broadcast_to(floors, len(queries))
        self._bars = self._floors * (1 - BOUND_TOLERANCE)
        self.ids = [np.zeros(0, np.int64)] * len(queries)
        self.scores = [np.zeros(0, np.int64)] * len(queries)
        self.work = Counter()

    def offer(self, bucket: Bucket) -> bool:
        """Update the results from a bucket and return whether any query passed its norm check."""
        active_queries = np.flatnonzero(
            self._lengths * bucket.lengths.max() >= self._bars
        )
        self.work["offered"] += len(self._queries) * len(bucket.ids)
        self.work["bounded"] += len(active_queries) * len(bucket.ids)
        for query_idx in active_queries:
            query = self._queries[query_idx]
            if len(rows := bucket.survivors(query, self._bars[query_idx])):
                self.work["scored"] += len(rows)
                self._admit(query_idx, bucket.ids[rows], bucket.scores(query, rows))
        return len(active_queries) > 0

    def _admit(self, query_idx: int, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = scores >= self._floors[query_idx]
        ids = np.append(self.ids[query_idx], ids[is_eligible])
        scores = np.append(self.scores[query_idx], scores[is_eligible])
        top_idx = np.lexsort((ids, -scores))[: self._k]
        self.ids[query_idx], self.scores[query_idx] = ids[top_idx], scores[top_idx]
        if len(top_idx) == self._k:
            self._bars[query_idx] = scores[top_idx[-1]] * (1 - BOUND_TOLERANCE)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's position in ``sorted_values`` and a mask of the targets found."""
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == targets
