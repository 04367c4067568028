"""A factorization machine (Rendle, 2010) that classifies texts by their bags of hashed terms.

A bag's log-odds are the sum of a bias, a weight per term, and the inner product of the factors of
each pair of terms, all scaled by the term values. These pairwise interactions capture terms that
are only predictive together. They are summed in linear time, as ``(|sum(xv)|^2 - sum(|xv|^2)) / 2``.

A text has one bag per window, and is scored by max pooling: only its highest-scoring window, the
*witness*, counts. Weights and factors are sparse, so having many windows adds little noise.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tariffmill.llm.batches import run_indices, find_runs, run_start_offsets

# Full passes over the bags process about this many terms at a time, to bound temporary arrays.
ENTRIES_PER_CHUNK = 1 << 18
ROWS_PER_MATMUL = 2048


class Bags(NamedTuple):
    """Sparse bags in a CSR-like layout: each bag's distinct ``terms``, their ``values``, and its size."""

    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable["Bags"]) -> "Bags":
        """Concatenate one or more chunks of bags."""
        return cls(*map(np.concatenate, zip(*chunks)))

    def parts(self) -> Iterator["Bags"]:
        """Yield chunks of consecutive bags with about ``ENTRIES_PER_CHUNK`` entries each."""
        starts = run_start_offsets(self.sizes)
        for first_bag, n_bags in zip(*find_runs(starts // ENTRIES_PER_CHUNK)):
            sizes = self.sizes[first_bag : first_bag + n_bags]
            entries = slice(starts[first_bag], starts[first_bag] + sizes.sum())
            yield Bags(self.terms[entries], self.values[entries], sizes)

    def indexed_by(self, vocabulary: np.ndarray) -> "Bags":
        """Map terms to their indices in a sorted vocabulary, dropping out-of-vocabulary terms."""
        indices = np.searchsorted(vocabulary, self.terms)
        is_known = indices < len(vocabulary)
        is_known[is_known] = vocabulary[indices[is_known]] == self.terms[is_known]
        sizes = self.totals(is_known.astype(np.int32))
        return Bags(indices[is_known].astype(np.int32), self.values[is_known], sizes)

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which is aligned with ``terms``, within each bag."""
        sums = np.zeros(len(self.sizes), entry_values.dtype)
        has_terms = self.sizes > 0
        sums[has_terms] = np.add.reduceat(
            entry_values, run_start_offsets(self.sizes)[has_terms]
        )
        return sums

    def inverted(self) -> tuple[np.ndarray, "Bags"]:
        """Build an inverted index: the sorted terms, and a posting list of bag indices for each."""
        order = np.argsort(self.terms, kind="stable").astype(np.int32)
        starts, posting_sizes = find_runs(self.terms[order])
        bag_indices = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)[
            order
        ]
        return self.terms[order[starts]], Bags(
            bag_indices, self.values[order], posting_sizes
        )


class WindowFeatures(NamedTuple):
    """The ``bags`` of all windows in a batch of texts, and the window ``counts`` (at least 1) per text."""

    bags: Bags
    counts: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are in nats over the whole training set.

    Training converges when an epoch reduces the loss by less than the fraction ``tolerance``. Each
    factor is initialized from the best pair among ``seed_terms`` terms, and can then extend to any
    other term. The fitted odds are multiplied by ``miss_cost``, the cost of a false negative
    relative to a false positive.
    """

    n_factors: int = 8
    weight_penalty: float = 0.3
    factor_penalty: float = 5.0
    miss_cost: float = 3.0
    tolerance: float = 0.002
    seed_terms: int = 1024
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model parameters: sorted term hashes, a bias, term weights, and a factor-by-term matrix."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: WindowFeatures) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        log_odds = self.log_odds(features.bags.indexed_by(self.vocabulary))
        return _sigmoid(
            np.maximum.reduceat(log_odds, run_start_offsets(features.counts))
        )

    def log_odds(self, indexed_bags: Bags) -> np.ndarray:
        """Compute the log-odds of bags whose terms are vocabulary indices."""
        log_odds = self.bias + indexed_bags.totals(
            self.weights[indexed_bags.terms] * indexed_bags.values
        )
        for factor in self.factors:
            scaled = factor[indexed_bags.terms] * indexed_bags.values
            log_odds += (
                indexed_bags.totals(scaled) ** 2 - indexed_bags.totals(scaled**2)
            ) / 2
        return log_odds

    def pruned(self) -> "FactorizationMachine":
        """Return an equivalent model without the terms whose weight and factors are all zero."""
        is_active = (self.weights != 0) | self.factors.any(axis=0)
        return FactorizationMachine(
            self.vocabulary[is_active],
            self.bias,
            self.weights[is_active],
            self.factors[:, is_active],
        )


def fit(
    features: WindowFeatures, labels: np.ndarray, training: TrainingConfig
) -> FactorizationMachine:
    """Fit a model by minimizing the logistic loss of the witnesses, in full epochs until convergence.

    The linear weights are fitted first. Factors are then added one at a time while some pair of
    terms explains the residuals better than chance. Any term in at least two texts can be learned.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    vocabulary, postings = features.bags.inverted()
    factors = np.zeros((0, len(vocabulary)))
    bias = float(np.log(base_rate / (1 - base_rate)))
    model = FactorizationMachine(vocabulary, bias, np.zeros(len(vocabulary)), factors)
    if len(vocabulary):
        optimizer = _CoordinateDescent(
            model, postings, features.counts, labels, training
        )
        optimizer.settle()
        while len(model.factors) < training.n_factors and optimizer.add_factor():
            optimizer.settle()
    model.bias += float(np.log(training.miss_cost))
    return model


class _CoordinateDescent:
    """Coordinate descent with elastic net regularization. Log-odds are linear in each parameter.

    The more strongly a term is associated with label 1, the lower the penalty on its weight.
    """

    def __init__(
        self,
        model: FactorizationMachine,
        postings: Bags,
        n_windows: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig,
    ):
        self._machine = model
        self._holders = postings
        self._training = training
        self._bounds = np.append(0, np.cumsum(postings.sizes))
        self._texts = run_indices(n_windows)
        self._last_windows = np.cumsum(n_windows) - 1
        self._labels = labels[self._texts]
        self._log_odds = np.full(len(self._texts), model.bias)
        self._factor_sums: list[np.ndarray] = []
        # Witness tie-breaker: on equal log-odds, prefer the window most associated with label 1.
        self._suspicion = np.zeros(len(self._texts))
        log_odds_ratios = np.concatenate(
            [self._leanings(chunk) for chunk in postings.parts()]
        )
        self._is_shared = log_odds_ratios > 0
        self._weight_penalties = (
            training.weight_penalty / np.maximum(log_odds_ratios, 1e-3) ** 2
        )
        self._choose_witnesses()

    def settle(self) -> None:
        """Update all parameters in turn until the loss converges."""
        model = self._machine
        previous_loss = np.inf
        loss = self._loss()
        factor_penalties = np.broadcast_to(
            self._training.factor_penalty, model.weights.shape
        )
        while loss < previous_loss * (1 - self._training.tolerance):
            for factor, sums in zip(model.factors, self._factor_sums):
                self._sweep(factor, factor_penalties, sums)
            self._sweep(model.weights, self._weight_penalties, sums=None)
            all_windows = np.arange(len(self._texts))
            model.bias += self._step(
                model.bias, all_windows, np.ones(len(all_windows)), 0.0
            )
            self._choose_witnesses()
            previous_loss, loss = loss, self._loss()

    def add_factor(self) -> bool:
        """Seed a factor from the term pair most tied to false negatives; return False if not significant."""
        residuals = -self._errors()
        seed_scores = self._by_term(np.maximum(residuals, 0)) * self._is_shared
        seed_scores[self._machine.weights != 0] += seed_scores.max()
        terms = np.argsort(-seed_scores, kind="stable")[: self._training.seed_terms]
        incidence = np.zeros((len(terms), len(self._last_windows)), bool)
        for row, term in zip(incidence, terms):
            windows = self._column(term)[0]
            row[self._texts[windows[self._is_witness[windows]]]] = True

        residual_sums, variance = np.zeros((2, len(terms), len(terms)), np.float32)
        residuals = residuals[self._is_witness].astype(np.float32)
        for start in range(0, len(residuals), ROWS_PER_MATMUL):
            chunk = slice(start, start + ROWS_PER_MATMUL)
            weighted = incidence[:, chunk] * residuals[chunk]
            residual_sums += weighted @ incidence[:, chunk].T.astype(np.float32)
            variance += weighted @ weighted.T
        z_scores = np.triu(residual_sums / np.sqrt(variance + 1), 1)
        if z_scores.max() <= 2 * np.sqrt(np.log(len(terms))):
            return False

        row = np.zeros(len(self._machine.weights))
        sums = np.zeros(len(self._texts))
        for term in terms[list(np.unravel_index(z_scores.argmax(), z_scores.shape))]:
            windows, values = self._column(term)
            row[term] = 1
            self._log_odds[windows] += values * sums[windows]
            sums[windows] += values
        self._machine.factors = np.vstack([self._machine.factors, row])
        self._factor_sums.append(sums)
        self._choose_witnesses()
        return True

    def _leanings(self, postings: Bags) -> np.ndarray:
        """Return each term's smoothed log-odds ratio, floored at 1e-3, or 0 if it is in only one text."""
        terms = run_indices(postings.sizes)
        starts, _ = find_runs(terms, self._texts[postings.terms])
        max_values = np.maximum.reduceat(postings.values, starts)
        labels = self._labels[postings.terms]
        base_rate = _sigmoid(self._machine.bias)
        positives, negatives = (
            np.bincount(terms[starts], max_values * (labels[starts] == y))
            for y in (1, 0)
        )
        log_odds_ratios = np.maximum(
            np.log(
                (positives + base_rate)
                / base_rate
                * (1 - base_rate)
                / (negatives + 1 - base_rate)
            ),
            1e-3,
        )
        log_odds_ratios *= np.bincount(terms[starts]) > 1
        self._suspicion += np.bincount(
            postings.terms, log_odds_ratios[terms] ** 4, len(self._texts)
        )
        return log_odds_ratios

    def _choose_witnesses(self) -> None:
        order = np.lexsort((self._suspicion, self._log_odds, self._texts))
        self._is_witness = np.zeros(len(order), bool)
        self._is_witness[order[self._last_windows]] = True

    def _sweep(
        self, coefficients: np.ndarray, penalties: np.ndarray, sums: np.ndarray | None
    ) -> None:
        """Update the weights, or one factor given its ``sums``, for all terms in the active set.

        A limited number of inactive terms are also tried, largest gradient-to-penalty ratio first.
        """
        errors = self._errors()
        active = np.flatnonzero(coefficients)
        gradient_ratios = (
            np.abs(self._by_term(errors if sums is None else errors * sums)) / penalties
        )
        candidates = np.flatnonzero(
            (gradient_ratios > 1) & self._is_shared & (coefficients == 0)
        )
        top_candidates = candidates[
            np.argsort(-gradient_ratios[candidates], kind="stable")
        ][: len(active) // 2 + 4]
        for term in np.append(top_candidates, active):
            windows, values = self._column(term)
            slopes = (
                values
                if sums is None
                else values * (sums[windows] - coefficients[term] * values)
            )
            step = self._step(coefficients[term], windows, slopes, penalties[term])
            coefficients[term] += step
            if sums is not None:
                sums[windows] += step * values

    def _step(
        self, value: float, windows: np.ndarray, slopes: np.ndarray, penalty: float
    ) -> float:
        """Return a proximal Newton step for one parameter, and apply it to the log-odds of ``windows``."""
        probabilities = _sigmoid(self._log_odds[windows])
        witness_slopes = slopes * self._is_witness[windows]
        curvature = (probabilities * (1 - probabilities)) @ witness_slopes**2 + 1e-3
        scaled_target = (
            value * curvature - (probabilities - self._labels[windows]) @ witness_slopes
        )
        new_value = (
            np.sign(scaled_target)
            * max(abs(scaled_target) - penalty, 0)
            / (curvature + penalty)
        )
        step = float(np.clip(new_value - value, -1, 1))
        self._log_odds[windows] += step * slopes
        return step

    def _loss(self) -> float:
        """Return the regularized loss plus one nat, so that even a perfect fit converges."""

        def elastic_net(values: np.ndarray) -> np.ndarray:
            return np.abs(values) + values**2 / 2

        margins = (self._log_odds * (2 * self._labels - 1))[self._is_witness]
        penalty = self._weight_penalties @ elastic_net(self._machine.weights)
        penalty += (
            self._training.factor_penalty * elastic_net(self._machine.factors).sum()
        )
        return 1 + np.logaddexp(0, -margins).sum() + penalty

    def _errors(self) -> np.ndarray:
        return (_sigmoid(self._log_odds) - self._labels) * self._is_witness

    def _column(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(*self._bounds[term : term + 2])
        return self._holders.terms[entries], self._holders.values[entries].astype(float)

    def _by_term(self, window_weights: np.ndarray) -> np.ndarray:
        """Sum each term's values over all windows, weighted by ``window_weights``."""
        chunks = self._holders.parts()
        return np.concatenate(
            [
                chunk.totals(window_weights[chunk.terms] * chunk.values)
                for chunk in chunks
            ]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
