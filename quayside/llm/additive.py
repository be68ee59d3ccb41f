"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are binned, and the log-odds are a sum of lookup table entries: one table per feature and one per selected
feature pair. Cyclic gradient boosting updates each table in turn with a shallow tree fitted on that table's bins.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian to shrink the updates of leaves with few samples.
_L2_REGULARISATION = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint of two adjacent distinct values."""
    unique_values = np.unique(values)
    lower_indices = np.searchsorted(
        unique_values, np.quantile(values, np.arange(n_bins) / n_bins, method="lower")
    )
    lower_indices = np.unique(lower_indices[lower_indices + 1 < len(unique_values)])
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _fit_feature_tree(
    gradients: np.ndarray, hessians: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a single-feature tree with at most ``2 ** depth`` leaves and return the Newton step for each bin."""
    if depth == 0 or len(gradients) == 1:
        return np.full(
            len(gradients), gradients.sum() / (hessians.sum() + _L2_REGULARISATION)
        )
    cum_grad = gradients.cumsum()
    cum_hess = hessians.cumsum()
    gains = cum_grad**2 / (cum_hess + _L2_REGULARISATION) + (
        cum_grad[-1] - cum_grad
    ) ** 2 / (cum_hess[-1] - cum_hess + _L2_REGULARISATION)
    split = gains[:-1].argmax() + 1
    children = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_feature_tree(gradients[child], hessians[child], depth - 1)
            for child in children
        ]
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for a split after each cell."""
    top_left = histogram.cumsum(0).cumsum(1)
    top, left = top_left[:, -1:], top_left[-1:, :]
    return np.array(
        [
            [top_left, top - top_left],
            [left - top_left, top_left[-1, -1] - top - left + top_left],
        ]
    )


def _fit_interaction_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features and return its gain and per-cell Newton steps."""
    gradient_sums = _quadrant_sums(gradients)
    steps = gradient_sums / (_quadrant_sums(hessians) + _L2_REGULARISATION)
    gains = (gradient_sums * steps).sum((0, 1))
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gains.shape)
    return (
        gains[split_row, split_col],
        steps[
            (rows > split_row).astype(int),
            (cols > split_col).astype(int),
            split_row,
            split_col,
        ],
    )


@dataclass(frozen=True)
class Term:
    """A log-odds lookup ``table`` for one or two ``features``, with bin edges given by ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> Term:
        """Create a term with a zero-initialised table."""
        bin_edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, feature_matrix[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histograms(
        self, cell_indices: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
    ) -> list[np.ndarray]:
        """Return the per-cell gradient and negated Hessian of the log-likelihood."""
        weights = labels - probabilities, probabilities * (1 - probabilities)
        return [
            np.bincount(cell_indices, weight, self.table.size).reshape(self.table.shape)
            for weight in weights
        ]


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the ``intercept`` plus one entry from each term's table."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        contributions = (
            term.table.take(term.cells(feature_matrix)) for term in self.terms
        )
        return _sigmoid(
            sum(contributions, np.full(len(feature_matrix), self.intercept))
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialise the model to named arrays."""
        arrays = {
            "intercept": np.array(self.intercept),
            "n_terms": np.array(len(self.terms)),
        }
        for index, term in enumerate(self.terms):
            arrays |= {
                f"features_{index}": np.array(term.features),
                f"table_{index}": term.table,
            }
            arrays |= {
                f"cuts_{index}_{feature}": edges
                for feature, edges in zip(term.features, term.cuts)
            }
        return arrays

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> AdditiveModel:
        """Deserialise a model from the output of :meth:`to_arrays`."""

        def load_term(index: int) -> Term:
            features = tuple(arrays[f"features_{index}"].tolist())
            return Term(
                features,
                tuple(arrays[f"cuts_{index}_{feature}"] for feature in features),
                arrays[f"table_{index}"],
            )

        return cls(
            float(arrays["intercept"]), tuple(map(load_term, range(arrays["n_terms"])))
        )


@dataclass(frozen=True)
class BoostingTrainer:
    """Fits an :class:`AdditiveModel`: all main effects first, then the top ``n_pairs`` interactions."""

    n_cycles: int = 60
    learning_rate: float = 0.03
    n_bins: int = 128
    n_pairs: int = 8
    n_pair_bins: int = 16

    def fit(self, feature_matrix: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit 0/1 labels. If either class is missing, the model predicts ``(positives + 1) / (rows + 2)``."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return AdditiveModel(intercept, ())
        features = range(feature_matrix.shape[1])
        log_odds = np.full(len(labels), intercept)
        fine_edges, coarse_edges = (
            [_quantile_bin_edges(values, n_bins) for values in feature_matrix.T]
            for n_bins in (self.n_bins, self.n_pair_bins)
        )

        main_effects = [Term.blank((feature,), fine_edges) for feature in features]
        self._boost(main_effects, feature_matrix, labels, log_odds)
        probabilities = _sigmoid(log_odds)

        def interaction_gain(term: Term) -> float:
            return _fit_interaction_tree(
                *term.histograms(term.cells(feature_matrix), labels, probabilities)
            )[0]

        interactions = sorted(
            (Term.blank(pair, coarse_edges) for pair in combinations(features, 2)),
            key=interaction_gain,
            reverse=True,
        )
        self._boost(interactions[: self.n_pairs], feature_matrix, labels, log_odds)
        return AdditiveModel(intercept, (*main_effects, *interactions[: self.n_pairs]))

    def _boost(
        self,
        terms: list[Term],
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Run the boosting cycles, updating the terms' tables and ``log_odds`` in place."""
        binned_terms = [(term, term.cells(feature_matrix)) for term in terms]
        for term, cell_indices in binned_terms * self.n_cycles:
            histograms = term.histograms(cell_indices, labels, _sigmoid(log_odds))
            steps = (
                _fit_feature_tree(*histograms)
                if len(term.features) == 1
                else _fit_interaction_tree(*histograms)[1]
            )
            term.table[...] += self.learning_rate * steps
            log_odds += self.learning_rate * steps.take(cell_indices)
