"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables: a 1D table for each binned feature and a 2D table for each
selected feature pair. The tables are fitted by cyclic gradient boosting of shallow trees. Pairs are
selected by the gain of their best tree on the residuals of the main effects
(Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for binning and boosting."""

    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 100
    pair_rounds: int = 20
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """Log-odds by bin. The table has one axis, and one array of bin edges, for each feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and one lookup table per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If either class is missing, it predicts the smoothed base rate."""
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    main_effects = _init_terms(values, 1, params.bins)
    _boost(main_effects, values, labels, log_odds, params.rounds, params.learning_rate)

    derivatives = _compute_gradients_and_hessians(labels, log_odds)
    candidates = _init_terms(values, 2, params.pair_bins)
    candidates.sort(
        key=lambda term: -_fit_best_tree(
            _build_histogram(term, term.cells(values), derivatives)
        )[0]
    )
    interactions = candidates[: params.pairs]
    _boost(
        interactions, values, labels, log_odds, params.pair_rounds, params.learning_rate
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(values: np.ndarray, order: int, num_bins: int) -> list[Term]:
    """Create a zero-initialised term for every combination of ``order`` features."""
    edges = [_compute_bin_edges(column, num_bins) for column in values.T]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile and equal-width edges so a split can fall in the gap between clusters."""
    fractions = np.arange(1, num_bins) / num_bins
    low, high = np.quantile(column, [0.005, 0.995])
    return np.unique(
        np.r_[np.quantile(column, fractions), low + (high - low) * fractions]
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic gradient boosting, updating each term's table and ``log_odds`` in place."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for _ in range(rounds):
        for term, cells in term_cells:
            _, tree = _fit_best_tree(
                _build_histogram(
                    term, cells, _compute_gradients_and_hessians(labels, log_odds)
                )
            )
            term.table[...] += learning_rate * tree
            log_odds += learning_rate * tree.take(cells)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _compute_gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per table cell and stack them along a new last axis."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_best_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a tree of depth two and return its gain and cell values.

    Interaction terms are split on both features. A pure interaction has no marginal effect in
    either feature, so their root split is chosen by the gain of the best child splits.
    """
    if histogram.ndim == 2:
        trees = [_fit_1d_tree(histogram, depth=2)]
    else:
        trees = [_fit_2d_tree(histogram), _fit_2d_tree(histogram.swapaxes(0, 1)).T]
    gains = [float((tree * histogram[..., 0]).sum()) for tree in trees]
    return max(gains), trees[int(np.argmax(gains))]


def _fit_1d_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree on one feature and return the Newton step of each bin's leaf."""
    if depth == 0 or len(histogram) == 1:
        gradient, hessian = histogram.sum(axis=0)
        return np.full(len(histogram), gradient / (hessian + LEAF_L2_PENALTY))
    children = np.split(histogram, [_find_best_split(_compute_split_gains(histogram))])
    return np.concatenate([_fit_1d_tree(child, depth - 1) for child in children])


def _fit_2d_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree that splits the root on the row axis and each child on the column axis."""
    left_sums = histogram.cumsum(axis=0)[:-1]
    gains = sum(
        _compute_split_gains(child).max(axis=1)
        for child in (left_sums, histogram.sum(axis=0) - left_sums)
    )
    children = np.split(histogram, [_find_best_split(gains)])
    return np.vstack(
        [
            np.tile(_fit_1d_tree(child.sum(axis=0), 1), (len(child), 1))
            for child in children
        ]
    )


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain of each split between adjacent bins along the second-to-last axis."""
    left_sums = histogram.cumsum(axis=-2)[..., :-1, :]
    right_sums = histogram.sum(axis=-2, keepdims=True) - left_sums
    return sum(
        child[..., 0] ** 2 / (child[..., 1] + LEAF_L2_PENALTY)
        for child in (left_sums, right_sums)
    )


def _find_best_split(gains: np.ndarray) -> int:
    """Return the best split. Empty bins cause ties, so pick the middle one for the widest margin."""
    best_indices = np.flatnonzero(gains == gains.max())
    return best_indices[len(best_indices) // 2] + 1
