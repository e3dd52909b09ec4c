"""Weak supervision: a label model over heuristic votes, and a downstream linear classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = 1, 0, -1


@dataclass(frozen=True)
class LabelModel:
    """A model of each labelling function's accuracy (Dawid and Skene, 1979).

    `sensitivity` is the accuracy on bad items and `specificity` the accuracy on good items, both
    excluding abstentions. `prior` is the fraction of bad items.
    """

    prior: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 200
    ) -> LabelModel:
        """Estimate the accuracies by expectation-maximisation, from the votes alone.

        `votes` has one row per vote pattern, and `counts` is the number of items with each pattern.
        A weak prior and the initialisation treat a BAD vote as evidence of a bad item. This
        prevents label switching, and avoids splitting a corpus with no bad items into two classes.
        """
        voted_bad = votes == BAD
        voted_good = votes == GOOD
        voted = voted_bad | voted_good
        posterior = 1 - 0.3 ** voted_bad.sum(axis=1)
        for _ in range(max_steps):
            bad_counts = counts * posterior
            good_counts = counts * (1 - posterior)
            specificity = (good_counts @ voted_good + 9.9) / (good_counts @ voted + 10)
            sensitivity = np.maximum(
                (bad_counts @ voted_bad + 5) / (bad_counts @ voted + 10),
                1 - specificity,
            )
            model = cls(
                (bad_counts.sum() + 0.1) / (counts.sum() + 1), sensitivity, specificity
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, atol=1e-6):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the item is bad for each row of votes."""
        bad_weights = np.log(self.sensitivity / (1 - self.specificity))
        good_weights = np.log(self.specificity / (1 - self.sensitivity))
        prior_log_odds = np.log(self.prior / (1 - self.prior))
        return sigmoid(
            prior_log_odds
            + (votes == BAD) @ bad_weights
            - (votes == GOOD) @ good_weights
        )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `size` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    n_features: int,
    penalty: float = 0.3,
    steps: int = 120,
) -> np.ndarray:
    """Fit a logistic regression to soft labels with an L2 `penalty`, and return its weights.

    Uses Nesterov accelerated gradient descent. Per-weight step sizes come from a diagonal bound
    on the Hessian, so there is no learning rate to tune.
    """
    row_sums = features.times(np.ones(n_features))
    curvature = features.transposed_times(row_sums, n_features) / 4 + penalty
    weights = lookahead = np.zeros(n_features)
    for step in range(steps):
        errors = sigmoid(features.times(lookahead)) - targets
        gradient = features.transposed_times(errors, n_features) + penalty * lookahead
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
