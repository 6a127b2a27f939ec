"""Learn without ground truth from labelling functions that vote 1 (positive), -1 (negative) or 0 (abstain)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7
_ACCURACY_RANGE = (0.5, 0.99)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to a probability."""
    return (1 + np.tanh(log_odds / 2)) / 2


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log odds."""
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """A label model (Dawid and Skene, 1979).

    Stores the positive class ``prevalence`` and each labelling function's accuracy, excluding abstentions.
    """

    prevalence: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(logit(self.prevalence) + votes @ logit(self.accuracies))

    def refined(
        self, votes: np.ndarray, counts: np.ndarray, prior_weight: float = 200.0
    ) -> LabelModel:
        """Run expectation-maximization on vote patterns and their counts until convergence.

        This model is both the initial estimate and a prior worth ``prior_weight`` samples, so it dominates when
        data is scarce. Accuracies are clipped to be no worse than chance, which rules out the label-flipped solution.
        """
        model, n_votes = self, counts @ np.abs(votes)
        while True:
            posterior = model.posterior(votes)
            n_correct = (counts * posterior) @ (votes > 0) + (
                counts * (1 - posterior)
            ) @ (votes < 0)
            accuracies = np.clip(
                (n_correct + prior_weight * self.accuracies) / (n_votes + prior_weight),
                *_ACCURACY_RANGE,
            )
            prevalence = (counts @ posterior + prior_weight * self.prevalence) / (
                counts.sum() + prior_weight
            )
            max_change = max(
                abs(prevalence - model.prevalence),
                np.abs(accuracies - model.accuracies).max(),
            )
            model = LabelModel(float(prevalence), accuracies)
            if max_change < _TOLERANCE:
                return model


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1.0,
    steps: int = 200,
) -> np.ndarray:
    """Fit logistic regression to soft ``targets``, with L2 regularization towards the initial weights ``prior``.

    Each row of ``features`` lists the indices of a sample's active features. Each step divides the gradient by
    an upper bound on the curvature, so it cannot overshoot.
    """
    n_active = features.shape[1]
    weights = prior.copy()
    curvature = (
        np.bincount(features.ravel(), minlength=len(prior)) * n_active / 4 + penalty
    )
    for _ in range(steps):
        errors = sigmoid(weights[features].sum(axis=1)) - targets
        gradient = np.bincount(
            features.ravel(), np.repeat(errors, n_active), len(prior)
        ) + penalty * (weights - prior)
        weights -= gradient / curvature
    return weights
