"""A linear support vector machine for sparse feature vectors."""

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]


def fit_svm(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    num_features: int,
    cost: float = 4.0,
    epochs: int = 20,
) -> np.ndarray:
    """Fit a binary linear SVM on rows labelled 1 or -1 and return its weights, with the bias last.

    Minimizes the squared hinge loss with ``epochs`` passes of dual coordinate descent (Hsieh et al., 2008).
    Each row is a tuple of feature indices and values. Both classes are weighted equally, regardless of size.
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    ridge = class_sizes / (cost * len(rows))
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = (
                labels[i] * (weights[indices] @ values + bias) - 1 + ridge[i] * duals[i]
            )
            step = max(-duals[i], -gradient / (values @ values + 1 + ridge[i]))
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                bias += step * labels[i]
    return np.append(weights, bias)
