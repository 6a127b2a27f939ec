"""A linear-chain conditional random field with two labels (Lafferty et al., 2001).

Each position has binary features, encoded as an integer bitmask, and is connected to the previous position by
one of two edge types. The score of a label sequence is the sum of the feature weights at all positions labelled 1,
plus a transition weight for each edge, determined by its type and the two adjacent labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Chains(NamedTuple):
    """A batch of labelled chains as right-padded matrices, one row per chain. ``ties`` holds the edge types."""

    features: np.ndarray
    ties: np.ndarray
    labels: np.ndarray
    is_real: np.ndarray

    @classmethod
    def of(
        cls, chains: Sequence[tuple[Sequence[int], Sequence[bool], Sequence[bool]]]
    ) -> Chains:
        """Build a padded batch from the features, edge types and labels of each chain."""
        lengths = np.array([len(chain[0]) for chain in chains])
        valid_mask = np.arange(lengths.max()) < lengths[:, None]
        matrices = np.zeros((3, *valid_mask.shape), np.int64)
        for matrix, sequences in zip(matrices, zip(*chains)):
            matrix[valid_mask] = np.concatenate(sequences)
        return cls(*matrices, valid_mask)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with per-feature ``weights`` and ``transitions`` indexed by edge type, previous label and current label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Sequence[int], edge_types: Sequence[bool]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Equal scores resolve to label 0."""
        if not features:
            return []
        unary_scores = (self._bits(np.array(features)) @ self.weights).tolist()
        transitions = self.transitions.tolist()
        score_0 = 0.0
        score_1 = unary_scores[0]
        backpointers = []
        for unary_score, edge_type in zip(unary_scores[1:], edge_types[1:]):
            (t00, t01), (t10, t11) = transitions[edge_type]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + unary_score,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def trained(self, chains: Chains, penalty: float, steps: int = 60) -> ChainCrf:
        """Fit a new model with Rprop, maximizing the label likelihood under a Gaussian prior centred on this model."""
        prior = np.r_[self.weights, self.transitions.ravel()]
        params = prior.copy()
        step_sizes = np.full(len(prior), 0.1)
        prev_signs = np.zeros(len(prior))
        for _ in range(steps):
            signs = np.sign(
                self._with(params).gradient(chains) - penalty * (params - prior)
            )
            sign_products = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_products > 0, sign_products < 0], [1.2, 0.5], 1.0),
                1.0,
            )
            prev_signs = np.where(sign_products < 0, 0, signs)
            params += step_sizes * prev_signs
        return self._with(params)

    def gradient(self, chains: Chains) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for ``weights``, then ``transitions``."""
        patterns, pattern_idx = np.unique(chains.features, return_inverse=True)
        bits = self._bits(patterns)
        unary_scores = (bits @ self.weights)[
            pattern_idx.reshape(chains.features.shape)
        ] * chains.is_real
        unary_marginals, pair_marginals = self._marginals(unary_scores, chains)

        residuals = (chains.labels - unary_marginals[..., 1]) * chains.is_real
        observed = np.eye(4)[2 * chains.labels[:, :-1] + chains.labels[:, 1:]]
        pair_residuals = observed - pair_marginals.reshape(observed.shape)
        transition_grads = [
            pair_residuals[
                chains.is_real[:, 1:] & (chains.ties[:, 1:] == edge_type)
            ].sum(axis=0)
            for edge_type in (0, 1)
        ]
        return np.concatenate(
            [
                np.bincount(pattern_idx.ravel(), residuals.ravel()) @ bits,
                *transition_grads,
            ]
        )

    def _marginals(
        self, unary_scores: np.ndarray, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the unary and pairwise label marginals using the forward-backward algorithm."""
        emissions = np.exp(unary_scores[..., None] * [0, 1])
        factors = (
            np.exp(self.transitions[chains.ties] * chains.is_real[..., None, None])
            * emissions[:, :, None, :]
        )
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for t in range(1, unary_scores.shape[1]):
            forward[:, t] = _normalize(
                np.einsum("ni,nij->nj", forward[:, t - 1], factors[:, t]), -1
            )
        for t in range(unary_scores.shape[1] - 1, 0, -1):
            backward[:, t - 1] = _normalize(
                np.einsum("nij,nj->ni", factors[:, t], backward[:, t]), -1
            )
        pair_scores = (
            forward[:, :-1, :, None] * factors[:, 1:] * backward[:, 1:, None, :]
        )
        return _normalize(forward * backward, -1), _normalize(pair_scores, (-2, -1))

    def _bits(self, features: np.ndarray) -> np.ndarray:
        return features[:, None] >> np.arange(len(self.weights)) & 1

    def _with(self, params: np.ndarray) -> ChainCrf:
        return ChainCrf(
            params[: len(self.weights)],
            params[len(self.weights) :].reshape(self.transitions.shape),
        )


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
