"""Generative model of labeling function (LF) votes, conditioned on a latent binary label.

Each LF depends on the label and on at most one other LF. These dependencies form the tree with maximum mutual
information (Chow and Liu, 1968), so correlated LFs are not double-counted. The tree and the probabilities are
estimated by expectation-maximisation (EM) from the counts of distinct vote patterns, whose number does not grow
with the corpus.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 0.01
PSEUDO_COUNT = 1.0


def _estimate_pairwise_probabilities(
    votes: np.ndarray, weights: np.ndarray, base_probs: np.ndarray
) -> np.ndarray:
    """Estimate the joint probabilities of each pair of LFs.

    Entry ``[i, a, j, b]`` is the weighted fraction of patterns with LF ``i`` in state ``a`` and ``j`` in state ``b``.
    Estimates are smoothed towards ``base_probs``, so an LF that never fires is uninformative.
    """
    n_lfs = votes.shape[1]
    states = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * n_lfs).astype(float)
    )
    counts = (states.T * weights @ states).reshape(n_lfs, 2, n_lfs, 2)
    return (counts + PSEUDO_COUNT * base_probs) / (weights.sum() + PSEUDO_COUNT)


def _mutual_information(pair_probs: np.ndarray) -> np.ndarray:
    marginal_product = pair_probs.sum(axis=3, keepdims=True) * pair_probs.sum(
        axis=1, keepdims=True
    )
    return (pair_probs * np.log(pair_probs / marginal_product)).sum(axis=(1, 3))


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree rooted at LF 0, using Prim's algorithm."""
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured model of LF votes.

    ``prior`` and ``pairs`` (see ``_estimate_pairwise_probabilities``) have one entry per label.
    """

    prior: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> Self:
        """Fit the model to the patterns in ``votes``, their ``counts`` and their ``labels`` (NaN if unlabeled).

        ``polarities`` holds the label that each LF votes for. EM is initialised by majority vote, so labels are
        optional. It stops when the log-likelihood stops improving: perfectly dependent LFs leave the likelihood
        flat, and further iterations would only make the estimates drift.
        """
        soft_labels = (1 + np.sign(votes @ (2 * polarities - 1))) / 2
        log_lik = -np.inf
        base_probs = _estimate_pairwise_probabilities(votes, counts, np.array(0.25))
        for _ in range(MAX_ITERATIONS):
            positive_probs = np.where(np.isnan(labels), soft_labels, labels)
            weights = counts * np.stack([1 - positive_probs, positive_probs])
            prior = (weights.sum(axis=1) + PSEUDO_COUNT) / (
                counts.sum() + 2 * PSEUDO_COUNT
            )
            pair_probs = np.stack(
                [
                    _estimate_pairwise_probabilities(votes, class_weights, base_probs)
                    for class_weights in weights
                ]
            )
            mutual_info = sum(
                class_prior * _mutual_information(probs)
                for class_prior, probs in zip(prior, pair_probs, strict=True)
            )
            model = cls(prior, pair_probs, _maximum_spanning_tree(mutual_info))
            masked_log_joint = np.where(
                labels == np.array([[1], [0]]), -np.inf, model._log_joint(votes)
            )
            soft_labels = model.posterior(votes)
            prev_log_lik = log_lik
            log_lik = counts @ np.logaddexp(*masked_log_joint)
            if log_lik - prev_log_lik < CONVERGENCE_TOLERANCE:
                break
        return model

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and vote pattern."""
        states = votes.astype(int)
        lf_idx = np.arange(len(self.parents))
        conditional_probs = self.pairs / self.pairs.sum(axis=2, keepdims=True)
        likelihoods = conditional_probs[
            :, lf_idx, states, self.parents, states[:, self.parents]
        ]
        likelihoods[:, :, 0] = self.pairs[:, 0, :, 0].sum(axis=2)[:, states[:, 0]]
        return np.log(likelihoods).sum(axis=2) + np.log(self.prior)[:, None]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_negative, log_positive = self._log_joint(votes)
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def _firing_rates(self) -> np.ndarray:
        return self.pairs[:, :, 1, 0].sum(axis=2)

    def accuracies(self, polarities: np.ndarray) -> np.ndarray:
        """Return each LF's estimated accuracy on the examples where it fires."""
        joint = self.prior[:, None] * self._firing_rates()
        return joint[polarities, np.arange(len(polarities))] / joint.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise LF correlations, conditioned on the label."""
        rates = self._firing_rates()
        covariance = np.tensordot(
            self.prior,
            self.pairs[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :],
            1,
        )
        stddev = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)
