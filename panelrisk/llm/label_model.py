"""A generative label model for noisy, correlated voters (labelling functions).

Based on A. Ratner et al., "Data Programming" (2016). Conditional on the latent label, the voters
form a dependency tree (C. Chow and C. Liu, 1968), so correlated votes are not double-counted. The
model is fitted solely on the number of texts with each vote pattern.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_SMOOTHING = 0.05
_ITERATIONS = 100


class VoterTree(NamedTuple):
    """A Chow-Liu tree modelling the distribution of votes conditional on one label.

    ``firing[v, p]`` is the probability that voter ``v`` fires given that its parent votes ``p``.
    Roots have parent -1, whose vote is always 0.
    """

    correlations: np.ndarray
    parents: np.ndarray
    firing: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, weights: np.ndarray, min_correlation: float
    ) -> "VoterTree":
        """Fit the maximum-correlation tree. ``weights`` is the text count per row of ``votes``."""
        rates = (weights @ votes + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
        scatter = ((votes - rates).T * weights) @ (votes - rates)
        scale = np.sqrt(np.diag(scatter) + _SMOOTHING)
        correlations = scatter / np.outer(scale, scale)
        parents = _maximum_spanning_forest(np.abs(correlations), min_correlation)
        parent_masks = np.stack(
            [_parent_votes(votes, parents) == vote for vote in (0, 1)]
        )
        firing_probs = (weights @ (parent_masks * votes) + rates) / (
            weights @ parent_masks + 1
        )
        return cls(correlations, parents, np.clip(firing_probs.T, 1e-12, 1 - 1e-12))

    def log_likelihood(self, votes: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each row of binary ``votes``."""
        probs = self.firing[
            np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        return np.log(np.where(votes, probs, 1 - probs)).sum(axis=1)


@dataclass(frozen=True)
class LabelModel:
    """A fitted model with the ``prior`` probability of label 1 and one dependency tree per label.

    ``accuracies[v]`` is the probability of label 1 given that voter ``v`` fires.
    """

    prior: float
    trees: tuple[VoterTree, VoterTree]
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary ``votes``."""
        log_lik_0, log_lik_1 = (tree.log_likelihood(votes) for tree in self.trees)
        return logistic(np.log(self.prior / (1 - self.prior)) + log_lik_1 - log_lik_0)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    initial_probs: np.ndarray,
    is_labelled: np.ndarray,
    min_correlation: float = 0.2,
) -> LabelModel:
    """Fit by expectation maximisation over distinct rows of ``votes``, weighted by ``counts``.

    ``initial_probs`` are the starting probabilities of label 1, and stay fixed where
    ``is_labelled`` is true. Two voters can share an edge only if their absolute correlation,
    conditional on the label, is at least ``min_correlation``.
    """
    probs = initial_probs
    for _ in range(_ITERATIONS):
        model = _maximisation_step(
            votes, np.stack([1 - probs, probs]) * counts, min_correlation
        )
        probs, previous_probs = (
            np.where(is_labelled, initial_probs, model.posterior(votes)),
            probs,
        )
        if np.allclose(probs, previous_probs, rtol=0, atol=1e-6):
            break
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _maximisation_step(
    votes: np.ndarray, label_weights: np.ndarray, min_correlation: float
) -> LabelModel:
    """Run the M-step. ``label_weights[y]`` is each row's expected text count for label ``y``."""
    totals = label_weights.sum(axis=1)
    vote_counts = label_weights @ votes
    return LabelModel(
        prior=float((totals[1] + _SMOOTHING) / (totals.sum() + 1)),
        trees=tuple(
            VoterTree.fit(votes, weights, min_correlation) for weights in label_weights
        ),
        accuracies=(vote_counts[1] + _SMOOTHING)
        / (vote_counts.sum(axis=0) + 2 * _SMOOTHING),
    )


def _maximum_spanning_forest(weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each voter's parent using Prim's algorithm, ignoring edges below ``min_weight``."""
    parents = np.full(len(weights), -1)
    best_weights = np.full(len(weights), min_weight)
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        update_mask = unvisited & (weights[node] >= best_weights)
        parents[update_mask], best_weights[update_mask] = (
            node,
            weights[node, update_mask],
        )
    return parents
