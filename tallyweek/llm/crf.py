"""A linear-chain conditional random field (CRF), vectorised across sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001). The tokens of all sequences
are concatenated, and each has one active feature per template. The recurrences advance every sequence by
one token per time step, so the cost per token is a few array operations and no padding is needed.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyweek.llm.arrays import lengths_to_offsets, concat_ranges
from tallyweek.llm.optimize import adam


class TimeMajorOrder:
    """A permutation that orders tokens by time step, then by descending sequence length."""

    def __init__(self, lengths: np.ndarray):
        sequence_order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        self.tokens = lengths_to_offsets(lengths)[sequence_order][
            concat_ranges(0, batch_sizes)
        ] + np.arange(len(batch_sizes)).repeat(batch_sizes)
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        self.first = slice(0, len(lengths))
        # (previous, current) slices for each time step after the first, limited to sequences still active.
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(
                step_offsets, pairwise(step_offsets[1:]), strict=False
            )
        ]


class LinearChainCRF(NamedTuple):
    """CRF weights: ``emission`` (feature, label), ``transition`` (label, next label) and ``opening`` (first label)."""

    emission: np.ndarray
    transition: np.ndarray
    opening: np.ndarray

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (tokens, labels) for ``features`` of shape (templates, tokens)."""
        scores = self.emission.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.emission.take(feature_ids, axis=0)
        return scores

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on the best path. ``lengths`` must be positive. Ties go to lower labels."""
        order = TimeMajorOrder(lengths)
        path_scores = np.ascontiguousarray(
            self.token_scores(features.take(order.tokens, axis=1)).T
        )
        path_scores[:, order.first] += self.opening[:, None]
        for prev, curr in order.steps:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + self.transition[:, :, None]
            ).max(axis=0)

        # Initialise each token with the best label for a sequence ending there, then backtrack.
        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(order.steps):
            labels[prev] = (
                path_scores[:, prev] + self.transition.take(labels[curr], axis=1)
            ).argmax(axis=0)
        token_labels = np.empty_like(labels)
        token_labels[order.tokens] = labels
        return token_labels

    def marginals(
        self, features: np.ndarray, order: TimeMajorOrder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on tokens in ``order``; return label marginals and expected transition counts."""
        scores = self.token_scores(features)
        scores[order.first] += self.opening
        exp_emission = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transition = np.exp(self.transition)
        forward = exp_emission / exp_emission.sum(axis=1, keepdims=True)
        for prev, curr in order.steps:
            unnormalized = forward[prev] @ exp_transition * exp_emission[curr]
            scale = unnormalized.sum(axis=1, keepdims=True)
            forward[curr], exp_emission[curr] = (
                unnormalized / scale,
                exp_emission[curr] / scale,
            )

        backward = np.ones_like(forward)
        pair_sums = np.zeros_like(exp_transition)
        for prev, curr in reversed(order.steps):
            weighted_backward = backward[curr] * exp_emission[curr]
            backward[prev] = weighted_backward @ exp_transition.T
            pair_sums += forward[prev].T @ weighted_backward
        return forward * backward, pair_sums * exp_transition


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    l2_penalty: float = 0.1,
    steps: int = 60,
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional likelihood of ``labels``. Unseen features get weight 0."""
    order = TimeMajorOrder(lengths)
    seen_features, features = np.unique(
        features.take(order.tokens, axis=1), return_inverse=True
    )
    one_hot_labels = np.eye(n_labels)[labels[order.tokens]]
    observed_transitions = sum(
        one_hot_labels[prev].T @ one_hot_labels[curr] for prev, curr in order.steps
    )

    def unpack_weights(weights: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            weights[: len(seen_features)], weights[len(seen_features) : -1], weights[-1]
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        label_probs, expected_transitions = unpack_weights(weights).marginals(
            features, order
        )
        errors = np.ascontiguousarray((label_probs - one_hot_labels).T)
        emission_grad = [
            sum(
                np.bincount(feature_ids, error, len(seen_features))
                for feature_ids in features
            )
            for error in errors
        ]
        grads = [
            np.transpose(emission_grad),
            expected_transitions - observed_transitions,
            errors[:, order.first].sum(axis=1),
        ]
        return np.vstack(grads) + l2_penalty * weights

    weights = adam(
        compute_gradient,
        np.zeros((len(seen_features) + n_labels + 1, n_labels)),
        steps,
        rate=0.5,
    ).astype(np.float32)
    emission = np.zeros((n_features, n_labels), np.float32)
    emission[seen_features] = weights[: len(seen_features)]
    return unpack_weights(weights)._replace(emission=emission)
