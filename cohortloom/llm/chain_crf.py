"""A linear-chain conditional random field (CRF) with binary labels and binary features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

Features = Sequence[Sequence[str]]
# Training sequences are split and padded to this length so they can be batched as rows of one matrix.
TRAINING_STEPS = 48


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights`` score the positive label; ``transitions[a][b]`` scores label ``b`` after ``a``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, features: Features) -> list[bool]:
        """Return the most probable label sequence using the Viterbi algorithm."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        scores = [sum(map(self.weights.get, names, repeat(0.0))) for names in features]
        if not scores:
            return []
        neg, pos, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    pos + pos_to_neg > neg + neg_to_neg,
                    pos + pos_to_pos > neg + neg_to_pos,
                )
            )
            neg, pos = (
                max(neg + neg_to_neg, pos + pos_to_neg),
                max(neg + neg_to_pos, pos + pos_to_pos) + score,
            )
        labels = [pos > neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_chain(
    examples: Iterable[tuple[Features, Sequence[bool]]],
    penalty: float = 2.0,
    iterations: int = 120,
) -> ChainModel:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with resilient backpropagation (Rprop)."""
    vocabulary: dict[str, int] = {}
    token_indices = []
    feature_indices = []
    targets = []
    for features, labels in examples:
        for names, label in zip(features, labels, strict=True):
            token_indices += [len(targets)] * len(names)
            feature_indices += [
                vocabulary.setdefault(name, len(vocabulary)) for name in sorted(names)
            ]
            targets.append(int(label))
        targets += [-1] * (-len(targets) % TRAINING_STEPS)
    token_indices = np.array(token_indices, int)
    feature_indices = np.array(feature_indices, int)
    targets = np.array(targets, int).reshape(-1, TRAINING_STEPS)
    mask = targets >= 0
    observed_pairs = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    params = np.zeros(len(vocabulary) + 4)
    step_sizes = np.full(len(vocabulary) + 4, 0.05)
    prev_sign = 0.0
    for _ in range(iterations):
        scores = np.bincount(
            token_indices, params[feature_indices], targets.size
        ).reshape(targets.shape)
        probs, expected_pairs = marginals(scores, params[-4:].reshape(2, 2), mask)
        weight_gradient = np.bincount(
            feature_indices, (targets - probs).ravel()[token_indices], len(vocabulary)
        )
        sign = np.sign(
            np.concatenate([weight_gradient, observed_pairs - expected_pairs.ravel()])
            - penalty * params
        )
        sign_changed = sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(sign_changed, 0.5, np.where(sign * prev_sign > 0, 1.2, 1)),
            1,
        )
        prev_sign = np.where(sign_changed, 0, sign)
        params += prev_sign * step_sizes
    return ChainModel(
        dict(zip(vocabulary, params.tolist(), strict=False)),
        params[-4:].reshape(2, 2).tolist(),
    )


def marginals(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded sequences; return positive-label marginals and expected transition counts."""
    emissions = (
        np.stack([np.ones(scores.shape), np.exp(np.clip(scores, -50, 50))], axis=-1)
        .transpose(1, 0, 2)
        .copy()
    )
    exp_transitions = np.exp(transitions)
    mask = mask.T[:, :, None]
    forward = emissions.copy()
    backward = np.ones(emissions.shape)
    expected_pairs = np.zeros((2, 2))
    for step in range(1, len(emissions)):
        forward[step] *= _normalize(forward[step - 1]) @ exp_transitions
    for step in range(len(emissions) - 1, 0, -1):
        message = _normalize(emissions[step] * backward[step])
        backward[step - 1] = np.where(mask[step], message @ exp_transitions.T, 1)
        normalizer = (forward[step - 1] * backward[step - 1]).sum(
            axis=-1, keepdims=True
        )
        expected_pairs += exp_transitions * (
            (forward[step - 1] * mask[step] / normalizer).T @ message
        )
    return _normalize(forward * backward)[:, :, 1].T, expected_pairs


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values[..., :1] + values[..., 1:])
