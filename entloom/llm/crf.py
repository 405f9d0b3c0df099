"""A linear-chain conditional random field (CRF) with two tags: outside a span (0) and inside a span (1)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from entloom.llm.ragged import Ragged

SLOT_BITS = 21
_MAX_SCORE = 40


@dataclass(frozen=True)
class Crf:
    """A binary CRF with one tag-1 weight per hashed token feature and a ``transitions[prev_tag, tag]`` matrix.

    Every sequence starts from an implicit tag 0. Features are passed as a :class:`Ragged` of texts whose
    values contain one row of feature slots per token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Ragged, np.ndarray]],
        min_updates: int = 500,
        learning_rate: float = 1.0,
        l2: float = 0.002,
    ) -> Crf:
        """Maximise the L2-regularised conditional likelihood of the given tags with mini-batch AdaGrad.

        Runs full epochs until at least ``min_updates`` updates are made, so smaller samples get more epochs.
        """
        num_positive = sum(tags.sum() for _, tags in batches)
        num_tokens = sum(len(tags) for _, tags in batches)
        prior = (
            np.log(num_positive / (num_tokens - num_positive + 1))
            if num_positive
            else -_MAX_SCORE
        )
        model = cls(
            np.zeros(1 << SLOT_BITS, np.float32), np.array([[0.0, prior], [0.0, prior]])
        )
        grad_sq_sums = np.ones_like(model.weights)
        transition_grad_sq_sums = np.full((2, 2), 100.0)
        batch_slots = (
            np.unique(features.values.ravel(), return_inverse=True)
            for features, _ in batches
        )
        batch_slots = [
            (active_slots, inverse.astype(np.min_scalar_type(len(active_slots))))
            for active_slots, inverse in batch_slots
        ]
        rng = np.random.default_rng(0)
        for _ in range(0, min_updates, max(len(batches), 1)):
            for index in rng.permutation(len(batches)):
                (features, tags), (active_slots, inverse) = (
                    batches[index],
                    batch_slots[index],
                )
                residuals = model._expected_pairs(features) - _observed_transitions(
                    features.holding(tags)
                )
                errors = np.repeat(
                    residuals[:, 1].sum(axis=0), features.values.shape[1]
                )
                weights = model.weights.take(active_slots)
                gradient = np.bincount(inverse, errors) + l2 * weights
                grad_sq_sums[active_slots] = new_sq_sums = (
                    grad_sq_sums.take(active_slots) + gradient**2
                )
                model.weights[active_slots] = (
                    weights - learning_rate * gradient / np.sqrt(new_sq_sums)
                )
                transition_grad_sq_sums += residuals.sum(axis=2) ** 2
                model.transitions[:] -= (
                    learning_rate
                    * residuals.sum(axis=2)
                    / np.sqrt(transition_grad_sq_sums)
                )
        return model

    def marginals(self, features: Ragged) -> Ragged:
        """Return each token's probability of being inside a span, using the forward-backward algorithm."""
        if not len(features.values):
            return features.holding(np.zeros(0))
        potentials = self._steps(features)
        unnormalised = _forward(potentials) * _backward(potentials)
        return features.holding(unnormalised[1] / (unnormalised[0] + unnormalised[1]))

    def _steps(self, features: Ragged) -> np.ndarray:
        """Return potentials indexed by ``[prev_tag, tag, token]``. A text's first token ignores the previous tag."""
        scores = sum(self.weights.take(slots) for slots in features.values.T)
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(scores), axis=2
        )
        potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        potentials[1][:, features.firsts] = potentials[0][:, features.firsts]
        return potentials

    def _expected_pairs(self, features: Ragged) -> np.ndarray:
        potentials = self._steps(features)
        prev_alpha = np.roll(_forward(potentials), 1, axis=1)
        prev_alpha[:, features.firsts] = [[1], [0]]
        pair_scores = prev_alpha[:, None] * potentials * _backward(potentials)
        return pair_scores / pair_scores.sum(axis=(0, 1))


def _observed_transitions(tags: Ragged) -> np.ndarray:
    prev_tags = np.roll(tags.values, 1)
    prev_tags[tags.firsts] = False
    return np.array([~prev_tags, prev_tags])[:, None] & np.array(
        [~tags.values, tags.values]
    )


def _forward(potentials: np.ndarray) -> np.ndarray:
    """Return the normalised first row of each prefix product of the 2 x 2 ``potentials``.

    Uses a parallel prefix scan: adjacent matrices are multiplied in pairs, so n tokens need log n
    vectorised passes instead of n.
    """
    num_tokens = potentials.shape[2]
    alpha = np.empty((2, num_tokens))
    alpha[:, 0] = potentials[0, :, 0]
    if num_tokens > 1:
        left = potentials[:, :, : num_tokens - 1 : 2]
        right = potentials[:, :, 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        alpha[:, 1::2] = odd_alpha = _forward(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        prev_alpha = odd_alpha[:, : (num_tokens - 1) // 2]
        even_potentials = potentials[:, :, 2::2]
        alpha[:, 2::2] = (
            prev_alpha[0] * even_potentials[0] + prev_alpha[1] * even_potentials[1]
        )
    return alpha / (alpha[0] + alpha[1])


def _backward(potentials: np.ndarray) -> np.ndarray:
    reversed_potentials = np.concatenate(
        [np.ones((2, 2, 1)), potentials.transpose(1, 0, 2)[:, :, :0:-1]], axis=2
    )
    return _forward(reversed_potentials)[:, ::-1]
