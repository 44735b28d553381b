"""Linear-chain conditional random field (CRF) over hashed features, vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from epimart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

LEARNING_RATE = 0.3
# Fraction of features dropped during training, so the model does not rely on any single one.
DROPOUT = 0.3


@dataclass(frozen=True)
class CrfModel:
    """Emission ``weights[feature, label]`` and transition scores ``transitions[previous, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(
        self, features: np.ndarray, positions: np.ndarray, n_positions: int
    ) -> np.ndarray:
        """Return emission scores: the sum of feature weights for each position and label."""
        label_weights = self.weights.take(features, axis=0).T
        label_scores = [
            np.bincount(positions, weights, n_positions) for weights in label_weights
        ]
        return np.stack(label_scores, axis=1, dtype=np.float32)


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores, shifting and clipping each row to avoid overflow and underflow."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -40))


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts.

    ``emissions`` holds the potentials of concatenated sequences with the given ``lengths``. They
    are packed in time-major order, longest sequence first, so each time step is a contiguous slice.
    """
    steps = concat_ranges(0, lengths)
    batch_sizes = np.bincount(steps)
    offsets = lengths_to_offsets(batch_sizes)
    packed_indices = (
        offsets[steps]
        + np.argsort(np.argsort(-lengths))[parent_indices(lengths_to_offsets(lengths))]
    )
    source_indices = np.empty_like(packed_indices)
    source_indices[packed_indices] = np.arange(len(packed_indices))
    emissions, exp_transitions = emissions.take(source_indices, axis=0), np.exp(
        transitions, dtype=emissions.dtype
    )
    ones = np.ones_like(exp_transitions)

    forward = np.empty_like(emissions)
    scaled = np.empty_like(emissions)
    for step, batch_size in enumerate(batch_sizes):
        current = slice(offsets[step], offsets[step + 1])
        incoming = (
            forward[offsets[step - 1] :][:batch_size] @ exp_transitions if step else 1
        )
        scaled[current] = emissions[current] / ((incoming * emissions[current]) @ ones)
        forward[current] = incoming * scaled[current]

    backward = np.ones_like(emissions)
    expected = np.zeros_like(exp_transitions)
    for step in range(len(batch_sizes) - 1, 0, -1):
        current = slice(offsets[step], offsets[step + 1])
        previous = slice(offsets[step - 1], offsets[step - 1] + batch_sizes[step])
        message = scaled[current] * backward[current]
        backward[previous] = message @ exp_transitions.T
        expected += forward[previous].T @ message
    return (forward * backward).take(packed_indices, axis=0), expected * exp_transitions


class CrfTrainer:
    """Maximizes the likelihood of labelled sequences with mini-batch AdaGrad."""

    def __init__(self, n_features: int, n_labels: int):
        shapes = (n_features, n_labels), (n_labels, n_labels)
        self.model = CrfModel(*(np.zeros(shape, np.float32) for shape in shapes))
        self._squares = CrfModel(*(np.full(shape, 0.1, np.float32) for shape in shapes))
        self._random = np.random.default_rng(0)

    def learn(
        self,
        features: np.ndarray,
        positions: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        model, squared_grads = self.model, self._squares
        keep_mask = self._random.random(len(features)) >= DROPOUT
        features, positions = features[keep_mask], positions[keep_mask]
        scores = model.scores(features, positions, len(labels)) / (1 - DROPOUT)
        emission_grad, transition_grad = forward_backward(
            potentials(scores), lengths, model.transitions
        )

        emission_grad[np.arange(len(labels)), labels] -= 1
        next_positions = np.flatnonzero(concat_ranges(0, lengths))
        np.subtract.at(
            transition_grad, (labels[next_positions - 1], labels[next_positions]), 1
        )
        squared_grads.transitions[:] += transition_grad**2
        model.transitions[:] -= (
            LEARNING_RATE * transition_grad / np.sqrt(squared_grads.transitions)
        )

        feature_ids, inverse = np.unique(features, return_inverse=True)
        label_grads = [
            np.bincount(inverse, column[positions], len(feature_ids))
            for column in emission_grad.T
        ]
        weight_grad = np.stack(label_grads, axis=1)
        squared_grads.weights[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            LEARNING_RATE * weight_grad / np.sqrt(squared_grads.weights[feature_ids])
        )
