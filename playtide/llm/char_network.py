"""A small character-level CNN that classifies a candidate string using its surrounding context.

The model applies character embeddings, a convolution, global max pooling and a logistic output
layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from playtide.llm.batches import lengths_to_offsets, code_points

_VOCAB_SIZE = 129  # ASCII plus one out-of-vocabulary ID
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
)
_DIMENSIONS, _WIDTH, _FILTERS = 12, 5, 32
_POSITIONS_PER_BATCH = 1 << 14
_STEPS = 300
_BATCH_PER_CLASS = 16
_LEARNING_RATE = 0.01


def encode(before: str, value: str, after: str) -> np.ndarray:
    """Encode a candidate and its context as character IDs, using a separate ID range for each."""
    padding = " " * (_WIDTH - 1)
    char_ids = np.minimum(
        code_points(f"{padding}{before}{value}{after}{padding}"), _VOCAB_SIZE - 1
    )
    start = len(padding) + len(before)
    char_ids[start : start + len(value)] += _VOCAB_SIZE
    return char_ids


class CharNetwork(NamedTuple):
    """Weights of the character CNN, a few kilobytes in total."""

    embeddings: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def windows(self, char_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of the convolution window at each position."""
        window_ids = char_ids[positions[..., None] + np.arange(_WIDTH)]
        return self.embeddings.take(window_ids, axis=0).reshape(*positions.shape, -1)

    def logit(self, char_ids: np.ndarray) -> float:
        """Compute the logit for one encoded candidate of any length."""
        pooled = np.zeros(_FILTERS, np.float32)
        num_positions = len(char_ids) - _WIDTH + 1
        for start in range(0, num_positions, _POSITIONS_PER_BATCH):
            positions = np.arange(
                start, min(start + _POSITIONS_PER_BATCH, num_positions)
            )
            pooled = np.maximum(
                pooled, (self.windows(char_ids, positions) @ self.filters).max(0)
            )
        return float(pooled @ self.output + self.bias[0])


def fit_network(
    positives: Sequence[tuple[str, str, str]],
    negatives: Sequence[tuple[str, str, str]],
    seed: int,
) -> CharNetwork:
    """Train on ``(before, value, after)`` examples with Adam, using class-balanced batches.

    A quarter of the values are augmented with another example's context, so the network learns
    features of the secret itself rather than relying only on the preceding word.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    labels = np.repeat([1.0, 0.0], _BATCH_PER_CLASS)
    avg_grads, avg_sq_grads = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        sampled = [
            examples[i]
            for examples in (positives, negatives)
            for i in rng.integers(len(examples), size=_BATCH_PER_CLASS)
        ]
        batch = []
        for example in sampled:
            context = (
                sampled[rng.integers(len(sampled))] if rng.random() < 0.25 else example
            )
            batch.append(encode(context[0], example[1], context[2]))
        grads = compute_gradients(network, batch, labels)
        for weights, grad, avg, avg_sq in zip(
            network, grads, avg_grads, avg_sq_grads, strict=True
        ):
            avg += 0.1 * (grad - avg)
            avg_sq += 0.001 * (grad**2 - avg_sq)
            denominator = np.sqrt(avg_sq / (1 - 0.999**step)) + 1e-8
            weights -= _LEARNING_RATE * avg / (1 - 0.9**step) / denominator
    return network


def compute_gradients(
    network: CharNetwork, batch: list[np.ndarray], labels: np.ndarray
) -> CharNetwork:
    """Compute gradients of the mean logistic loss, which flow only through each filter's argmax."""
    char_ids = np.concatenate(batch)
    offsets = lengths_to_offsets([len(ids) for ids in batch])
    activations = (
        network.windows(char_ids, np.arange(len(char_ids) - _WIDTH + 1))
        @ network.filters
    )
    spans = zip(offsets[:-1], offsets[1:] - _WIDTH + 1, strict=True)
    max_indices = np.array(
        [start + activations[start:end].argmax(axis=0) for start, end in spans]
    )
    pooled = np.maximum(np.take_along_axis(activations, max_indices, axis=0), 0)

    error = (sigmoid(pooled @ network.output + network.bias) - labels) / len(batch)
    pooled_grad = error[:, None] * network.output * (pooled > 0)
    embedding_grad = np.zeros_like(network.embeddings)
    window_ids = char_ids[max_indices[..., None] + np.arange(_WIDTH)]
    flat_indices = window_ids[..., None] * _DIMENSIONS + np.arange(_DIMENSIONS)
    window_grad = (pooled_grad[..., None] * network.filters.T).astype(
        embedding_grad.dtype
    )
    np.add.at(embedding_grad.reshape(-1), flat_indices.ravel(), window_grad.ravel())
    filter_grad = np.einsum(
        "bfw,bf->wf", network.windows(char_ids, max_indices), pooled_grad
    )
    return CharNetwork(
        embedding_grad, filter_grad, error @ pooled, error.sum(keepdims=True)
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _init_network(rng: np.random.Generator) -> CharNetwork:
    """Initialize random weights, with similar embeddings within each character class."""
    embeddings = rng.normal(0, 0.2, (2, _VOCAB_SIZE, _DIMENSIONS))
    for char_class in _CHAR_CLASSES:
        embeddings[:, code_points(char_class)] += rng.normal(
            0, 0.5, (2, 1, _DIMENSIONS)
        )
    weights = (
        embeddings.reshape(-1, _DIMENSIONS),
        rng.normal(0, (_WIDTH * _DIMENSIONS) ** -0.5, (_WIDTH * _DIMENSIONS, _FILTERS)),
        rng.normal(0, 0.1, _FILTERS),
        np.zeros(1),
    )
    return CharNetwork(*(array.astype(np.float32) for array in weights))
