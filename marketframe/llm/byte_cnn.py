"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. The byte embeddings of each chunk are convolved with
learned filters and max-pooled. Mean and max pooling across chunks feed a single logistic output, so
the model captures both features typical of the whole text and features that occur anywhere in it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketframe.llm.arrays import (
    byte_lengths,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

CHUNK_BYTES = 256
FILTER_BYTES = 8
N_FILTERS = 32
EMBEDDING_SIZE = 8
# Padding token for texts shorter than a chunk; its id follows the 256 byte values.
PADDING = 256

BATCH_SIZE = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.3
# Shift labels toward 0.5 by this amount so that easy examples do not stall training.
LABEL_SMOOTHING = 0.02
_CHUNKS_PER_BATCH = 16


@dataclass
class ByteCnn:
    """The weights of a byte-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> "ByteCnn":
        """Initialize a model with random filters that predicts probability ``prior`` for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.3, (PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (N_FILTERS, fan_in)),
            np.zeros(N_FILTERS),
            np.zeros((2, N_FILTERS)),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each non-null text, independently of the rest of the batch."""
        chunks = _Chunks(texts)
        chunk_maxima = [self._responses(symbols).max(axis=2) for symbols in chunks]
        return (
            self._pool(np.concatenate(chunk_maxima), chunks.per_text)[-1]
            if chunk_maxima
            else np.empty(0)
        )

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> "ByteCnn":
        """Compute the gradient of the mean log loss with respect to every weight."""
        chunks = _Chunks(texts)
        chunk_maxima, windows = [], []
        for symbols in chunks:
            feature_maps = self._responses(symbols)
            max_idx = feature_maps.argmax(axis=2)
            chunk_maxima.append(
                np.take_along_axis(feature_maps, max_idx[..., None], axis=2)[..., 0]
            )
            windows.append(
                sliding_window_view(symbols, FILTER_BYTES, 1)[
                    np.arange(len(max_idx))[:, None], max_idx
                ]
            )
        activations, pooled, probabilities = self._pool(
            np.concatenate(chunk_maxima), chunks.per_text
        )

        grad_logits = (probabilities - labels) / len(labels)
        text_idx = np.repeat(np.arange(len(labels)), chunks.per_text)
        is_max = activations == pooled[text_idx, 1]
        n_maxima = np.add.reduceat(
            is_max, lengths_to_offsets(chunks.per_text)[:-1], dtype=np.int64
        )
        pool_weights = (
            self.output[0] / chunks.per_text[text_idx, None]
            + self.output[1] * is_max / n_maxima[text_idx]
        )
        grad_maxima = grad_logits[text_idx, None] * pool_weights * (activations > 0)
        # Only the window selected by max pooling gets a gradient. Sum it by filter, position and symbol.
        positions = np.arange(N_FILTERS * FILTER_BYTES).reshape(N_FILTERS, FILTER_BYTES)
        flat_idx = (positions * (PADDING + 1) + np.concatenate(windows)).ravel()
        grad_symbols = np.bincount(
            flat_idx, grad_maxima.repeat(FILTER_BYTES), positions.size * (PADDING + 1)
        )
        grad_symbols = grad_symbols.reshape(positions.size, PADDING + 1)
        return ByteCnn(
            grad_symbols.T @ self.filters.reshape(positions.size, EMBEDDING_SIZE),
            (grad_symbols @ self.embedding).reshape(self.filters.shape),
            grad_maxima.sum(axis=0),
            np.tensordot(grad_logits, pooled, 1),
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by chunk, filter and position."""
        embedded = self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
        windows = sliding_window_view(embedded, self.filters.shape[1], 1)[
            :, ::EMBEDDING_SIZE
        ]
        return self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)

    def _pool(
        self, chunk_maxima: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk activations, their mean and max per text, and the predicted probabilities."""
        activations = np.maximum(chunk_maxima + self.filter_bias, 0)
        offsets = lengths_to_offsets(chunk_counts)[:-1]
        means = (
            np.add.reduceat(activations, offsets, dtype=np.float64)
            / chunk_counts[:, None]
        )
        pooled = np.stack([means, np.maximum.reduceat(activations, offsets)], axis=1)
        logits = (pooled * self.output).sum(axis=(1, 2)) + self.output_bias
        return activations, pooled, (1 + np.tanh(logits / 2)) / 2


class _Chunks:
    """Evenly spaced text chunks, overlapping enough that every filter window fits within some chunk."""

    def __init__(self, texts: pa.Array):
        lengths = byte_lengths(texts)
        offsets = lengths_to_offsets(lengths)
        overflow = np.maximum(lengths - CHUNK_BYTES, 0)
        self.per_text = 1 - overflow // -(CHUNK_BYTES - FILTER_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), self.per_text)
        chunk_idx = concat_ranges(np.zeros_like(lengths), self.per_text)
        self.starts = offsets[text_idx] + chunk_idx * overflow[text_idx] // np.maximum(
            self.per_text[text_idx] - 1, 1
        )
        self.ends = offsets[text_idx + 1]
        self.data = np.concatenate([flat_bytes(texts), np.zeros(CHUNK_BYTES, np.uint8)])

    def __iter__(self):
        for start in range(0, len(self.starts), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            positions = self.starts[batch, None] + np.arange(CHUNK_BYTES)
            yield np.where(
                positions < self.ends[batch, None],
                self.data[positions],
                np.int16(PADDING),
            )


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ByteCnn:
    """Train a model using Adam with weight decay. Predictions are constant unless both classes are present."""
    rng = np.random.default_rng(seed)
    # Add pseudocounts of three positives and one negative so a model with no training data rejects nothing.
    model = ByteCnn.untrained((labels.sum() + 3) / (len(labels) + 4), rng)
    if len(np.unique(labels)) < 2:
        return model
    targets = np.abs(labels - LABEL_SMOOTHING)
    weights = list(vars(model).values())
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), min(BATCH_SIZE, len(labels)), replace=False)
        gradients = vars(model.gradients(texts.take(batch), targets[batch])).values()
        learning_rate = LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weight -= learning_rate * (update + WEIGHT_DECAY * weight)
    return model
