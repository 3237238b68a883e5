"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Filter activations are max-pooled per chunk and passed through a dense
layer to produce chunk features, which are mean- and max-pooled across chunks to predict one probability per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartwake.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    lengths_to_run_ids,
    ranges,
)

# Padding for texts shorter than a chunk. This byte never occurs in valid UTF-8.
_PAD = 0xFF
_CHUNKS_PER_STEP = 16


@dataclass(frozen=True)
class NetworkSettings:
    width: int = 5
    filters: int = 32
    traits: int = 32
    chunk_bytes: int = 256
    overlap_bytes: int = 16
    # Training runs for more steps if needed to complete one full epoch.
    steps: int = 400
    max_epochs: int = 60
    batch_size: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0


class ByteCNN:
    """A byte-level CNN binary classifier. Predicts 0.5 for every text until fitted."""

    def __init__(self, settings: NetworkSettings):
        if not settings.width - 1 <= settings.overlap_bytes < settings.chunk_bytes:
            raise ValueError(
                "chunks must overlap by at least a filter's width less one, and by less than a chunk"
            )
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self.weights = {
            # Convolution over one-hot bytes reduces to one table lookup per offset.
            "filters": rng.normal(
                0, 0.1, (settings.width, 256, settings.filters)
            ).astype(np.float32),
            "dense": rng.normal(
                0, settings.filters**-0.5, (settings.filters, settings.traits)
            ),
            "dense_bias": np.zeros(settings.traits),
            "output": np.zeros(2 * settings.traits),
            "output_bias": np.zeros(1),
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = self._chunks(texts)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks)]
        )
        return self._head(pooled, counts)[-1]

    def fit(self, texts: pa.Array, labels: np.ndarray) -> "ByteCNN":
        """Minimize document-level logistic loss using Adam with linear learning rate decay."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        order = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(settings.max_epochs)]
        )
        steps = max(settings.steps, -(-len(texts) // settings.batch_size))
        batch_starts = range(0, len(order), settings.batch_size)[:steps]
        moments = {
            name: np.zeros((2, *weights.shape), weights.dtype)
            for name, weights in self.weights.items()
        }
        for step, start in enumerate(batch_starts, 1):
            batch = order[start : start + settings.batch_size]
            learning_rate = settings.learning_rate * (
                1 - (step - 1) / len(batch_starts)
            )
            for name, gradient in self.gradients(
                texts.take(batch), labels[batch]
            ).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
                self.weights[name] -= learning_rate * (
                    update + settings.weight_decay * self.weights[name]
                )
        return self

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean logistic loss, keyed by weight name."""
        chunks, counts = self._chunks(texts)
        maxima = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*maxima, strict=True))
        chunk_features, doc_features, probabilities = self._head(pooled, counts)

        grad_logits = (probabilities - labels) / len(labels)
        doc_idx = lengths_to_run_ids(counts)
        grad_mean, grad_max = np.split(
            np.outer(grad_logits, self.weights["output"])[doc_idx], 2, axis=1
        )
        is_max = chunk_features == np.split(doc_features, 2, axis=1)[1][doc_idx]
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )[doc_idx]
        grad_hidden = (
            grad_mean / counts[doc_idx, None] + grad_max * is_max / tie_counts
        ) * (chunk_features > 0)
        grad_pooled = grad_hidden @ self.weights["dense"].T
        # Max-pooling backpropagates only to the bytes in each filter's highest-activation window.
        grad_filters = np.zeros_like(self.weights["filters"])
        for offset, table in enumerate(grad_filters):
            indices = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ), np.arange(self.settings.filters)
            np.add.at(table, indices, grad_pooled.astype(table.dtype))
        return {
            "filters": grad_filters,
            "dense": pooled.T @ grad_hidden,
            "dense_bias": grad_hidden.sum(axis=0),
            "output": doc_features.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of bytes per chunk and the chunk count per text. Each last chunk aligns to its text's end."""
        size = self.settings.chunk_bytes
        stride = self.settings.chunk_bytes - self.settings.overlap_bytes
        data, offsets = to_byte_buffer(texts)
        last_starts = np.maximum(np.diff(offsets) - size, 0)
        counts = 1 - (-last_starts // stride)
        doc_idx = lengths_to_run_ids(counts)
        starts = offsets[doc_idx] + np.minimum(
            ranges(0, counts) * stride, last_starts[doc_idx]
        )
        chunks = sliding_window_view(np.pad(data, (0, size)), size)[starts]
        chunks[np.arange(size) >= np.diff(offsets)[doc_idx, None]] = _PAD
        return chunks, counts

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter), in batches that fit in the CPU cache."""
        num_positions = self.settings.chunk_bytes - self.settings.width + 1
        first_table, *other_tables = self.weights["filters"]
        for start in range(0, len(chunks), _CHUNKS_PER_STEP):
            columns = np.ascontiguousarray(
                chunks[start : start + _CHUNKS_PER_STEP].T, np.intp
            )
            activations = first_table.take(columns[:num_positions], axis=0)
            for offset, table in enumerate(other_tables, 1):
                activations += table.take(
                    columns[offset : offset + num_positions], axis=0
                )
            yield activations

    def _head(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk features, the pooled document features and the probability for each document."""
        doc_starts = lengths_to_offsets(counts)[:-1]
        chunk_features = np.maximum(
            pooled @ self.weights["dense"] + self.weights["dense_bias"], 0
        )
        doc_features = np.hstack(
            [
                np.add.reduceat(chunk_features, doc_starts) / counts[:, None],
                np.maximum.reduceat(chunk_features, doc_starts),
            ]
        )
        logits = doc_features @ self.weights["output"] + self.weights["output_bias"]
        return chunk_features, doc_features, 0.5 + 0.5 * np.tanh(logits / 2)
