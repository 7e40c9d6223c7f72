"""A convolutional classifier for fixed-length byte windows (based on Kim, 2014).

The model consists of a byte embedding, 1-D convolutions of several widths, global max pooling,
a ReLU activation and a softmax output layer.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

# Number of windows convolved at a time, chosen so the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 64
# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-7


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights. A filter of width ``w`` is one row spanning ``w`` concatenated embeddings."""

    embedding: np.ndarray
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        n_classes: int,
        embed_dim: int,
        widths: Sequence[int],
        n_filters: int,
        seed: int = 0,
    ) -> Self:
        """Randomly initialize embeddings of size ``embed_dim`` and ``n_filters`` per width."""
        rng = np.random.default_rng(seed)
        pooled_dim = n_filters * len(widths)

        def init_normal(n_rows: int, n_columns: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (n_rows, n_columns)).astype(np.float32)

        return cls(
            init_normal(256, embed_dim, 1),
            tuple(
                init_normal(n_filters, width * embed_dim, width * embed_dim)
                for width in widths
            ),
            np.zeros(pooled_dim, np.float32),
            init_normal(pooled_dim, n_classes, pooled_dim**2),
            np.zeros(n_classes, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameter arrays."""
        return [
            self.embedding,
            *self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window.

        The last batch is padded to full size, since a smaller matrix product could round
        differently.
        """
        padded = np.pad(windows, ((0, -len(windows) % _WINDOW_BATCH_SIZE), (0, 0)))
        pooled = np.empty((len(padded), len(self.filter_bias)), self.embedding.dtype)
        for start in range(0, len(padded), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            embedded = self._embed(padded[batch])
            maxima = [
                (kernel @ self._patches(embedded, kernel)).max(axis=0)
                for kernel in self.filters
            ]
            pooled[batch] = np.vstack(maxima).T
        return self._classify(pooled)[1][: len(windows)]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, shaped like :attr:`weights`."""
        embedded = self._embed(windows)
        rows = np.arange(len(labels))
        dim = self._depth
        feature_maps = np.hstack(
            [kernel @ self._patches(embedded, kernel) for kernel in self.filters]
        )
        hidden, d_logits = self._classify(feature_maps.max(axis=0).T)
        d_logits[rows, labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)

        # Max pooling backpropagates only to the bytes at each filter's argmax position.
        argmaxes = np.split(feature_maps.argmax(axis=0), len(self.filters))
        d_maxima = np.split(d_pooled.T, len(self.filters))
        padded = self._padded(windows)
        d_embedding = np.zeros(self.embedding.size)
        d_filters = []
        for kernel, positions, d_max in zip(
            self.filters, argmaxes, d_maxima, strict=True
        ):
            byte_ids = padded[
                rows[:, None], positions[:, :, None] + np.arange(kernel.shape[1] // dim)
            ]
            flat_indices = (
                byte_ids[..., None].astype(int) * dim + np.arange(dim)
            ).ravel()
            patches = self.embedding.take(flat_indices).reshape(*positions.shape, -1)
            d_filters.append(np.einsum("fr,frp->fp", d_max, patches))
            d_patches = d_max[:, :, None] * kernel[:, None, :]
            d_embedding += np.bincount(
                flat_indices, d_patches.ravel(), self.embedding.size
            )
        d_head = [d_pooled.sum(axis=0), hidden.T @ d_logits, d_logits.sum(axis=0)]
        return [d_embedding.reshape(-1, dim), *d_filters, *d_head]

    def learn(self, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
        """Apply one in-place Adam update per ``(windows, labels, learning_rate)`` batch."""
        moments = [np.zeros((2, *weights.shape)) for weights in self.weights]
        for step, (windows, labels, learning_rate) in enumerate(batches, 1):
            learning_rate *= math.sqrt(1 - _VARIANCE_DECAY**step) / (
                1 - _MOMENTUM_DECAY**step
            )
            gradients = self.gradients(windows, labels)
            for weights, gradient, (momentum, variance) in zip(
                self.weights, gradients, moments
            ):
                momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
                variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
                weights -= learning_rate * momentum / (np.sqrt(variance) + _EPSILON)

    @property
    def _depth(self) -> int:
        return self.embedding.shape[1]

    @property
    def _overhang(self) -> int:
        """The right padding required by the widest filter: its width minus one."""
        return max(filters.shape[1] for filters in self.filters) // self._depth - 1

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        return np.hstack(
            [windows, np.full((len(windows), self._overhang), PADDING_BYTE, np.uint8)]
        )

    def _embed(self, windows: np.ndarray) -> np.ndarray:
        """Return one column of concatenated byte embeddings per window."""
        vectors = self.embedding.take(self._padded(windows), axis=0)
        return np.ascontiguousarray(vectors.reshape(len(windows), -1).T)

    def _patches(self, embedded: np.ndarray, filters: np.ndarray) -> np.ndarray:
        """Return a zero-copy view of the input patch at each filter position."""
        patches = sliding_window_view(embedded, filters.shape[1], axis=0)[
            :: self._depth
        ]
        return patches[: len(embedded) // self._depth - self._overhang].swapaxes(1, 2)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        # Unlike matmul, einsum sums each row the same way regardless of its position in the batch.
        logits = np.einsum("rf,fc->rc", hidden, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
