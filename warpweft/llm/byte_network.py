"""A small byte-level convolutional network with forward and backward passes written in NumPy.

The network applies a byte embedding, convolutional filters of several widths, max pooling over
the window, and a softmax layer that outputs class probabilities (Kim, 2014).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

# Pads windows that extend past the end of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a padded byte column per start, extended so the widest filter fits at any position."""
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.uint8(PADDING)
    )


class ByteNetwork(NamedTuple):
    """Network parameters. Filters are columns of one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(
        cls,
        n_classes: int,
        rng: np.random.Generator,
        filters_per_width: int = FILTERS_PER_WIDTH,
    ) -> ByteNetwork:
        n_filters = filters_per_width * len(FILTER_WIDTHS)
        filter_mask = _build_filter_mask(n_filters)
        parameters = (
            rng.normal(size=(256, EMBEDDING_SIZE)),
            rng.normal(size=filter_mask.shape)
            * filter_mask
            / np.sqrt(filter_mask.sum(axis=0)),
            np.zeros(n_filters),
            np.zeros((n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches, feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_hidden = grad_logits @ self.weights.T * (hidden > 0)

        # Max pooling propagates gradients only to the bytes at each filter's argmax position.
        max_patches = patches[
            feature_maps.argmax(axis=0), np.arange(len(labels))[:, None]
        ]
        inputs = self.embedding[max_patches].reshape(*hidden.shape, -1)
        grad_filters = np.einsum(
            "wfi,wf->if", inputs, grad_hidden
        ) * _build_filter_mask(hidden.shape[1])
        grad_inputs = (grad_hidden[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [np.bincount(max_patches.ravel(), grad, 256) for grad in grad_inputs.T], 1
        )
        return [
            grad_embedding,
            grad_filters,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and feature maps, both indexed by position and window."""
        patches = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        logits = hidden @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask(n_filters: int) -> np.ndarray:
    """Return a mask of the inputs within each filter's receptive field."""
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
