"""A small convolutional classifier for byte windows.

The layers are a byte embedding, convolutions with several kernel widths, max-over-time pooling
and a softmax output. Based on Kim, "Convolutional Neural Networks for Sentence
Classification" (EMNLP 2014), with bytes in place of words.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfwatch.llm.words import Ragged, ranges

PADDING = ord(" ")

_WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class NetworkConfig:
    """Layer sizes and training hyperparameters."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 16
    steps: int = 1200
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0


def split_into_windows(
    texts: Ragged, shape: NetworkConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows covering each text, with their text indices and unpadded lengths.

    Adjacent windows overlap so that every filter is applied at every position in the text.
    """
    stride = shape.window - max(shape.widths) + 1
    window_counts = -(-texts.counts // stride)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    starts = ranges(texts.offsets[:-1], window_counts, stride)
    lengths = np.minimum(texts.offsets[text_idx + 1] - starts, shape.window)
    windows = sliding_window_view(
        np.pad(texts.values, (0, shape.window)), shape.window
    )[starts]
    windows[np.arange(shape.window) >= lengths[:, None]] = PADDING
    return windows, text_idx, lengths


class ByteNetwork:
    """A randomly initialized CNN. All filters share one matrix, zero-masked beyond their width."""

    def __init__(self, num_classes: int, shape: NetworkConfig):
        self.shape = shape
        rng = np.random.default_rng(shape.seed)
        fan_in = np.repeat(shape.widths, shape.filters_per_width) * shape.embedding
        self._reach = np.arange(fan_in.max())[:, None] < fan_in
        weights = {
            "embedding": rng.normal(size=(256, shape.embedding)) / 2,
            "filters": rng.normal(size=self._reach.shape)
            * self._reach
            / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), self._reach.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            self._convolve(windows[batch_slice])[1].max(axis=0, out=pooled[batch_slice])
        return self._read_out(pooled)[1]

    def train(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Fit with Adam, truncating about half of each batch to mimic short texts and final windows."""
        shape = self.shape
        rng = np.random.default_rng(shape.seed)
        first_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, shape.steps + 1):
            sample_idx = rng.integers(len(windows), size=shape.batch)
            lengths = rng.integers(
                shape.window // 8, 2 * shape.window, size=(shape.batch, 1)
            )
            batch = np.where(
                np.arange(shape.window) < lengths, windows[sample_idx], PADDING
            )
            lr = shape.learning_rate * (1 - (step - 1) / shape.steps)
            for name, gradient in self.gradients(batch, labels[sample_idx]).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                denom = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= lr * first_moment[name] / (1 - 0.9**step) / denom

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        rows = np.arange(len(windows))
        patches, feature_maps = self._convolve(windows)
        max_pos = feature_maps.argmax(axis=0)
        features, grad_logits = self._read_out(feature_maps.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ weights["output"].T) * (features > 0)

        ngrams = windows[
            rows[:, None, None], max_pos[..., None] + range(max(self.shape.widths))
        ]
        grad_embedded = (grad_pooled[..., None] * weights["filters"].T).reshape(
            ngrams.size, -1
        )
        grad_filters = np.einsum(
            "wfi,wf->if", patches[max_pos, rows[:, None]], grad_pooled
        )
        return {
            "embedding": np.column_stack(
                [np.bincount(ngrams.ravel(), x, 256) for x in grad_embedded.T]
            ),
            "filters": grad_filters * self._reach,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, max(self.shape.widths), axis=0)
        patches = (
            self.weights["embedding"].take(ngrams, axis=0).reshape(-1, len(self._reach))
        )
        feature_maps = patches @ self.weights["filters"]
        return patches.reshape(*ngrams.shape[:2], -1), feature_maps.reshape(
            *ngrams.shape[:2], -1
        )

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
