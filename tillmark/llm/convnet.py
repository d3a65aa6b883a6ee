"""A small character-level convolutional network that classifies a text span in context.

Characters use separate embeddings inside and outside the span. After convolution, each filter is max- and
mean-pooled over the left context, the span and the right context, and the results feed one hidden layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillmark.llm.characters import code_points
from tillmark.llm.training import sigmoid

CONTEXT_CHARS = 24

_ASCII_SIZE = 128
_KERNEL_SIZE = 5
_EMBEDDING_DIM = 12
_NUM_FILTERS = 32
_HIDDEN_DIM = 32
# Windows are padded by the kernel radius, so they can be concatenated without affecting each other.
_KERNEL_RADIUS = _KERNEL_SIZE // 2
_MARGIN = CONTEXT_CHARS + _KERNEL_RADIUS


def window(text: str, start: int, end: int) -> np.ndarray:
    """Encode ``text[start:end]`` and its context as character IDs. All non-ASCII characters share one ID."""
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    after = text[end : end + CONTEXT_CHARS]
    padded = before.rjust(_MARGIN, "\0") + text[start:end] + after.ljust(_MARGIN, "\0")
    char_ids = np.minimum(code_points(padded), _ASCII_SIZE - 1).astype(np.uint8)
    char_ids[_MARGIN:-_MARGIN] += _ASCII_SIZE
    return char_ids


class ConvNet(NamedTuple):
    """The network's weights, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialize random weights, scaled to keep activation variance stable across layers."""

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        patch_dim = _KERNEL_SIZE * _EMBEDDING_DIM
        pooled_dim = 6 * _NUM_FILTERS
        return cls(
            sample_normal(0.5, 2 * _ASCII_SIZE, _EMBEDDING_DIM),
            sample_normal(patch_dim**-0.5, patch_dim, _NUM_FILTERS),
            sample_normal(0, _NUM_FILTERS),
            sample_normal(pooled_dim**-0.5, pooled_dim, _HIDDEN_DIM),
            sample_normal(0, _HIDDEN_DIM),
            sample_normal(_HIDDEN_DIM**-0.5, _HIDDEN_DIM),
        )

    def run(self, windows: Sequence[np.ndarray]):
        """Run the forward pass. Return the log-odds and a function mapping their gradients to weight gradients."""
        char_ids = np.pad(np.concatenate(windows), _KERNEL_RADIUS)
        sizes = np.array(
            [(_MARGIN, len(win) - 2 * _MARGIN, _MARGIN) for win in windows]
        ).ravel()
        starts = sizes.cumsum() - sizes
        inv_sizes = (1 / sizes[:, None]).astype(self.output.dtype)
        patch_ids = np.lib.stride_tricks.sliding_window_view(char_ids, _KERNEL_SIZE)
        patches = self.embedding.take(patch_ids, axis=0).reshape(len(patch_ids), -1)
        conv_out = np.maximum(patches @ self.filters + self.filter_bias, 0)
        max_pooled = np.maximum.reduceat(conv_out, starts)
        mean_pooled = np.add.reduceat(conv_out, starts) * inv_sizes
        pooled = np.hstack([max_pooled, mean_pooled]).reshape(len(windows), -1)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

        def backward(grad_margin: np.ndarray) -> ConvNet:
            grad_hidden = np.outer(grad_margin, self.output) * (hidden > 0)
            grad_max, grad_mean = np.hsplit(
                (grad_hidden @ self.hidden.T).reshape(len(sizes), -1), 2
            )
            is_max = conv_out == max_pooled.repeat(sizes, axis=0)
            grad_max = grad_max / np.add.reduceat(is_max, starts, dtype=conv_out.dtype)
            grad_conv = grad_max.repeat(sizes, axis=0) * is_max + (
                grad_mean * inv_sizes
            ).repeat(sizes, axis=0)
            grad_conv *= conv_out > 0
            grad_patches = (
                (self.filters @ grad_conv.T)
                .reshape(_KERNEL_SIZE, _EMBEDDING_DIM, -1)
                .swapaxes(0, 1)
            )
            flat_ids = patch_ids.T.ravel().astype(np.intp)
            grad_embedding = np.stack(
                [
                    np.bincount(flat_ids, g.ravel(), 2 * _ASCII_SIZE)
                    for g in grad_patches
                ],
                axis=1,
            )
            layer_grads = (
                patches.T @ grad_conv,
                grad_conv.sum(0),
                pooled.T @ grad_hidden,
                grad_hidden.sum(0),
            )
            return ConvNet(grad_embedding, *layer_grads, hidden.T @ grad_margin)

        return hidden @ self.output, backward

    def margins(
        self, windows: Sequence[np.ndarray], batch_size: int = 256
    ) -> np.ndarray:
        """Predict the log-odds for any number of ``windows``, in batches."""
        return np.concatenate(
            [
                [],
                *(
                    self.run(windows[i : i + batch_size])[0]
                    for i in range(0, len(windows), batch_size)
                ),
            ]
        )


def fit_convnet(
    windows: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int = 1200,
    batch_size: int = 32,
) -> ConvNet:
    """Train the network on logistic loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    network = ConvNet.initial(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        margins, backward = network.run([windows[i] for i in batch_indices])
        grad_margin = ((sigmoid(margins) - labels[batch_indices]) / batch_size).astype(
            np.float32
        )
        learning_rate = (
            0.015 * (1 - step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, m, v, grad in zip(
            network, first_moments, second_moments, backward(grad_margin)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network
