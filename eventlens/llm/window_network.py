"""A small neural network that predicts a masked token's cell from its left and right context.

The context embeddings are concatenated and passed through one tanh layer and two softmaxes, one
for the class and one for the group within it. A *cell* is the row-major index of a (class, group)
pair. All weights are stored in a flat vector, so replicas from different tasks are easy to average.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from eventlens.llm.batches import sizes_to_offsets, offsets_to_segment_ids

WINDOW = 2

_EMBEDDING, _HIDDEN = 12, 32
_EMBEDDING_OFFSETS = np.arange(_EMBEDDING)
_ADAM_DECAYS = 0.9, 0.99
_ADAM_EPSILON = 1e-6
# Prevents the Adam moments of unused weights from decaying into denormal floats, which are slow.
_GRADIENT_FLOOR = 1e-15


@dataclass(frozen=True)
class WindowNetwork:
    """Context window model over token ids below ``n_inputs``. Id ``n_inputs`` pads each text.

    ``group_biases`` holds log P(group | class), with shape (groups, classes).
    """

    n_inputs: int
    group_biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, n_inputs: int, cell_counts: np.ndarray, seed: int) -> Self:
        """Initialize a network to predict the priors in ``cell_counts`` (one row per class)."""
        class_counts = cell_counts.sum(axis=1)
        n_params = sum(
            map(math.prod, _parameter_shapes(n_inputs, sum(cell_counts.shape)))
        )
        group_biases = np.log(cell_counts.T / class_counts).astype(
            np.float32, order="C"
        )
        network = cls(n_inputs, group_biases, np.zeros(n_params, np.float32))
        rng, (embeddings, hidden_weights, _, output_weights) = (
            np.random.default_rng(seed),
            network._layers,
        )
        for layer in (embeddings, hidden_weights):
            layer[:] = rng.normal(0, layer.shape[1] ** -0.5, layer.shape)
        output_weights[: len(class_counts), -1] = np.log(
            class_counts / class_counts.sum()
        )
        return network

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ``WINDOW`` tokens before and after each token, padded at text boundaries."""
        positions = np.arange(len(tokens)) + WINDOW * (
            offsets_to_segment_ids(offsets) + 1
        )
        padded = np.full(len(tokens) + WINDOW * len(offsets), self.n_inputs, np.int32)
        padded[positions] = tokens
        return np.column_stack(
            [padded[positions + k] for k in range(-WINDOW, WINDOW + 1) if k]
        )

    def log_probabilities(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the log probability of each cell given its context."""
        log_probs = np.zeros(len(cells))
        for logits, targets in self._softmaxes(self._forward(contexts)[-1], cells):
            log_probs += logits[targets] - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def gradient(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood with respect to the weights."""
        _, hidden_weights, _, output_weights = self._layers
        inputs, hidden, output_error = self._forward(contexts)
        for head, targets in self._softmaxes(output_error, cells):
            np.exp(head, out=head)
            head *= 1 / (head.sum(axis=0) * len(cells))
            head[targets] -= 1 / len(cells)
        hidden_error = output_weights[:, :-1].T @ output_error
        hidden_error *= 1 - hidden[:-1] ** 2

        gradients = replace(self, weights=np.zeros_like(self.weights))
        embedding_grad, hidden_grad, bias_grad, output_grad = gradients._layers
        cells = _EMBEDDING_OFFSETS + _EMBEDDING * contexts.reshape(-1, 1).astype(
            np.intp
        )
        np.add.at(
            embedding_grad.ravel(),
            cells.ravel(),
            (hidden_error.T @ hidden_weights).ravel(),
        )
        hidden_grad[:], bias_grad[:, 0] = hidden_error @ inputs, hidden_error.sum(
            axis=1
        )
        output_grad[:] = output_error @ hidden.T
        return gradients.weights

    def trained(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> tuple[Self, int]:
        """Train a copy with one Adam step per batch; return it and the number of tokens seen."""
        network = replace(self, weights=self.weights.copy())
        n_tokens = 0
        (moment1, moment2), (beta1, beta2) = (
            np.zeros((2, len(self.weights)), np.float32),
            _ADAM_DECAYS,
        )
        for step, (contexts, cells) in enumerate(batches, 1):
            gradient = network.gradient(contexts, cells) + _GRADIENT_FLOOR
            moment1 += (1 - beta1) * (gradient - moment1)
            moment2 += (1 - beta2) * (gradient * gradient - moment2)
            step_size = learning_rate * math.sqrt(1 - beta2**step) / (1 - beta1**step)
            network.weights[:] -= (
                step_size * moment1 / (np.sqrt(moment2) + _ADAM_EPSILON)
            )
            n_tokens += len(cells)
        return network, n_tokens

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return the input embeddings, hidden activations and logits.

        Activations and logits have one column per token. The last activation is fixed at one, so
        the last column of the output weights acts as the bias.
        """
        embeddings, hidden_weights, hidden_bias, output_weights = self._layers
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.ones((_HIDDEN + 1, len(contexts)), self.weights.dtype)
        activations = np.matmul(hidden_weights, inputs.T, out=hidden[:-1])
        activations += hidden_bias
        np.tanh(activations, out=activations)
        return inputs, hidden, output_weights @ hidden

    def _softmaxes(
        self, logits: np.ndarray, cells: np.ndarray
    ) -> list[tuple[np.ndarray, tuple]]:
        """Split the logits into class and group heads, each paired with its target indices.

        Modifies ``logits`` in place: adds the group biases and subtracts each head's per-token
        maximum for numerical stability.
        """
        n_groups, n_classes = self.group_biases.shape
        (classes, groups), token_indices = np.divmod(cells, n_groups), np.arange(
            len(cells)
        )
        class_logits = logits[:n_classes]
        group_logits = logits[n_classes:]
        group_logits += self.group_biases.take(classes, axis=1)
        for head in (class_logits, group_logits):
            head -= head.max(axis=0)
        return [
            (class_logits, (classes, token_indices)),
            (group_logits, (groups, token_indices)),
        ]

    @property
    def _layers(self) -> list[np.ndarray]:
        shapes = _parameter_shapes(self.n_inputs, sum(self.group_biases.shape))
        parts = np.split(
            self.weights, sizes_to_offsets(list(map(math.prod, shapes)))[1:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def _parameter_shapes(n_inputs: int, n_outputs: int) -> list[tuple[int, int]]:
    return [
        (n_inputs + 1, _EMBEDDING),
        (_HIDDEN, 2 * WINDOW * _EMBEDDING),
        (_HIDDEN, 1),
        (n_outputs, _HIDDEN + 1),
    ]
