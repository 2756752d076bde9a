"""A multiple-instance classifier for bags of vectors, using gated attention pooling.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Vectors
from all bags are stacked as rows of one matrix. ``sizes`` holds each bag's row count (at least 1).
"""

from typing import NamedTuple

import numpy as np

ENCODING_WIDTH, ATTENTION_WIDTH = 32, 16
STEPS, BAGS_PER_STEP = 1200, 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-4


class GatedAttention(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, input_dim: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialize a network that predicts 0.5 for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(size=shape) / np.sqrt(shape[0])

        hidden_shape = (ENCODING_WIDTH, ATTENTION_WIDTH)
        zeros = np.zeros(ENCODING_WIDTH)
        attention = (
            init_weights(*hidden_shape),
            init_weights(*hidden_shape),
            init_weights(ATTENTION_WIDTH),
        )
        return cls(
            init_weights(input_dim, ENCODING_WIDTH),
            zeros,
            *attention,
            zeros.copy(),
            np.zeros(1)
        )

    def predict(
        self, vectors: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each vector's in-bag attention weight."""
        return self._forward(vectors, sizes)[:2]

    def gradient(
        self, vectors: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean log loss with respect to each parameter."""
        probs, attention, encoded, content, gate, pooled = self._forward(vectors, sizes)
        grad_logits = (probs - labels) / len(labels)
        weighted_grad = attention * np.repeat(grad_logits, sizes)
        grad_scores = weighted_grad * (
            encoded @ self.output - np.repeat(pooled @ self.output, sizes)
        )
        grad_gated = np.outer(grad_scores, self.relevance)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_grad, self.output) + grad_content @ self.content.T
        )
        grad_preactivation = (grad_encoded + grad_gate @ self.gate.T) * (1 - encoded**2)
        return GatedAttention(
            vectors.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            (content * gate).T @ grad_scores,
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _forward(
        self, vectors: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts = np.cumsum(sizes) - sizes
        encoded = np.tanh(vectors @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.relevance
        weights = np.exp(scores - np.repeat(np.maximum.reduceat(scores, starts), sizes))
        attention = weights / np.repeat(np.add.reduceat(weights, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probs = _sigmoid(pooled @ self.output + self.output_bias)
        return probs, attention, encoded, content, gate, pooled


def train(
    bags: list[np.ndarray], labels: np.ndarray, input_dim: int, seed: int
) -> GatedAttention:
    """Train with Adam on random mini-batches of bags, with linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(input_dim, rng)
    if not bags:
        return network
    input_mean = np.mean([bag.mean(axis=0, dtype=float) for bag in bags], axis=0)
    sizes = np.array([len(bag) for bag in bags])
    moments = [np.zeros((2, *parameter.shape)) for parameter in network]
    for step in range(1, STEPS + 1):
        batch_indices = rng.choice(
            len(bags), min(BAGS_PER_STEP, len(bags)), replace=False
        )
        vectors = np.concatenate([bags[i] for i in batch_indices]) - input_mean
        grads = network.gradient(vectors, sizes[batch_indices], labels[batch_indices])
        lr = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            grad += WEIGHT_DECAY * parameter
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - input_mean @ network.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
