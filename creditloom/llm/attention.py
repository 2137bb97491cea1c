"""Multiple-instance learning classifier with gated attention pooling.

Implements the model of Ilse, Tomczak and Welling (arXiv:1802.04712). Only bags are labelled, and
the attention mechanism learns which instances determine the label.
"""

from typing import NamedTuple

import numpy as np

from creditloom.llm.batches import positions_in_runs, start_offsets

ENCODING_SIZE = 24
ATTENTION_SIZE = 12
STEPS = 1200
BAGS_PER_STEP = 48
LARGE_BAG = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


class Bags(NamedTuple):
    """Non-empty bags stored contiguously in ``instances``, with one row per instance."""

    instances: np.ndarray
    sizes: np.ndarray

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-instance ``values`` within each bag."""
        return np.add.reduceat(values, start_offsets(self.sizes))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat per-bag ``values`` for each instance in the bag."""
        return np.repeat(values, self.sizes)

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at ``indices``."""
        sizes = self.sizes[indices]
        rows = np.repeat(start_offsets(self.sizes)[indices], sizes) + positions_in_runs(
            sizes
        )
        return Bags(self.instances[rows], sizes)


class Activations(NamedTuple):
    """Forward pass outputs. ``probability`` is per bag; all other fields are per instance."""

    encoding: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Weights of the instance encoder, the two attention branches and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialise a model with uniform attention that predicts 0.5 for every bag."""

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        return cls(
            encoder=init_weights(n_features, ENCODING_SIZE),
            encoder_bias=np.zeros(ENCODING_SIZE),
            content=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            gate=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            relevance=np.zeros(ATTENTION_SIZE),
            classifier=np.zeros(ENCODING_SIZE),
            bias=np.zeros(1),
        )

    def apply(self, bags: Bags) -> Activations:
        """Run the forward pass: encode instances, apply attention pooling and classify each bag."""
        encoding = np.tanh(bags.instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoding @ self.content)
        gate = _sigmoid(encoding @ self.gate)
        weights = np.exp((content * gate) @ self.relevance)
        attention = weights / bags.spread(bags.sum(weights))
        pooled = bags.sum(attention[:, None] * encoding)
        probability = _sigmoid(pooled @ self.classifier + self.bias)
        return Activations(encoding, content, gate, attention, probability)

    def gradients(self, bags: Bags, labels: np.ndarray) -> "GatedAttention":
        """Compute the gradient of the mean log loss with respect to each weight."""
        encoding, content, gate, attention, probability = self.apply(bags)
        d_logit = (probability - labels) / len(labels)
        d_scores = bags.spread(d_logit) * attention
        scores = encoding @ self.classifier
        d_relevance = d_scores * (scores - bags.spread(bags.sum(attention * scores)))
        d_product = np.outer(d_relevance, self.relevance)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoding = (1 - encoding**2) * (
            np.outer(d_scores, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        return GatedAttention(
            encoder=bags.instances.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            content=encoding.T @ d_content,
            gate=encoding.T @ d_gate,
            relevance=d_relevance @ (content * gate),
            classifier=d_scores @ encoding,
            bias=d_logit.sum(keepdims=True),
        )


def train(bags: Bags, labels: np.ndarray, seed: int) -> GatedAttention:
    """Fit a model to 0/1 labels with Adam. Return an untrained model if there are no bags.

    Bags with more than ``LARGE_BAG`` instances are not truncated, but are sampled less often to
    keep training steps cheap.
    """
    rng = np.random.default_rng(seed)
    model = GatedAttention.untrained(bags.instances.shape[1], rng)
    moments = [np.zeros((2, *weights.shape)) for weights in model]
    bag_weights = np.minimum(1, LARGE_BAG / bags.sizes)
    for step in range(1, STEPS + 1 if len(labels) else 0):
        batch = np.unique(
            rng.choice(len(labels), BAGS_PER_STEP, p=bag_weights / bag_weights.sum())
        )
        grads = model.gradients(bags.take(batch), labels[batch])
        lr = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(model, grads, moments):
            grad += WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
