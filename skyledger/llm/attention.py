"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of rows in a feature matrix, delimited by offsets. It has one label and at least one row.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from skyledger.llm.batches import sizes_to_offsets

Weights = dict[str, np.ndarray]

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 1000, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.005, 0.002


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Bag classifier that encodes each instance, pools the encodings with gated attention, and scores the result."""

    centre: np.ndarray
    weights: Weights

    def apply(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        return forward(self.weights, features - self.centre, offsets)

    @classmethod
    def constant(cls, width: int, label: bool) -> Self:
        """Return a model that predicts the same label for every bag."""
        weights = _init_weights(width, np.random.default_rng(0))
        weights["output_bias"][:] = 5 if label else -5
        return cls(np.zeros(width), weights)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> Self:
        """Train with Adam on the bag-level cross-entropy loss. Deterministic for a given input and seed."""
        rng = np.random.default_rng(seed)
        feature_mean = features.mean(axis=0, dtype=np.float64)
        weights = _init_weights(features.shape[1], rng)
        first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
        second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
        for step in range(1, _STEPS + 1):
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            bag_sizes = offsets[bags + 1] - offsets[bags]
            bounds = sizes_to_offsets(bag_sizes)
            rows = np.arange(bounds[-1]) + np.repeat(
                offsets[bags] - bounds[:-1], bag_sizes
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in compute_gradients(
                weights, features[rows] - feature_mean, bounds, labels[bags]
            ).items():
                if not name.endswith("bias"):
                    grad = grad + _WEIGHT_DECAY * weights[name]
                first_moment[name] += 0.1 * (grad - first_moment[name])
                second_moment[name] += 0.001 * (grad**2 - second_moment[name])
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return cls(feature_mean, weights)


def forward(weights: Weights, features: np.ndarray, offsets: np.ndarray) -> Activations:
    """Run the forward pass and return each layer's activations. ``attention`` sums to one within each bag."""
    bag_starts = offsets[:-1]
    bag_sizes = np.diff(offsets)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    scores = (content * gate) @ weights["relevance"]
    attention = np.exp(
        scores - np.repeat(np.maximum.reduceat(scores, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, probability)


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation."""
    encoded, content, gate, attention, pooled, probability = forward(
        weights, features, offsets
    )
    bag_sizes = np.diff(offsets)
    d_logits = (probability - labels) / len(labels)
    weighted_grad = np.repeat(d_logits, bag_sizes) * attention
    d_scores = weighted_grad * (
        encoded @ weights["output"] - np.repeat(pooled @ weights["output"], bag_sizes)
    )
    d_product = np.outer(d_scores, weights["relevance"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_grad, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoder = d_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "relevance": d_scores @ (content * gate),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _init_weights(width: int, rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "encoder": init_layer(width, _HIDDEN),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": init_layer(_HIDDEN, _ATTENTION),
        "gate": init_layer(_HIDDEN, _ATTENTION),
        "relevance": init_layer(_ATTENTION),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
