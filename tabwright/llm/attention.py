"""A multiple-instance learning classifier with gated attention (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabwright.llm.ragged import Ragged
from tabwright.llm.training import Adam

ENCODING_SIZE = 24
ATTENTION_SIZE = 12
BATCH_SIZE = 96
TRAINING_STEPS = 800
LEARNING_RATE = 0.02
WEIGHT_DECAY = 3e-4


class Activations(NamedTuple):
    """Layer outputs of a forward pass. The first four have one row per instance, the rest one row per bag."""

    encodings: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Encodes each instance, applies attention pooling within each bag, and scores the pooled encoding.

    A bag is one row of a ``Ragged`` array of feature vectors. Bags must be non-empty.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, n_features: int, rng: np.random.Generator) -> AttentionNetwork:
        """Return a network with randomly initialized weights."""
        shapes = {
            "encoder": (n_features, ENCODING_SIZE),
            "content": (ENCODING_SIZE, ATTENTION_SIZE),
            "gate": (ENCODING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
            "output": (ENCODING_SIZE,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            {
                **weights,
                "encoder_bias": np.zeros(ENCODING_SIZE),
                "output_bias": np.zeros(1),
            }
        )

    @classmethod
    def fit(cls, bags: Ragged, labels: np.ndarray, seed: int = 0) -> AttentionNetwork:
        """Train a network by minimizing binary cross-entropy, given one 0/1 label per bag."""
        rng = np.random.default_rng(seed)
        network = cls.random(bags.values.shape[1], rng)
        optimizer = Adam(network.weights)
        for step in range(TRAINING_STEPS):
            batch_indices = rng.choice(
                len(bags), min(BATCH_SIZE, len(bags)), replace=False
            )
            gradients = network.gradients(
                bags.take(batch_indices), labels[batch_indices]
            )
            regularized = {
                name: gradient + WEIGHT_DECAY * network.weights[name]
                for name, gradient in gradients.items()
            }
            optimizer.step(regularized, LEARNING_RATE * (1 - step / TRAINING_STEPS))
        return network

    def forward(self, bags: Ragged) -> Activations:
        """Run a forward pass and return all activations. Attention weights sum to one within each bag."""
        weights = self.weights
        encodings = np.tanh(bags.values @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encodings @ weights["content"])
        gates = _sigmoid(encodings @ weights["gate"])
        logits = (content * gates) @ weights["attention"]
        exp_logits = np.exp(
            logits - bags.spread(np.maximum.reduceat(logits, bags.starts))
        )
        attention = exp_logits / bags.spread(np.add.reduceat(exp_logits, bags.starts))
        pooled = np.add.reduceat(attention[:, None] * encodings, bags.starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encodings, content, gates, attention, pooled, scores)

    def gradients(self, bags: Ragged, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        encodings, content, gates, attention, pooled, scores = self.forward(bags)
        errors = (scores - labels) / len(bags)
        instance_errors = bags.spread(errors) * attention
        grad_logits = instance_errors * (
            (encodings - bags.spread(pooled)) @ weights["output"]
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * gates * (1 - content**2)
        grad_gates = grad_product * content * gates * (1 - gates)
        grad_encodings = np.outer(instance_errors, weights["output"])
        grad_encodings += (
            grad_content @ weights["content"].T + grad_gates @ weights["gate"].T
        )
        grad_preactivation = grad_encodings * (1 - encodings**2)
        return {
            "encoder": bags.values.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encodings.T @ grad_content,
            "gate": encodings.T @ grad_gates,
            "attention": grad_logits @ (content * gates),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
