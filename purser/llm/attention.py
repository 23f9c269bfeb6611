"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each bag of instances has one label. The model embeds each instance, computes gated attention weights
within each bag, and applies a logistic output layer to the attention-weighted mean embedding.
"""

from dataclasses import dataclass

import numpy as np

from purser.llm.words import expand_ranges, counts_to_offsets


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Bags:
    """Non-empty bags stored as consecutive rows of ``features``; ``sizes`` holds each bag's instance count."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, bag_indices: np.ndarray) -> "Bags":
        _, row_indices = expand_ranges(
            counts_to_offsets(self.sizes)[bag_indices], self.sizes[bag_indices]
        )
        return Bags(self.features[row_indices], self.sizes[bag_indices])

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values, counts_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=0)


@dataclass(frozen=True)
class Training:
    """Hidden layer width and AdamW hyperparameters. ``batch`` is the number of bags per step."""

    width: int = 24
    steps: int = 1200
    batch: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class AttentionModel:
    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, config: Training) -> "AttentionModel":
        """Initialize a model that predicts 0.5 for every bag."""
        rng = np.random.default_rng(config.seed)
        width = config.width
        shapes = {
            "embed": (len(centre), width),
            "value": (width, width),
            "gate": (width, width),
            "attend": (width,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            centre,
            weights
            | {"shift": np.zeros(width), "score": np.zeros(width), "bias": np.zeros(1)},
        )

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, config: Training = Training()
    ) -> "AttentionModel":
        """Train on bags labelled 0 or 1. Training is deterministic for the same bags in the same order."""
        model = cls.untrained(bags.features.mean(axis=0, dtype=np.float64), config)
        rng = np.random.default_rng(config.seed)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in model.weights.items()}
            for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch_indices = rng.integers(len(labels), size=config.batch)
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, gradient in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-4)
                )
                model.weights[name] -= learning_rate * (
                    update + config.weight_decay * model.weights[name]
                )
        return model

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight within its bag."""
        *_, attention, _, probability = self._forward(bags)
        return probability, attention

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the weights."""
        weights = self.weights
        inputs, embedded, value, gate, attention, pooled, probability = self._forward(
            bags
        )
        d_logit = (probability - labels) / len(labels)
        d_pooled = bags.spread(np.outer(d_logit, weights["score"]))
        d_energy = attention * ((embedded - bags.spread(pooled)) * d_pooled).sum(axis=1)
        d_gated = np.outer(d_energy, weights["attend"])
        d_value = d_gated * gate * (1 - value**2)
        d_gate = d_gated * value * gate * (1 - gate)
        d_embedded = (
            attention[:, None] * d_pooled
            + d_value @ weights["value"].T
            + d_gate @ weights["gate"].T
        )
        d_linear = d_embedded * (1 - embedded**2)
        return {
            "embed": inputs.T @ d_linear,
            "shift": d_linear.sum(axis=0),
            "value": embedded.T @ d_value,
            "gate": embedded.T @ d_gate,
            "attend": (value * gate).T @ d_energy,
            "score": pooled.T @ d_logit,
            "bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, bags: Bags) -> tuple[np.ndarray, ...]:
        weights = self.weights
        inputs = bags.features - self.centre
        embedded = np.tanh(inputs @ weights["embed"] + weights["shift"])
        value = np.tanh(embedded @ weights["value"])
        gate = _sigmoid(embedded @ weights["gate"])
        energy = (value * gate) @ weights["attend"]
        attention = np.exp(energy - bags.spread(bags.reduce(np.maximum, energy)))
        attention /= bags.spread(bags.reduce(np.add, attention))
        pooled = bags.reduce(np.add, attention[:, None] * embedded)
        probability = _sigmoid(pooled @ weights["score"] + weights["bias"])
        return inputs, embedded, value, gate, attention, pooled, probability
