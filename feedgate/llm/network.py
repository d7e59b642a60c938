"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.003

# Every fifth row is held out from training to fit the temperature, provided that yields at least this many rows.
_MIN_CALIBRATION_ROWS = 20
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature for ``logits`` that maximizes the likelihood of ``labels``.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence on a few well-separated rows.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Fit the weights and biases of both layers using Adam, cross-entropy loss and linear learning rate decay."""
    w1 = rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN_UNITS))
    params = w1, b1, w2, b2 = [w1, *map(np.zeros, (HIDDEN_UNITS, HIDDEN_UNITS, 1))]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, TRAINING_STEPS + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        batch = inputs[batch_indices]
        hidden = np.maximum(batch @ w1 + b1, 0)
        logit_grad = (_sigmoid(hidden @ w2 + b2) - labels[batch_indices]) / BATCH_ROWS
        hidden_grad = np.outer(logit_grad, w2) * (hidden > 0)
        grads = (
            batch.T @ hidden_grad + WEIGHT_DECAY * w1,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden + WEIGHT_DECAY * w2,
            logit_grad.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, (first_moment, second_moment), grad in zip(params, moments, grads):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params


@dataclass(frozen=True)
class MlpClassifier:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        target_std: np.ndarray | float = 1,
        seed: int = 0,
    ) -> MlpClassifier:
        """Train on pre-shuffled rows, scaling each feature to ``target_std``. With no rows, the model predicts 0.5."""
        is_holdout = (np.arange(len(labels)) % 5 == 0) & (
            len(labels) >= 5 * _MIN_CALIBRATION_ROWS
        )
        samples = (
            features.astype(np.float64)
            if len(labels)
            else np.zeros((1, features.shape[1]))
        )
        mean = samples.mean(axis=0)
        scale = (samples.std(axis=0) + 1e-3) / target_std
        inputs = (features[~is_holdout] - mean) / scale
        network = cls(
            mean,
            scale,
            _train_with_adam(inputs, labels[~is_holdout], np.random.default_rng(seed)),
        )
        if not is_holdout.any():
            return network
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[is_holdout]), labels[is_holdout]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated logits. ``einsum`` keeps each row's floating-point rounding independent of its batch."""
        w1, b1, w2, b2 = self.layers
        hidden = np.einsum("rf,fh->rh", (features - self.centre) / self.scale, w1) + b1
        return np.einsum("rh,h->r", np.maximum(hidden, 0), w2) + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)
