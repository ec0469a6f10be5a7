"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from topupwatch.llm.training import Adam, sigmoid

_STEPS = 3000
_BATCH = 128
_RATE = 3e-3
_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    limits: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardise(self, features: np.ndarray) -> np.ndarray:
        """Clip features to the training range to avoid extrapolation, then standardise with training statistics."""
        return (np.clip(features, *self.limits) - self.centre) / self.scale

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the uncalibrated logits."""
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.forward(self.standardise(features))[1] / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    target_std: np.ndarray | float = 1.0,
    hidden_units: int = 32,
    seed: int = 0,
) -> Network:
    """Train on 80% of each class and calibrate on the held-out 20%.

    Each feature is scaled to a standard deviation of ``target_std``. If either class is missing, the
    network predicts the smoothed positive rate for every row.
    """
    num_features = features.shape[1]
    num_positives = labels.sum()
    bias = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
    parameters = (
        np.zeros((num_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        bias,
    )
    if num_positives in (0, len(labels)):
        return Network(
            np.zeros((2, num_features)),
            np.zeros(num_features),
            np.ones(num_features),
            *parameters
        )

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    features = features.astype(np.float64)
    limits = np.array([features.min(axis=0), features.max(axis=0)])
    network = Network(
        limits,
        features.mean(axis=0),
        (features.std(axis=0) + 0.01) / target_std,
        *parameters
    )
    inputs = network.standardise(features)
    _run_gradient_descent(
        network, inputs[~is_holdout], labels[~is_holdout], np.random.default_rng(seed)
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.forward(inputs[is_holdout])[1], labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled logits (Guo et al., ICML 2017).

    The targets are smoothed as in Platt scaling, so that a small, perfectly classified sample does not
    produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _run_gradient_descent(
    network: Network, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    for weights in (network.hidden_weights, network.output_weights):
        weights[:] = rng.normal(0, len(weights) ** -0.5, weights.shape)
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    optimiser = Adam(parameters, [_RATE] * len(parameters))
    for _ in range(_STEPS):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        hidden, logits = network.forward(inputs[batch_indices])
        logit_grads = (sigmoid(logits) - labels[batch_indices]) / _BATCH
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        optimiser.step(
            [
                inputs[batch_indices].T @ hidden_grads
                + _DECAY * network.hidden_weights,
                hidden_grads.sum(axis=0),
                logit_grads @ hidden + _DECAY * network.output_weights,
                logit_grads.sum(keepdims=True),
            ]
        )
