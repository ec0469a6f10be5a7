"""Shared classifier training utilities: labelled examples, the logistic function and an optimiser."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from topupwatch.llm.sampling import bounded_sample


def select_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for rows with a non-null id and a ``label_col`` of 0 or 1."""
    labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return labels.where("doc_id IS NOT NULL AND label IN (0, 1)")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the distinct (``text``, ``label``) pairs for a sample of at most ``sample_size`` labels."""
    sampled_labels = broadcast(bounded_sample(labels, "doc_id", sample_size))
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return examples.select(coalesce("text", lit("")).alias("text"), "label").distinct()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser with per-parameter learning rates (Kingma and Ba, ICLR 2015); updates in place."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rates: list[np.ndarray | float]
    ):
        self._parameters = parameters
        self._rates = learning_rates
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to every parameter."""
        self._steps += 1
        state = self._parameters, self._rates, self._means, self._squares
        for param, learning_rate, first_moment, second_moment, gradient in zip(
            *state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**self._steps) / scale
