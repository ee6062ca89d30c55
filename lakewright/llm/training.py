"""Shared training utilities: fold assignment, sampling of labelled documents, and an optimizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length

from lakewright.execution import materialize
from lakewright.llm.expressions import uniform


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``(doc_id, label, priority, text)``.

    ``labels`` has ``doc_id`` and ``label``. Null and conflicting labels are ignored. Sampling is
    deterministic by id; ``balanced`` gives each label an equal share, subject to available rows.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    doc_labels = doc_labels.filter(col("label") == col("top"))
    priority = uniform("doc_id")
    if balanced:
        doc_labels = doc_labels.join(labels.groupBy("label").count(), "label")
        priority = priority * col("count")
    ranked = doc_labels.select("doc_id", "label", priority.alias("priority"))
    sampled = ranked.orderBy("priority", "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label", "priority").agg(
        F.max("text").alias("text")
    )


def collect_texts(sample: DataFrame, max_bytes: int) -> tuple[pa.Array, list]:
    """Collect whole texts and labels from ``sample_labelled_documents``, up to ``max_bytes`` of text."""
    sample = materialize(sample.filter(octet_length("text").between(1, max_bytes)))
    sizes = sorted(sample.select("priority", octet_length("text")).collect())
    n_within_limit = int(
        np.searchsorted(np.cumsum([size for _, size in sizes]), max_bytes, "right")
    )
    if n_within_limit < len(sizes):
        sample = sample.filter(col("priority") < sizes[n_within_limit][0])
    table = sample.toArrow().sort_by("doc_id")
    return table["text"].combine_chunks(), table["label"].to_pylist()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Scatter-add the rows of ``values`` at ``indices`` (the gradient of an embedding lookup)."""
    return np.stack(
        [np.bincount(indices, column, n_rows) for column in values.T],
        1,
        dtype=np.float32,
    )


class Adam:
    """Adam optimizer that updates named weight arrays in place, each with its own learning rate."""

    def __init__(
        self, weights: dict[str, np.ndarray], learning_rates: dict[str, float]
    ):
        self.weights = weights
        self.rates = learning_rates
        self.steps = 0
        self.means = {name: np.zeros_like(array) for name, array in weights.items()}
        self.squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one optimization step to the weights named in ``gradients``."""
        self.steps += 1
        bias_correction = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            mean = self.means[name]
            mean_square = self.squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient * gradient - mean_square)
            self.weights[name] -= (
                self.rates[name]
                * bias_correction
                * mean
                / (np.sqrt(mean_square) + 1e-4)
            )
