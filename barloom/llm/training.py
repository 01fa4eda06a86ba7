"""Shared classifier training utilities: bounded sampling of labelled texts, an L-BFGS optimiser and score calibration."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from barloom.llm.arrays import MIB, release_memory


@dataclass(frozen=True)
class SampleLimit:
    """Per-class size limits for the training sample. Texts that do not fit are skipped, never truncated."""

    documents: int = 6000
    text_bytes: int = 16 * MIB


@dataclass(frozen=True)
class LabelledTexts:
    """Distinct labelled texts. Each sample weight is proportional to the number of labelled rows the text represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> LabelledTexts:
    """Draw a stratified sample, by ``doc_id`` hash, of texts whose ``label_col`` is 0 or 1. Other labels are ignored."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sizes = documents.select(
        "doc_id", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    candidates = (
        sizes.join(valid_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("size").alias("size"))
        .persist()
    )
    class_counts = dict(candidates.groupBy("label").count().collect())
    selected = []
    for label in class_counts:
        remaining_bytes = limit.text_bytes
        for row in (
            candidates.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .take(limit.documents)
        ):
            if row.size <= remaining_bytes:
                selected.append({"doc_id": row.doc_id, "label": label})
                remaining_bytes -= row.size
    candidates.unpersist()

    sample_ids = pa.Table.from_pylist(
        selected, pa.schema({"doc_id": "int64", "label": "int64"})
    )
    sample_df = documents.select("doc_id", "text").join(
        broadcast(documents.sparkSession.createDataFrame(sample_ids)), "doc_id"
    )
    sample_df = sample_df.groupBy("doc_id", "label").agg(
        coalesce(F.max("text"), lit("")).alias("text")
    )
    sample = (
        sample_df.select("text", "label")
        .distinct()
        .toArrow()
        .sort_by([("text", "ascending"), ("label", "ascending")])
    )
    release_memory()
    sample_labels = sample["label"].to_numpy()
    weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)])[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    return LabelledTexts(
        sample["text"].combine_chunks(),
        sample_labels == 1,
        weights / weights.min(initial=np.inf),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting at the origin. ``objective`` returns (value, gradient)."""
    x, history = np.zeros(n_params), deque(maxlen=20)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while (trial := objective(x + step_size * direction))[
            0
        ] > value + 1e-4 * step_size * (gradient @ direction):
            step_size /= 2
            if step_size < 1e-10:
                return x
        step = step_size * direction
        grad_diff = trial[1] - gradient
        improvement = value - trial[0]
        x, (value, gradient) = x + step, trial
        if improvement <= 1e-8 * (1 + abs(value)) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result


@dataclass(frozen=True)
class Logistic:
    """Logistic regression over a small number of features. Predicts 0.5 if fitted on an empty dataset."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
    ) -> "Logistic":
        """Maximise the weighted likelihood with an L2 penalty of ``ridge``. The intercept is only weakly regularised."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        penalty = ridge * np.append(np.ones(features.shape[1]), 0.01)

        def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = design_matrix @ coefficients
            value = (
                weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
                + penalty @ coefficients**2 / 2
            )
            return (
                value,
                (weights * (sigmoid(log_odds) - labels)) @ design_matrix
                + penalty * coefficients,
            )

        *slopes, intercept = minimise(loss, design_matrix.shape[1])
        return cls(np.array(slopes), intercept)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(features @ self.slopes + self.intercept)
