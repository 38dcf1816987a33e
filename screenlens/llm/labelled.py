"""Shared utilities for supervised operators: the holdout split, bounded training samples and calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from screenlens.llm.corpus import select_texts

# Default cap on the fraction of a label's byte budget that a single sampled text may use.
MAX_TEXT_SHARE = 1 / 16


@dataclass(frozen=True)
class Sample:
    """Distinct texts with binary labels. ``weights`` restore the class proportions of the full labelled dataset."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model mapping a few document features to the probability of label 1 (Platt, 1999)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        penalty: float = 0.1,
    ) -> "Calibration":
        """Fit by Newton's method on standardised features. The L2 penalty keeps slopes finite on separable data."""
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-9)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        coefs = np.zeros(design.shape[1])
        step = np.ones_like(coefs)

        def loss(candidate: np.ndarray) -> float:
            log_losses = np.logaddexp(0, (1 - 2 * labels) * (design @ candidate))
            return weights @ log_losses + penalty * candidate @ candidate / 2

        while np.abs(step).max() > 1e-6:
            probs = sigmoid(design @ coefs)
            hessian = (
                design.T * (weights * probs * (1 - probs))
            ) @ design + penalty * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian, design.T @ (weights * (probs - labels)) + penalty * coefs
            )
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs -= step
        slopes = coefs[:-1] / scale
        return cls(slopes, coefs[-1] - mean @ slopes)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.slopes + self.intercept)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of ``doc_id`` values held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def get_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``column`` (aliased to ``label``) for the training split."""
    return labels.where(~is_held_out()).select("doc_id", col(column).alias("label"))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    max_text_share: float = MAX_TEXT_SHARE,
) -> Sample:
    """Sample up to ``max_rows`` untruncated texts and ``max_bytes`` bytes per label, in order of text hash.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and 1 takes precedence if an
    id has both. Texts are deduplicated. Sampling runs on metadata, so only the selected texts are collected to the driver.

    Texts larger than ``max_bytes * max_text_share`` bytes are excluded so that a few long texts cannot dominate the
    sample. Set ``max_text_share`` to 1 to allow any text that fits in ``max_bytes``.
    """
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("long").alias("label"))
    )
    texts = select_texts(docs).withColumn("ticket", xxhash64("text"))
    candidates = (
        texts.select("doc_id", "ticket", octet_length("text").alias("n_bytes"))
        .join(valid_labels, "doc_id")
        .groupBy("ticket")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("label").alias("label"),
            F.max("n_bytes").alias("n_bytes"),
        )
        .where(col("n_bytes") <= max_bytes * max_text_share)
    )
    negatives, positives = (
        candidates.where(f"label = {label}").orderBy("ticket").limit(max_rows)
        for label in (0, 1)
    )
    sample_pdf = negatives.union(positives).toArrow().to_pandas().sort_values("ticket")
    sample_pdf = sample_pdf[
        sample_pdf.groupby("label")["n_bytes"].cumsum() <= max_bytes
    ]

    sample_keys = docs.sparkSession.createDataFrame(
        pa.Table.from_pandas(sample_pdf, preserve_index=False)
    )
    sample_table = (
        texts.join(broadcast(sample_keys), ["doc_id", "ticket"])
        .distinct()
        .toArrow()
        .sort_by("ticket")
    )
    sample_labels = sample_table["label"].to_numpy()
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    weights = (
        np.array([label_counts[label] for label in sample_labels], float)
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    return Sample(
        sample_table["text"].combine_chunks(),
        sample_labels,
        weights * len(weights) / max(weights.sum(), 1),
    )
