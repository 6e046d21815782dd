"""Shared training utilities for the text classifiers: bounded sampling and an optimizer."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Sample:
    """Deduplicated, untruncated texts ordered by content hash, with their 0/1 labels.

    ``positive_share`` is the fraction of positives among all labels, including unsampled ones.
    """

    texts: pa.Array
    labels: np.ndarray
    positive_share: float

    def without_empty_texts(self) -> Self:
        has_words = (
            pc.binary_length(pc.ascii_trim_whitespace(self.texts)).to_numpy() > 0
        )
        return replace(
            self, texts=self.texts.filter(has_words), labels=self.labels[has_words]
        )

    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


@dataclass(frozen=True)
class ConstantScore:
    """Fallback model for a sample that lacks a class. Predicts the only label present, or 0."""

    value: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.value)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> Sample:
    """Sample labelled texts by id hash, up to ``max_rows`` rows and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and a text that
    has both counts as 1. If ``balanced``, each class gets half of the row and byte limits.
    """
    strata = [[0], [1]] if balanced else [[0, 1]]
    id_hash = xxhash64("doc_id")
    valid_labels = (
        labels.filter(
            col("doc_id").isNotNull() & col("label").cast("double").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
    )
    counts = dict(valid_labels.groupBy("label").count().collect())
    sampled_labels = valid_labels.limit(0)
    rows_per_stratum = max_rows // len(strata)
    for stratum in strata:
        # Only the lowest hashes can be selected, so filter out the rest before the single-task limit.
        fraction = (2 * rows_per_stratum + 100) / (
            sum(counts.get(label, 0) for label in stratum) + 1
        )
        candidates = valid_labels.filter(
            col("label").isin(stratum) & (id_hash / 2.0**64 + 0.5 < fraction)
        )
        sampled_labels = sampled_labels.union(
            candidates.orderBy(id_hash, "doc_id").limit(rows_per_stratum)
        )

    bytes_per_stratum = max_bytes // len(strata)
    text_bytes = octet_length("text")
    stratum_window = Window.partitionBy(col("label") % len(strata)).orderBy(
        xxhash64("text"), "text"
    )
    rows = (
        docs.select("doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn(
            "bytes",
            F.sum(when(text_bytes <= bytes_per_stratum, text_bytes)).over(
                stratum_window
            ),
        )
        .filter(greatest("bytes", text_bytes) <= bytes_per_stratum)
        .select(xxhash64("text").alias("draw"), "text", "label")
        .toArrow()
        .sort_by("draw")
    )
    positive_share = counts.get(1, 0) / max(sum(counts.values()), 1)
    return Sample(
        rows["text"].combine_chunks(),
        rows["label"].to_numpy().astype(np.float32),
        positive_share,
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with weight decay. Updates ``weights`` in place."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr_scale: float = 1.0) -> None:
        """Apply one update, with the learning rate multiplied by ``lr_scale``."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            denominator = np.sqrt(self._squares[name] / (1 - 0.999**self._steps)) + 1e-8
            update = mean / denominator + self._decay * self._weights[name]
            self._weights[name] -= lr_scale * self._rate * update
