"""Labelled texts to fit a classifier on, and the split that keeps others for testing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.llm.tables import utf8


def in_fold(fold: int, folds: int) -> Column:
    """Whether a row's ``doc_id`` falls in this fold, by the CRC-32 of its digits; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, at_most: int, most_bytes: int = 64 << 20) -> tuple[list[bytes], np.ndarray]:
    """Up to ``at_most`` texts of ``most_bytes`` together with their 0 or 1 label, the same ones on every run.

    Rows are chosen by a hash of ``doc_id`` among the labelled rows for which ``usable`` holds; only the
    chosen texts reach the driver.  Texts of over an eighth of the limit are left out.
    """
    rows = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"), usable.alias("usable"))
    rows = rows.where("usable and label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(at_most)
    texts = documents.select(F.col("doc_id").alias("id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    sizes = texts.join(F.broadcast(rows), "id").select("id", "label", "size").where(F.col("size") <= most_bytes // 8)
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id"))  # over at most at_most rows
    chosen = sizes.withColumn("so_far", so_far).where(F.col("so_far") <= most_bytes).select("id", "label").distinct()
    table = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow()
    table = table.sort_by("id")
    return utf8(table["text"].combine_chunks()), table["label"].to_numpy().astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Gradient steps with running means of the gradient and its square, over a list of arrays."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.n += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, gradients):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.n)) / (np.sqrt(s / (1 - 0.999**self.n)) + 1e-8)
