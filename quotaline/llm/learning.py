"""Bounded samples of labelled documents, and probabilities from raw scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most: tuple[int, int], longest: int = 20_000, where: Column | None = None
) -> tuple[list[bytes], np.ndarray, float | None]:
    """Texts and 0/1 labels of at most ``most`` documents of class 0 and 1, and the share of class 1 in all labels.

    Documents are drawn by a hash of their id.  Texts of more than ``longest``
    characters are passed over, so the sample holds ``sum(most) * longest``
    characters at most and fits on the driver.  ``where`` restricts the label rows; NULL labels and
    documents without text are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1) if where is None else where & F.col(label_col).isin(0, 1))
    known = known.select(F.col("doc_id").alias("labelled"), F.col(label_col).cast("int").alias("label"))
    drawn = F.xxhash64("labelled", F.lit(11))
    sample = known.where("label = 0").orderBy(drawn).limit(most[0]).unionByName(
        known.where("label = 1").orderBy(drawn).limit(most[1])
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text").between(1, longest))
    rows = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("labelled", "text", "label").collect()
    rows.sort(key=lambda r: (r.labelled, r.text))
    share = known.agg(F.avg("label")).first()[0]
    return [r.text.encode() for r in rows], np.array([r.label for r in rows], np.int64), share


def fit_probability(scores: np.ndarray, labels: np.ndarray, share: float | None = None) -> tuple[float, float]:
    """Slope and offset of a logistic curve from scores to the probability of label 1.

    Labels are softened so that separable classes keep a finite slope.
    ``share`` reweights the sample to that share of label 1.
    """
    positive, negative = max(1, int((labels == 1).sum())), max(1, int((labels == 0).sum()))
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    weight = np.ones(len(labels))
    if share is not None:
        weight = np.where(labels == 1, share / positive, (1 - share) / negative) * len(labels)
    centre, scale = (scores.mean(), scores.std() or 1.0) if len(scores) else (0.0, 1.0)
    x = np.stack(((scores - centre) / scale, np.ones(len(scores))), axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - target)) + 1e-3 * w
        w -= np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)


def probability(scores: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores * curve[0] + curve[1], -500, 500)))
