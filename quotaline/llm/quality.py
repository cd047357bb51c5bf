"""Document quality by regularised quadratic discriminant analysis.

A text is described by a few statistics: its length, the share of capitals,
digits and symbols, how often words and lines repeat.  Logarithms make them
roughly normal.  Each class has its own mean and covariance, the covariance
shrunk towards the common one, and a text is scored by the difference of its
log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from quotaline.llm.batches import fresh_name, quoted, with_computed
from quotaline.llm.learning import fit_probability, probability

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 0x80)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,"))
_SPACE = np.isin(_BYTES, list(b" \t\n\x0b\f\r"))
_SYMBOL = ~(_LETTER | _CAPITAL | _DIGIT | _STOP | _SPACE)
_GROUPS = np.stack((_LETTER, _CAPITAL, _DIGIT, _STOP, _SPACE, _SYMBOL)).astype(np.float64)


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of one text; NULL and empty texts have those of no characters at all."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, capitals, digits, stops, _, symbols = (_GROUPS @ counts).tolist()
    words, lines = text.split(), text.split(b"\n")
    n, size = len(words), len(text)
    share = counts[counts > 0] / max(1, size)
    known = len(set(words))
    short = sum(1 for w in words if len(w) <= 3)
    return [
        np.log1p(n),
        np.log((size - n + 2) / (n + 1)),
        np.log((capitals + 1) / (letters + capitals + 20)),
        np.log((digits + 1) / (size + 50)),
        np.log((stops + 1) / (n + 10)),
        np.log((symbols + 1) / (n + 10)),
        np.log((known + 1) / (n + 1)) / np.log(n + 10),
        np.log((len(set(lines)) + 1) / (len(lines) + 1)),
        np.log((short + 1) / (n + 5)),
        np.log((len(lines) + 1) / (n + 10)),
        float(-(share * np.log(share)).sum()),
    ]


@dataclass
class QualityModel:
    """Means, Cholesky factors of the inverse covariances and log determinants of both classes, and the curve."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    low: np.ndarray
    high: np.ndarray
    curve: tuple[float, float]

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density as label 1 less that as label 0; statistics outside those learned from count as the edge."""
        x = np.clip(x, self.low, self.high)
        density = [
            o - 0.5 * (((x - m) @ f) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)
        ]
        return density[1] - density[0]

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        x = np.array([statistics(t) for t in texts]).reshape(len(texts), -1)
        return probability(self.difference(x), self.curve) if len(texts) else np.zeros(0)


def train_quality(texts: list[bytes], labels: np.ndarray, share: float | None = None, shrink: float = 0.1) -> QualityModel:
    """Learn from documents marked good (1) or poor (0).

    ``shrink`` is the weight of the common covariance in each class's, and
    half as much goes to its diagonal.  ``share`` is the share of good
    documents to expect, by default that of the sample.  Without both classes
    every text gets the same score.
    """
    x = np.array([statistics(t) for t in [*texts, b""]])
    dims = x.shape[1]
    x = x[:-1]
    if len(set(labels.tolist())) < 2:
        flat, wide = np.zeros((2, dims)), np.full(dims, np.inf)
        return QualityModel(flat, np.zeros((2, dims, dims)), np.zeros(2), -wide, wide, (0.0, -5.0 if 0 in labels else 5.0))
    low, high = np.quantile(x, [0.001, 0.999], axis=0)
    x = np.clip(x, low, high)
    groups = [x[labels == k] for k in (0, 1)]
    means = np.array([g.mean(axis=0) for g in groups])
    spread = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    common = sum(spread) / len(x) + 1e-6 * np.eye(dims)
    factors, offsets = [], []
    for group, s in zip(groups, spread):
        own = len(group) / (len(group) + dims) * (1 - shrink)
        covariance = own * s / len(group) + (1 - own) * (common + 0.5 * np.diag(np.diag(common))) / 1.5
        inverse = np.linalg.cholesky(np.linalg.inv(covariance))
        factors.append(inverse)
        offsets.append(np.log(np.diag(inverse)).sum())
    model = QualityModel(means, np.array(factors), np.array(offsets), low, high, (1.0, 0.0))
    model.curve = fit_probability(model.difference(x), labels, share)
    return model


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None):
    """``docs`` with a ``double`` column from 0 (poor) to 1 (good), and that column's name.

    Whole texts are scored; NULL and empty ones like a text without characters.
    """
    name = fresh_name(docs, "quality")
    keep = list(docs.columns if keep is None else keep)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        def columns(batch: pa.RecordBatch):
            return [pa.array(shared.value.score(batch.column(text_col).cast(pa.binary()).to_pylist()))]

        return columns

    needed = docs.select(*(quoted(c) for c in dict.fromkeys([*keep, text_col])))
    return with_computed(needed, compute, [StructField(name, DoubleType())], keep), name
