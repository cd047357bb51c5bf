"""Toxic documents by a string-kernel support vector machine.

Words are compared by the letters they share in order, gaps allowed (a
subsequence kernel), so an insult with dots, spaces or foreign letters put in
still resembles itself.  A sentence is the sum of its words, seen through
their similarity to a set of landmark words (Nystrom features).  A linear
support vector machine on these features scores sentences, and the worst
sentence decides about the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from quotaline.llm.batches import fresh_name, quoted, with_computed
from quotaline.llm.learning import fit_probability, probability

# Letters of a subsequence, the widest stretch of a word it may span, and the weight of every letter left out.
LETTERS, SPAN, GAP = 3, 7, 0.6
# Longer words are taken in overlapping pieces of this many bytes.
PIECE = 24
# Sentences end at . ! ? or after this many words.
SENTENCE = 24
# Words remembered per task.
MOST_WORDS = 400_000

_OFFSETS = [(a, b, GAP ** (b - 2)) for a, b in combinations(range(1, SPAN), LETTERS - 1)]
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
# Six-bit symbols: 0 pads; a-z, digits, and bytes beyond ASCII folded together.
_SYMBOLS = np.array(
    [b - 96 if 97 <= b <= 122 else b - 21 if 48 <= b <= 57 else 37 + b % 27 if b >= 0x80 else 0 for b in range(256)], np.int32
)


def _pieces(word: bytes) -> list[bytes]:
    word = word.translate(_LOWER, _MARKS)
    if len(word) <= PIECE:
        return [word]
    return [word[k : k + PIECE] for k in range(0, len(word) - PIECE // 2, PIECE // 2)]


def _subsequences(words: list[bytes]):
    """``(rows, code, weight)`` of letter triples, position by position; weights make every word of length one."""
    packed = np.frombuffer(b"".join(w.ljust(PIECE, b"\0") for w in words), np.uint8).reshape(-1, PIECE)
    letters = np.concatenate((_SYMBOLS[packed], np.zeros((len(words), SPAN), np.int32)), axis=1)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    squares = np.zeros(PIECE + 1)
    for _, b, weight in _OFFSETS:
        squares += np.maximum(0, np.arange(PIECE + 1) - b) * weight**2
    norm = 1 / np.sqrt(np.maximum(squares, 1e-9))[sizes]
    for at in range(int(sizes.max(initial=0)) - LETTERS + 1):
        for a, b, weight in _OFFSETS:
            rows = np.flatnonzero(sizes > at + b)
            if len(rows):
                code = letters[rows, at] << 12 | letters[rows, at + a] << 6 | letters[rows, at + b]
                yield rows, code, norm[rows] * weight


class Vocabulary(dict):
    """Numbers for raw words in order of appearance; ``new`` lists those not scored yet."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


def _numbered(text: bytes | None, vocabulary: Vocabulary) -> np.ndarray:
    """Word numbers of a text; letters set apart by spaces (``i d i o t``) also count as one word after them.

    A word repeated at once counts as one.
    """
    words = (text or b"").split()
    numbers = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    single = np.fromiter(map(len, words), np.int64, len(words)) == 1
    if single[2:].any() and (single[2:] & single[1:-1] & single[:-2]).any():
        edges = np.flatnonzero(np.diff(np.concatenate(([0], single, [0]))))
        runs = [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= 3]
        joined = [vocabulary[b"".join(words[a:b])] for a, b in runs]
        numbers = np.insert(numbers, [b for _, b in runs], joined)
    return numbers[np.diff(numbers, prepend=-1) != 0]


def _sentence_starts(ends: np.ndarray) -> np.ndarray:
    """Where sentences start, given which words end one; long ones are cut every ``SENTENCE`` words."""
    starts = np.concatenate(([0], np.flatnonzero(ends[:-1]) + 1))
    long_ = np.diff(np.append(starts, len(ends)))
    extra = [np.arange(s + SENTENCE, s + n, SENTENCE) for s, n in zip(starts[long_ > SENTENCE], long_[long_ > SENTENCE])]
    return np.sort(np.concatenate((starts, *extra))) if extra else starts


def _ends_sentence(words: list[bytes]) -> np.ndarray:
    return np.array([w[-1] in b".!?" for w in words], bool)


@dataclass
class ToxicityModel:
    """The trained machine: a weight per letter triple, the sentence offset and the probability curve."""

    weights: np.ndarray
    offset: float
    curve: tuple[float, float]

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        parts = [_pieces(w) for w in words]
        flat = [p for word in parts for p in word]
        scores = np.zeros(len(flat), np.float64)
        for rows, code, weight in _subsequences(flat):
            scores[rows] += self.weights[code] * weight
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        return np.bincount(owner, scores, len(words))

    def scorer(self):
        """A function from texts to the probability that each is toxic; it remembers words between calls."""
        state = {"words": Vocabulary(), "scores": np.zeros(0), "ends": np.zeros(0, bool)}

        def score(texts: list[bytes | None]) -> np.ndarray:
            if len(state["words"]) > MOST_WORDS:
                state.update(words=Vocabulary(), scores=np.zeros(0), ends=np.zeros(0, bool))
            vocabulary = state["words"]
            numbered = [_numbered(t, vocabulary) for t in texts]
            if vocabulary.new:
                state["scores"] = np.concatenate((state["scores"], self.word_scores(vocabulary.new)))
                state["ends"] = np.concatenate((state["ends"], _ends_sentence(vocabulary.new)))
                vocabulary.new = []
            worst = [
                np.add.reduceat(state["scores"][n], _sentence_starts(state["ends"][n])).max() if len(n) else 0.0
                for n in numbered
            ]
            return probability(np.array(worst) + self.offset, self.curve)

        return score


def _landmarks(docs: list[np.ndarray], labels: np.ndarray, words: list[bytes], count: int) -> list[bytes]:
    """Words that mark toxic documents most, and for the rest words that mark clean ones or are common."""
    seen = np.zeros((2, len(words)))
    for numbers, label in zip(docs, labels):
        seen[label, np.unique(numbers)] += 1 / (labels == label).sum()
    seen[:, np.fromiter(map(len, words), np.int64, len(words)) < LETTERS] = 0
    marks = np.argsort(3 * seen[0] - seen[1], kind="stable")[: count * 3 // 4]
    usual = np.argsort(-seen[0], kind="stable")[: count - len(marks)]
    chosen = dict.fromkeys(_pieces(words[w])[0] for w in [*marks, *usual])
    return [w for w in chosen if len(w) >= LETTERS]


def _svm(x: np.ndarray, rows: np.ndarray, y: np.ndarray, weight: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss on some ``rows`` of ``x``, by Newton steps over those inside the margin.

    The last column of ``x`` is 1.  Rows are taken in blocks, to copy little.
    """
    w, ridge = start, np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    blocks = [slice(k, k + 20_000) for k in range(0, len(rows), 20_000)]
    for _ in range(25):
        left, right = ridge.copy(), np.zeros(len(w))
        for block in blocks:
            a = x[rows[block]]
            inside = y[block] * (a @ w) < 1
            a, c = a[inside], weight[block][inside]
            left += (a * np.float32(c)[:, None]).T @ a
            right += a.T @ (c * y[block][inside])
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train_toxicity(
    texts: list[bytes], labels: np.ndarray, share: float | None = None, landmarks: int = 192, cost: float = 10.0
) -> ToxicityModel:
    """Learn from whole documents marked toxic (1) or clean (0).

    A toxic document need not be toxic throughout: its sentences start with
    its label, and in later rounds only its two worst ones keep it.  Every
    fourth document of a class is kept apart to fit the probabilities.  ``share`` is the
    share of toxic documents to expect, by default that of the sample.
    Without both classes the model gives every text the same score.
    """
    empty = np.zeros(1 << 6 * LETTERS)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(empty, 0.0, (0.0, 5.0 if labels.any() else -5.0))
    vocabulary = Vocabulary()
    docs = [_numbered(t, vocabulary) for t in texts]
    words, ends = vocabulary.new, _ends_sentence(vocabulary.new)
    apart = np.concatenate([np.flatnonzero(labels == k)[3::4] for k in (0, 1)])
    fitted = ~np.isin(np.arange(len(docs)), apart)
    marks = _landmarks([d for d, f in zip(docs, fitted) if f], labels[fitted], words, landmarks)
    # One row per letter triple that any landmark has; all other triples share the last row, which is zero.
    used = np.unique(np.concatenate([code for _, code, _ in _subsequences(marks)]))
    place = np.full(len(empty), len(used), np.int32)
    place[used] = np.arange(len(used))
    compact = np.zeros((len(used) + 1, len(marks)), np.float32)
    for rows, code, weight in _subsequences(marks):
        np.add.at(compact, (place[code], rows), weight)
    values, vectors = np.linalg.eigh((compact.T @ compact).astype(np.float64))
    good = values > 1e-4 * values.max()
    whiten = (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)

    def features(numbers: np.ndarray) -> np.ndarray:
        parts = [_pieces(words[n]) for n in numbers.tolist()]
        flat = [p for word in parts for p in word]
        near = np.zeros((len(flat), len(marks)), np.float32)
        for rows, code, weight in _subsequences(flat):
            hit = place[code] < len(used)
            near[rows[hit]] += compact[place[code[hit]]] * weight[hit, None].astype(np.float32)
        return np.add.reduceat(near, np.cumsum([0] + [len(p) for p in parts[:-1]]), axis=0) @ whiten

    starts = [_sentence_starts(ends[numbers]) if len(numbers) else np.zeros(0, np.int64) for numbers in docs]
    owner = np.repeat(np.arange(len(docs)), [len(s) for s in starts])
    x, filled = np.ones((len(owner), whiten.shape[1] + 1), np.float32), 0
    for at in range(0, len(docs), 50):
        known, place_of = np.unique(np.concatenate(docs[at : at + 50]), return_inverse=True)
        seen, done = features(known) if len(known) else None, 0
        for numbers, begins in zip(docs[at : at + 50], starts[at : at + 50]):
            if len(numbers):
                own = seen[place_of[done : done + len(numbers)]]
                x[filled : filled + len(begins), :-1] = np.add.reduceat(own, begins, axis=0)
                filled, done = filled + len(begins), done + len(numbers)
    use = fitted[owner]
    toxic = labels[owner] == 1
    w = np.zeros(x.shape[1])
    for turn in range(4):
        if turn:
            order = np.lexsort((-(x @ w), owner))
            rank = np.empty(len(order), np.int64)
            begins = np.flatnonzero(np.concatenate(([True], np.diff(owner[order]) > 0)))
            rank[order] = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
            use = fitted[owner] & (~toxic | (rank < 2))
        rows = np.flatnonzero(use)
        y = np.where(toxic, 1.0, -1.0)[rows]
        balance = np.where(y > 0, (y < 0).sum() / max(1, (y > 0).sum()), 1.0) if turn == 0 else np.ones(len(y))
        w = _svm(x, rows, y, cost * balance, w)
    triples = np.zeros(1 << 6 * LETTERS)
    triples[used] = compact[:-1] @ (whiten @ w[:-1])
    model = ToxicityModel(triples, float(w[-1]), (1.0, 0.0))
    worst = np.full(len(docs), w[-1])
    np.maximum.at(worst, owner, x @ w)
    if len(set(labels[apart].tolist())) < 2:
        apart = np.arange(len(docs))
    model.curve = fit_probability(worst[apart], labels[apart], share)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None):
    """``docs`` with a ``double`` column from 0 (clean) to 1 (toxic), and that column's name.

    Whole texts are scored; NULL, empty and blank ones get the score of a text without any insult.
    """
    name = fresh_name(docs, "toxicity")
    keep = list(docs.columns if keep is None else keep)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        score = shared.value.scorer()

        def columns(batch: pa.RecordBatch):
            texts = batch.column(text_col).cast(pa.binary())
            parts = [score(texts[k : k + 500].to_pylist()) for k in range(0, len(texts), 500)]
            return [pa.array(np.concatenate(parts) if parts else np.zeros(0))]

        return columns

    needed = docs.select(*(quoted(c) for c in dict.fromkeys([*keep, text_col])))
    return with_computed(needed, compute, [StructField(name, DoubleType())], keep), name


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, unchanged and with all their columns."""
    scored, name = with_toxicity(docs, model, text_col)
    return scored.where(F.col(name) < threshold).drop(name)
