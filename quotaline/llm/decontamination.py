"""Finds benchmark passages in training documents.

The test items are normalised to words and compiled into one generalised
suffix automaton, which holds every passage of every item.  Documents are
streamed through it word by word; the automaton tracks the longest passage
that ends at each word, so one pass finds every shared run of words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quotaline.llm.batches import emit_rows, fresh_name, quoted, saved, with_computed

# Words of test items held by one automaton (a few hundred MB per task at most); more items take more jobs.
MOST_ITEM_WORDS = 500_000

# Letters, digits and everything beyond ASCII stay, A-Z lower-cased; all else separates words.
_NORMAL = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(128)
) + bytes(range(128, 256))

_FINDS = pa.schema(
    {
        "digest": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(pa.int64()),
    }
)


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


class PassageAutomaton:
    """Suffix automaton over the word sequences of several items.

    A state stands for all passages that occur at the same places; ``length``
    is its longest one and ``link`` leads to the state of the next shorter
    suffixes.
    """

    def __init__(self, items: Iterable[tuple[int, list[bytes]]], window: int):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for item, words in items:
            if words:
                coded.append((item, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words]))
        for _, codes in coded:
            state = 0
            for c in codes:
                state = self._extend(state, c)
        self.shortest = min([window, *(len(codes) for _, codes in coded)])
        self._register(coded)

    def _add_state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, state: int, c: int) -> int:
        """The state of the passages ending in ``c`` after ``state``, on its own if longer ones share its place."""
        target, length = self.step[state][c], self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._add_state(length, self.link[target], dict(self.step[target]))
        self.link[target] = copy
        while state >= 0 and self.step[state].get(c) == target:
            self.step[state][c] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, c: int) -> int:
        if c in self.step[state]:
            return self._split(state, c)
        new = self._add_state(self.length[state] + 1, 0, {})
        while state >= 0 and c not in self.step[state]:
            self.step[state][c] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, c)
        return new

    def _register(self, coded: list[tuple[int, list[int]]]) -> None:
        """Record per state the items that have its window, and the items shorter than a window."""
        self.items: dict[int, set[int]] = {}
        self.short: dict[int, dict[int, set[int]]] = {}
        for item, codes in coded:
            state = 0
            for n, c in enumerate(codes, 1):
                state = self.step[state][c]
                if n >= self.window:
                    self.items.setdefault(self._window_state(state), set()).add(item)
            if len(codes) < self.window:
                self.short.setdefault(state, {}).setdefault(len(codes), set()).add(item)

    def _window_state(self, state: int) -> int:
        """The state whose passages include the last ``window`` words of ``state``'s."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word spans (end exclusive, merged, in order) covered by item windows, and those items."""
        if len(words) < self.shortest or not self.word_ids:
            return [], set()
        codes = np.fromiter(map(self.word_ids.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(np.diff(np.concatenate(([0], codes >= 0, [0]))))
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for start, end in zip(known[::2].tolist(), known[1::2].tolist()):
            if end - start >= self.shortest:
                self._scan_run(codes[start:end].tolist(), start, spans, found)
        return merged_spans(spans), found

    def _scan_run(self, codes: list[int], at: int, spans: list[tuple[int, int]], found: set[int]) -> None:
        state = matched = 0
        for end, c in enumerate(codes, at + 1):
            while state and c not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if c not in self.step[state]:
                continue
            state, matched = self.step[state][c], matched + 1
            if matched >= self.window:
                spans.append((end - self.window, end))
                found |= self.items[self._window_state(state)]
            if self.short:
                suffix = state
                while suffix > 0:
                    for length, items in self.short.get(suffix, {}).items():
                        if length <= matched:
                            spans.append((end - length, end))
                            found |= items
                    suffix = self.link[suffix]


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def mark_test_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    keep: list[str] | None = None,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> tuple[DataFrame, str]:
    """``docs`` with one more column of what it shares with the test items, and that column's name.

    The column is a struct: ``n_words``, ``spans`` (word spans ``start``,
    ``end`` covered by any ``window`` consecutive words of an item; an item
    of fewer words counts as a whole) and ``items`` (ids of the items with
    such a window, repeated item rows once, NULL ids left out).  A NULL or
    empty text has no words; items without words match nothing.  ``keep``
    names the columns of ``docs`` to return, all by default.  Items beyond
    ``MOST_ITEM_WORDS`` are split over several automata.  Each has a job of
    its own, so a task never holds two; the jobs write out what they find, and
    only texts with a find are looked up by it.  Up to that size documents are
    never shuffled.
    """
    named = items.select(F.col(quoted(item_col)).cast("long").alias("item"), F.col(quoted(item_text_col)).alias("text"))
    size = named.select(F.sum(F.length("text") / 4)).first()[0] or 0
    passes = int(size // MOST_ITEM_WORDS) + 1
    name = fresh_name(docs, "shared")
    keep = list(docs.columns if keep is None else keep)
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    shared = StructType(
        [StructField("n_words", LongType()), StructField("spans", ArrayType(span)), StructField("items", ArrayType(LongType()))]
    )
    arrow_shared = pa.struct(
        {"n_words": pa.int64(), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "items": pa.list_(pa.int64())}
    )
    needed = docs.select(*(quoted(c) for c in dict.fromkeys([*keep, text_col])))

    def packed(n: int):
        part = named.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).collect()
        automaton = PassageAutomaton([(r.item, normal_words((r.text or "").encode())) for r in part], window)
        return docs.sparkSession.sparkContext.broadcast(automaton)

    def described(n_words: int, spans: list[tuple[int, int]], found: Iterable[int | None]) -> dict:
        return {
            "n_words": n_words,
            "spans": [{"start": s, "end": e} for s, e in spans],
            "items": sorted(i for i in found if i is not None),
        }

    if passes == 1:
        automaton = packed(0)

        def scan():
            def columns(batch: pa.RecordBatch):
                texts = map(normal_words, batch.column(text_col).cast(pa.binary()).to_pylist())
                return [pa.array([described(len(w), *automaton.value.scan(w)) for w in texts], arrow_shared)]

            return columns

        return with_computed(needed, scan, [StructField(name, shared)], keep=keep), name

    finds = None
    for n in range(passes):
        automaton = packed(n)
        part = saved(_finds(docs.select(F.col(quoted(text_col)).cast("string").cast("binary").alias("text")), automaton))
        automaton.destroy()
        finds = part if finds is None else finds.unionByName(part)
    # Copies of a text have equal finds, so one row per part is enough.
    digest, of, found = fresh_name(needed, "digest"), fresh_name(needed, "of"), fresh_name(needed, "found")
    finds = finds.distinct().groupBy(F.col("digest").alias(of)).agg(F.collect_list(F.struct("spans", "items")).alias(found))
    looked_up = needed.withColumn(digest, F.unhex(F.sha2(F.col(quoted(text_col)).cast("string").cast("binary"), 256)))
    looked_up = looked_up.join(finds, F.col(digest) == F.col(of), "left").drop(digest, of)

    def unite():
        def columns(batch: pa.RecordBatch):
            rows = []
            for text, parts in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column(found).to_pylist()):
                spans = [(s["start"], s["end"]) for part in parts or () for s in part["spans"]]
                items = {i for part in parts or () for i in part["items"]}
                rows.append(described(len(normal_words(text)), merged_spans(spans), items))
            return [pa.array(rows, arrow_shared)]

        return columns

    return with_computed(looked_up, unite, [StructField(name, shared)], keep=keep), name


def _finds(texts: DataFrame, automaton) -> DataFrame:
    """``(digest, spans, items)`` of every text that shares a passage with the items of one automaton."""

    def rows():
        def found(batch: pa.RecordBatch):
            out = []
            for text in batch.column("text").to_pylist():
                spans, items = automaton.value.scan(normal_words(text))
                if spans:
                    spans = [{"start": s, "end": e} for s, e in spans]
                    items = sorted(i for i in items if i is not None)
                    out.append({"digest": hashlib.sha256(text).digest(), "spans": spans, "items": items})
            yield pa.RecordBatch.from_pylist(out, schema=_FINDS)

        return found

    return emit_rows(texts, rows, "digest binary, spans array<struct<start:long,end:long>>, items array<long>")


def covered_words(shared: str):
    """Words inside the marked spans."""
    return F.aggregate(f"{shared}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(shared: str, min_share: float = 0.05):
    """Whether item windows cover at least ``min_share`` of the words, and at least one."""
    hit = covered_words(shared)
    return (hit > 0) & F.coalesce(F.try_divide(hit, F.col(f"{shared}.n_words")) >= min_share, F.lit(False))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """The documents that test items do not contaminate, unchanged and with all their columns."""
    marked, shared = mark_test_passages(docs, items, window)
    return marked.where(~is_contaminated(shared, min_share)).drop(shared)


def cut_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` (in order) and the white space after them."""
    words = [m.span() for m in re.finditer(b"[^ ]+", text.translate(_NORMAL))]
    parts, done = [], 0
    for start, end in spans:
        parts.append(text[done : words[start][0]])
        done = words[end - 1][1]
        done += len(text[done:]) - len(text[done:].lstrip())
    return b"".join(parts) + text[done:]


def without_test_passages(
    docs: DataFrame, items: DataFrame, window: int = 13, most_words: int = 13, min_share: float = 0.05, text_col: str = "text"
) -> DataFrame:
    """``docs`` with the passages of test items cut from their texts; all documents and other columns stay.

    A passage goes when it has more than ``most_words`` words.  Where passages
    cover at least ``min_share`` of a document's words, all of them go.
    """
    marked, shared = mark_test_passages(docs, items, window, text_col=text_col)
    long = F.filter(f"{shared}.spans", lambda s: s["end"] - s["start"] > most_words)
    goes, cut = fresh_name(marked, "goes"), fresh_name(marked, "cut")
    marked = marked.withColumn(
        goes, F.when(is_contaminated(shared, min_share), F.col(f"{shared}.spans")).otherwise(long)
    ).drop(shared)

    def compute():
        def columns(batch: pa.RecordBatch):
            texts = batch.column(text_col)
            rows = zip(texts.cast(pa.binary()).to_pylist(), batch.column(goes).to_pylist())
            left = [cut_spans(t, [(s["start"], s["end"]) for s in spans]) if spans else t for t, spans in rows]
            return [pa.array(left, pa.binary()).cast(texts.type)]

        return columns

    out = with_computed(marked, compute, [StructField(cut, docs.schema[text_col].dataType)])
    return out.select(*(F.col(cut).alias(c) if c == text_col else quoted(c) for c in docs.columns))
