"""Finds personal data: e-mail and IP addresses, payment cards and phone numbers.

Patterns with checks (digit counts, Luhn sums) find what is written by the
book.  A character tagger, trained on spans marked in the corpus itself and on
disguised copies of them (``name (at) host (dot) com``), adds what they miss.
It reads overlapping windows; where two windows cover a character, the one
with more context around it decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from quotaline.llm.batches import fresh_name, quoted, with_computed
from quotaline.llm.tagger import CharTagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No match can start inside a run of digits, so later digits of a long run are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every kind needs a digit or an at sign, plain or written out; a bare "at" counts before a host with a bare "dot".
_WRITTEN_AT = re.compile(r"[(\[{] ?at ?[)\]}]|\bat\s+[a-z0-9-]+\s+dot\s", re.IGNORECASE)
_HINT = re.compile("[0-9@]|" + _WRITTEN_AT.pattern, re.IGNORECASE)
# How disguised addresses write the at sign and the dots.
_STYLES = ((" (at) ", " (dot) "), ("[at]", "."), (" [at] ", " [dot] "), ("(at)", "."), (" at ", " dot "))

# Character classes for the tagger: letters by case, digits, marks that the kinds use, all else.
_MARKS = "@.-+()[]{}_% \n:,"
_CLASSES = {c: 7 + k for k, c in enumerate(_MARKS)}
_SYMBOLS = 7 + len(_MARKS) + 6
_SPELLED = {c: 7 + len(_MARKS) + k for k, c in enumerate("atdo")}
_TABLE = np.array(
    [
        _SPELLED.get(c.lower()) or _CLASSES.get(c) or (1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4)
        for c in map(chr, range(128))
    ]
)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From the at signs outwards, which finds what a pattern with a leading name would, in linear time."""
    free = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in _NAME:
            start -= 1
        if start < host.start():
            free = host.end()
            yield start, free


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of everything the patterns find, by start and then in the order of ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if any(d in text for d in "0123456789"):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for kind, pattern, low, high in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = _digits(m[0])
                if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], np.where(codes < 0x2000, 5, 6))


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows around everything that can belong to personal data."""
    starts: dict[int, None] = {}
    for m in _HINT.finditer(text):
        first = max(0, m.start() // STRIDE - 1)
        starts.update({k * STRIDE: None for k in (first, first + 1) if k * STRIDE < len(text)})
    return list(starts)


def _cut(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate((codes, np.zeros(WINDOW, codes.dtype)))
    return padded[np.array(starts, np.int64)[:, None] + np.arange(WINDOW)]


def _span_tags(text: str, spans: list[tuple[int, str, int]]) -> np.ndarray:
    """0 outside; kind k starts with 2k + 1 and goes on with 2k + 2."""
    tags = np.zeros(len(text) + WINDOW, np.int64)
    for a, kind, b in spans:
        tags[a:b] = 2 * KINDS.index(kind) + 2
        tags[a] -= 1
    return tags


def _disguised(text: str, spans: list[tuple[int, str, int]], style: int) -> tuple[str, list[tuple[int, str, int]]]:
    """The text with its e-mail addresses written out, and its spans at their new places."""
    at, dot = _STYLES[style % len(_STYLES)]
    parts, moved, done, shift = [], [], 0, 0
    for a, kind, b in spans:
        if a < done:
            continue
        body = text[a:b]
        if kind == "email":
            name, host = body.split("@")
            body = name + at + host.replace(".", dot)
        parts += [text[done:a], body]
        moved.append((a + shift, kind, a + shift + len(body)))
        shift += len(body) - (b - a)
        done = b
    return "".join(parts) + text[done:], moved


def train_tagger(texts: list[str], most_windows: int = 2000) -> CharTagger:
    """Learn from the spans that the patterns mark in ``texts``, as they stand and with disguised addresses."""
    windows, tags = [np.zeros((1, WINDOW), np.int64)], [np.zeros((1, WINDOW), np.int64)]
    # Patterns leave addresses that are already written out unmarked, which would teach the tagger to pass them over.
    for k, text in enumerate(t for t in texts if not _WRITTEN_AT.search(t)):
        spans = pattern_spans(text)
        versions = [(text, spans)]
        if any(kind == "email" for _, kind, _ in spans):
            versions.append(_disguised(text, spans, k))
        for body, marked in versions:
            starts = window_starts(body)
            if starts:
                windows.append(_cut(symbols(body), starts))
                tags.append(_span_tags(body, marked)[np.array(starts)[:, None] + np.arange(WINDOW)])
    windows, tags = np.concatenate(windows), np.concatenate(tags)
    if len(windows) > most_windows:
        chosen = np.random.default_rng(1).permutation(len(windows))[:most_windows]
        windows, tags = windows[chosen], tags[chosen]
    tagger = CharTagger(_SYMBOLS, 2 * len(KINDS) + 1)
    tagger.train(windows, tags, epochs=18)
    return tagger


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[int, str, int]]]:
    """What the tagger finds in each text, overlapping windows reconciled."""
    starts = [window_starts(t) for t in texts]
    cuts = [_cut(symbols(t), s) for t, s in zip(texts, starts) if s]
    if not cuts:
        return [[] for _ in texts]
    windows = np.concatenate(cuts)
    decoded = np.concatenate([tagger.decode(windows[k : k + 2048]) for k in range(0, len(windows), 2048)])
    # Distance to the nearer end of the window; ends of the text do not count against it.
    context = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    out, at = [], 0
    for text, begins in zip(texts, starts):
        tags, trust = np.zeros(len(text) + WINDOW, np.int64), np.full(len(text) + WINDOW, -1)
        for begin in begins:
            here = slice(begin, begin + WINDOW)
            better = (context if begin else np.arange(WINDOW)[::-1]) > trust[here]
            tags[here] = np.where(better, decoded[at], tags[here])
            trust[here] = np.where(better, context, trust[here])
            at += 1
        kinds = (tags[: len(text)] + 1) // 2
        edges = np.flatnonzero(np.diff(np.concatenate(([0], kinds, [0]))) | np.append(tags[: len(text)] % 2, 0))
        out.append([(a, KINDS[kinds[a] - 1], b) for a, b in zip(edges.tolist(), edges[1:].tolist()) if kinds[a]])
    return out


# Digits a number of each kind must have at least, and characters of an address.
_LEAST = {"email": 6, "ip": 4, "card": 12, "phone": 9}


def plausible(text: str, kind: str) -> bool:
    """Whether a tagged span can be what it is tagged as."""
    if text != text.strip():
        return False
    if kind == "email":
        return len(text) >= _LEAST[kind] and bool(re.search(r"@|\bat\b", text, re.IGNORECASE))
    digits = _digits(text)
    if kind == "card":
        return _LEAST[kind] <= len(digits) <= 19 and _luhn(digits)
    return _LEAST[kind] <= len(digits) <= 15


def find_personal_data(
    docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, sample: int = 1000, longest: int = 20_000
) -> tuple[DataFrame, str]:
    """``docs`` with one more column of spans, and that column's name.

    A span is ``start``, ``kind`` (``email``, ``ip``, ``card``, ``phone``),
    ``end`` (characters, exclusive) and ``by_pattern``; spans are ordered by
    start and then kind.  Tagged spans that overlap a pattern's span are
    dropped.  NULL and empty texts have none.  The tagger learns from at most
    ``sample`` documents of up to ``longest`` characters, drawn by hash.
    """
    text = F.col(quoted(text_col)).cast("string")
    hinted = docs.select(text.alias("text")).where(F.length("text").between(1, longest) & F.rlike("text", F.lit("[0-9@]")))
    order = F.xxhash64("text", F.lit(3))
    # The last hash that is drawn, found without moving texts: each task then sends only texts up to it.
    last = hinted.select(order.alias("h")).orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    drawn = hinted.where(order <= F.lit(last)).orderBy(order, "text").limit(sample).collect()
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger([r.text for r in drawn]))
    name = fresh_name(docs, "personal_data")
    keep = list(docs.columns if keep is None else keep)
    span = StructType(
        [
            StructField("start", LongType()),
            StructField("kind", StringType()),
            StructField("end", LongType()),
            StructField("by_pattern", BooleanType()),
        ]
    )
    arrow = pa.list_(pa.struct({"start": pa.int64(), "kind": pa.string(), "end": pa.int64(), "by_pattern": pa.bool_()}))

    def compute():
        def columns(batch: pa.RecordBatch):
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            rows: list[list[dict]] = [[] for _ in texts]
            hinted = [n for n, t in enumerate(texts) if _HINT.search(t)]
            for k in range(0, len(hinted), 256):
                part = hinted[k : k + 256]
                for n, tagged in zip(part, tagged_spans([texts[n] for n in part], tagger.value)):
                    rows[n] = _united(texts[n], pattern_spans(texts[n]), tagged)
            return [pa.array(rows, arrow)]

        return columns

    needed = docs.select(*(quoted(c) for c in dict.fromkeys([*keep, text_col])))
    return with_computed(needed, compute, [StructField(name, ArrayType(span))], keep), name


def _united(text: str, sure: list[tuple[int, str, int]], tagged: list[tuple[int, str, int]]) -> list[dict]:
    covered = np.zeros(len(text) + 1, bool)
    for a, _, b in sure:
        covered[a:b] = True
    added = [s for s in tagged if not covered[s[0] : s[2]].any() and plausible(text[s[0] : s[2]], s[1])]
    both = [(a, KINDS.index(k), b, True) for a, k, b in sure] + [(a, KINDS.index(k), b, False) for a, k, b in added]
    return [{"start": a, "kind": KINDS[k], "end": b, "by_pattern": s} for a, k, b, s in sorted(both)]
