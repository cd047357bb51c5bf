"""Removes word passages that an earlier document has already.

A passage counts when ``window`` consecutive words of it also start in a
document with a smaller id.  Each window is represented by an anchor, the
smallest hash among its short word sequences, so equal windows have equal
anchors wherever they stand.  Every window of a whole text that an earlier
document has too is one that recurs, so such copies need no search; for the
first document of each text:

1. a Bloom filter collects the anchors that may be in more than one document;
2. documents are streamed past the filter and give the pieces of text around
   recurring anchors; equal pieces are merged;
3. pieces are dealt out by anchor.  Each task confirms the windows that recur,
   compiles Aho-Corasick automata from them, a bounded number of pieces at a
   time, and runs the pieces through to locate every occurrence;
4. the occurrences go back to their documents, where the words are cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField
from pyspark.storagelevel import StorageLevel

from quotaline.llm.batches import emit_rows, quoted, saved, with_computed
from quotaline.llm.bitmaps import SeenFilters, bits_for, build_filters, merge_filters
from quotaline.llm.words import WordHashes, sequence_hashes, sliding_minimum

# Words hashed together for an anchor, unless the window is shorter.
ANCHOR_WORDS = 5
LETTERS_PER_ANCHOR = 32
# At most 2**29 bits (64 MB) of recurring anchors are broadcast; beyond it more pieces are checked, none is missed.
MOST_ANCHOR_BITS = 1 << 29
# Pieces of text per automaton.
PIECES = 4000
# Anchors with more different pieces than this, such as stock phrases, are confirmed window by window instead.
CROWD = 20_000
# Texts with copies that are broadcast, 24 bytes each; more of them are joined by a shuffle.
MOST_BROADCAST_TEXTS = 500_000


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window of a text, given its word hashes."""
    size = min(ANCHOR_WORDS, window)
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    return sliding_minimum(sequence_hashes(hashes, size), window - size + 1)


def _locate(pieces: list[tuple[str, int, int]], window: int) -> list[list[tuple[int, int]]]:
    """Per piece ``(text, first, last)``, the windows ``(word, first document)`` that more than one document has."""
    ids: dict[str, int] = {}
    coded = [tuple(ids.setdefault(w, len(ids)) for w in text.split(" ")) for text, _, _ in pieces]
    owners: dict[tuple[int, ...], tuple[int, int]] = {}
    for words, (_, first, last) in zip(coded, pieces):
        for at in range(len(words) - window + 1):
            phrase = words[at : at + window]
            low, high = owners.get(phrase, (first, last))
            owners[phrase] = min(low, first), max(high, last)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for phrase, (low, high) in owners.items():
        if low < high:
            automaton.add_word(phrase, low)
    if not len(automaton):
        return [[] for _ in pieces]
    automaton.make_automaton()
    return [[(end - window + 1, low) for end, low in automaton.iter(words)] for words in coded]


def _merged_pieces(anchors: list[int], digests: list[bytes], pieces: list[bytes], docs: list[int]) -> pa.RecordBatch:
    """Each different piece once, with the first and last document that has it."""
    merged: dict[bytes, list] = {}
    for anchor, digest, piece, doc in zip(anchors, digests, pieces, docs):
        row = merged.setdefault(digest, [anchor, digest, piece, doc, doc])
        row[3], row[4] = min(row[3], doc), max(row[4], doc)
    columns = list(zip(*merged.values())) or [()] * 5
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    anchor, digest, piece, first, last = (pa.array(c, k) for c, k in zip(columns, kinds))
    return pa.RecordBatch.from_arrays(
        [anchor, digest, piece.cast(pa.string()), first, last], names=["anchor", "digest", "piece", "first", "last"]
    )


def _located_rows(rows: list[tuple]) -> pa.RecordBatch:
    hits = pa.list_(pa.struct({"word": pa.int32(), "first": pa.int64()}))
    kinds = {"same": pa.binary(), "hits": hits, "piece": pa.string(), "first": pa.int64(), "last": pa.int64()}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _windows_one_by_one(pieces: DataFrame, window: int) -> DataFrame:
    """What the automata give, by grouping single windows, so that no task holds all pieces of an anchor."""
    words = F.split("piece", " ")
    phrases = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda at: F.slice(words, at, window))
    single = pieces.select("same", "first", "last", F.posexplode(phrases).alias("word", "phrase"))
    owners = single.groupBy("phrase").agg(F.min("first").alias("low"), F.max("last").alias("high")).where("low < high")
    hit = F.struct("word", F.col("low").alias("first"))
    return single.join(owners, "phrase").groupBy("same").agg(F.collect_list(hit).alias("hits"))


def _apart_from_copies(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose text no smaller ``doc`` has, and the other rows."""
    # Two hashes with different seeds tell texts apart; only those with copies are listed.
    keyed = texts.withColumn("check", F.xxhash64(F.lit(1), "text"))
    copied = saved(
        keyed.groupBy("version", "check")
        .agg(F.min("doc").alias("original"), F.max("doc").alias("latest"))
        .where("original < latest")
        .drop("latest")
    )
    few = copied.count() <= MOST_BROADCAST_TEXTS
    known = keyed.join(F.broadcast(copied) if few else copied, ["version", "check"], "left")
    if not few:  # the texts have been shuffled: do that once
        known = known.persist(StorageLevel.DISK_ONLY)
    later = F.coalesce(F.col("doc") > F.col("original"), F.lit(False))
    return known.where(~later).select(*texts.columns), known.where(later).select(*texts.columns)


def without_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, text, n_words, n_removed)``: each document without the passages that an earlier one has.

    Words are runs of anything but ASCII white space, compared unchanged.  A
    word goes when it lies in ``window`` consecutive words of its document
    that also start in a document with a smaller id, judged on the texts as
    given.  Kept words are joined by one space.  NULL, empty and blank texts
    have no words.  Ids must be whole numbers; rows with the same id never
    remove each other's words, and NULL counts as the largest id.  Other
    columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    text = F.col(quoted(text_col)).cast("string")
    texts = docs.select(
        F.coalesce(F.col(quoted(id_col)).cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(text).alias("version"),
        text.cast("binary").alias("text"),
        F.col(quoted(id_col)).isNull().alias("unnamed"),
    )
    texts, copies = _apart_from_copies(texts)

    def anchors():
        hashes = WordHashes()

        def values(batch: pa.RecordBatch) -> np.ndarray:
            found = [np.unique(_anchors(hashes.of((t or b"").split()), window)) for t in batch.column("text").to_pylist()]
            return np.concatenate(found) if found else np.zeros(0, np.uint64)

        return values

    # About one anchor for every LETTERS_PER_ANCHOR characters.
    letters = docs.select(F.sum(F.length(text))).first()[0] or 0
    bits = bits_for(letters // LETTERS_PER_ANCHOR, MOST_ANCHOR_BITS, per_key=8)
    known = spark.sparkContext.broadcast(merge_filters(build_filters(texts.select("text"), anchors, bits), bits))

    def pieces(with_text: bool):
        """The pieces around recurring anchors: where each stands and its digest, or different ones with their words."""
        return emit_rows(
            texts.select("doc", "version", "text"),
            lambda: find_pieces(with_text),
            "anchor long, digest binary, piece string, first long, last long"
            if with_text
            else "doc long, version long, at int, digest binary",
        )

    def find_pieces(with_text: bool):
        hashes = WordHashes()
        filter_ = np.frombuffer(known.value, np.uint8)

        def rows(batch: pa.RecordBatch):
            owner, at, anchor, digest, piece = [], [], [], [], []
            for n, text in enumerate(batch.column("text").to_pylist()):
                words = (text or b"").split()
                values = _anchors(hashes.of(words), window)
                if not len(values):
                    continue
                starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
                ends = np.append(starts[1:], len(values)) + window - 1
                hit = np.flatnonzero(SeenFilters.holds(filter_, values[starts], bits))
                found = [b" ".join(words[a:b]) for a, b in zip(starts[hit].tolist(), ends[hit].tolist())]
                owner += [n] * len(hit)
                at += starts[hit].tolist()
                anchor += values[starts[hit]].view(np.int64).tolist()
                digest += map(xxhash.xxh3_128_digest, found)
                piece += found
            owners = batch.column("doc").take(pa.array(owner, pa.int64()))
            if with_text:
                yield _merged_pieces(anchor, digest, piece, owners.to_pylist())
            else:
                versions = batch.column("version").take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [owners, versions, pa.array(at, pa.int32()), pa.array(digest, pa.binary())],
                    names=["doc", "version", "at", "digest"],
                )

        return rows

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces arrive ordered by anchor; an automaton takes whole anchors only, so that equal windows meet."""
        held: list[tuple] = []
        start = 0  # of the last anchor's pieces in ``held``
        crowd = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != held[-1][0]:
                    start = len(held)
                    if start >= PIECES:
                        yield located(held)
                        held, start = [], 0
                held.append(row)
                if row[0] == crowd or len(held) - start > CROWD:
                    crowd = row[0]
                    yield passed_on(held[start:])
                    del held[start:]
        if held:
            yield located(held)

    def located(held: list[tuple]) -> pa.RecordBatch:
        hits = _locate([row[2:] for row in held], window)
        rows = [(row[1], [{"word": w, "first": f} for w, f in h], None, None, None) for row, h in zip(held, hits) if h]
        return _located_rows(rows)

    def passed_on(held: list[tuple]) -> pa.RecordBatch:
        return _located_rows([(digest, None, piece, first, last) for _, digest, piece, first, last in held])

    # Pieces of a batch are merged before the shuffle, those of an anchor after it.
    windows = (
        pieces(with_text=True)
        .repartition("anchor")
        .groupBy("anchor", "digest", "piece")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .sortWithinPartitions("anchor")
        .mapInArrow(locate, "same binary, hits array<struct<word:int,first:long>>, piece string, first long, last long")
        .persist(StorageLevel.DISK_ONLY)
    )
    crowded = windows.where("hits IS NULL")
    windows = windows.where("hits IS NOT NULL").select("same", "hits")
    if not crowded.isEmpty():
        windows = windows.unionByName(_windows_one_by_one(crowded, window))
    repeated = F.filter("hits", lambda h: h["first"] < F.col("doc"))
    cuts = (
        pieces(with_text=False)
        .join(windows, F.col("digest") == F.col("same"))
        .select("doc", "version", F.transform(repeated, lambda h: h["word"] + F.col("at")).alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy(F.col("doc").alias("owner"), F.col("version").alias("of"))
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )

    def cut():
        def columns(batch: pa.RecordBatch):
            texts, total, removed = [], [], []
            for text, starts, copy in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "copy"))):
                words = (text or b"").split()
                kept = words
                if copy and len(words) >= window:
                    kept = []
                elif starts:
                    edge = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(starts)
                    edge[starts] += 1
                    edge[starts + window] -= 1
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
                texts.append(b" ".join(kept))
                total.append(len(words))
                removed.append(len(words) - len(kept))
            return pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total), pa.array(removed)

        return columns

    marked = (
        texts.join(cuts, (F.col("doc") == F.col("owner")) & (F.col("version") == F.col("of")), "left")
        .select("doc", "unnamed", "text", "starts", F.lit(False).alias("copy"))
        .unionByName(
            copies.select(
                "doc", "unnamed", "text", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copy")
            )
        )
    )
    fields = [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    out = with_computed(marked, cut, fields, keep=["doc", "unnamed"])
    return out.select(
        F.when(~F.col("unnamed"), F.col("doc")).alias(id_col), F.col("kept").alias(text_col), "n_words", "n_removed"
    )
