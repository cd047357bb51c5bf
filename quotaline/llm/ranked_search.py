"""Finds the documents that match query texts best, by exact lexical scores.

Every task turns its documents into an inverted index of the query terms.  The
documents of each posting list are clustered by similarity into blocks, and a
block keeps, per term, the highest contribution that any of its documents has.
The sum of these maxima over a query's terms bounds every score in the block, so
a block is skipped only when none of its documents can reach the best results
found so far.  Tasks return their best documents per query and Spark ranks them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.llm.batches import emit_rows, quoted, saved, utf8

# Query texts that one pass over the documents answers.
QUERIES_A_PASS = 2000
# Postings (different query terms of documents) that a task indexes at a time, and documents aimed at per block.
POSTINGS, BLOCK = 2_000_000, 48
# Bytes of block summaries that a task keeps; beyond that they are built again when needed.
SUMMARY_BYTES = 200_000_000

# Lower-cases A-Z and blanks every other ASCII character that is not a digit or letter.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(documents: int, having: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


class Segment:
    """Documents of one task as postings of query terms, with exact integer contributions to a score."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_docs: int, n_terms: int):
        self.terms, self.gains, self.n_terms = terms, gains, n_terms
        self.starts = np.searchsorted(docs, np.arange(n_docs + 1))
        by_term = np.argsort(terms, kind="stable")
        self.lists, self.ends = docs[by_term], np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, gains)
        # Directions of the documents in a few random dimensions; close ones share many weighty terms.
        axes = np.random.default_rng(7).choice(np.float32([-1, 1]), (n_terms, 16))
        self.places = np.zeros((n_docs, 16), np.float32)
        for k in range(16):
            self.places[:, k] = np.bincount(docs, gains * axes[terms, k], n_docs)
        self.places /= np.maximum(np.linalg.norm(self.places, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.held = 0

    def postings(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all postings of ``docs``, and for each the number of its document within ``docs``."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        owner = np.repeat(np.arange(len(docs)), sizes)
        return np.arange(len(owner)) + np.repeat(self.starts[docs] - np.cumsum(sizes) + sizes, sizes), owner

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The posting list of ``term`` by block, each document's block, and the blocks' maxima for every term."""
        if term not in self.blocks:
            docs = self.lists[self.ends[term] : self.ends[term + 1]]
            centres = self.places[docs[:: BLOCK]]
            block = np.argmax(self.places[docs] @ centres.T, axis=1)
            at, owner = self.postings(docs)
            most = np.zeros(len(centres) * self.n_terms, np.int64)
            np.maximum.at(most, block[owner] * self.n_terms + self.terms[at], self.gains[at])
            if self.held + most.nbytes > SUMMARY_BYTES:
                self.blocks, self.held = {}, 0
            self.blocks[term] = docs, block, most.reshape(len(centres), self.n_terms)
            self.held += most.nbytes
        return self.blocks[term]

    def scores(self, docs: np.ndarray, asked: np.ndarray) -> np.ndarray:
        at, owner = self.postings(docs)
        hit = asked[self.terms[at]]
        out = np.zeros(len(docs), np.int64)
        np.add.at(out, owner[hit], self.gains[at[hit]])
        return out

    def search(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all that are within the ``k`` best and score ``floor`` or more."""
        query = query[np.argsort(-self.most[query], kind="stable")]
        # Documents without the terms before the n-th cannot score more than reach[n].
        reach = np.cumsum(self.most[query][::-1])[::-1]
        asked, seen = np.zeros(self.n_terms, bool), np.zeros(len(self.starts) - 1, bool)
        asked[query] = True
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, term in enumerate(query):
            if reach[n] < max(floor, 1):
                break
            docs = self.lists[self.ends[term] : self.ends[term + 1]]
            if len(docs) > BLOCK and floor:  # a shorter list is one block, which reach has let pass
                docs, block, most = self.blocks_of(term)
                docs = docs[(most[:, query[n:]].sum(axis=1) >= floor)[block]]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            new = self.scores(docs, asked)
            good = new >= max(floor, 1)
            found.append(docs[good])
            scores.append(new[good])
            best = np.concatenate(scores)
            if len(best) >= k:
                floor = max(floor, int(np.partition(best, -k)[-k]))
        docs, best = np.concatenate(found), np.concatenate(scores)
        return docs[best >= floor], best[best >= floor]


def _segments(
    batches: Iterable[pa.RecordBatch], known: dict[bytes, int], weights: np.ndarray, documents: int, words: int, size: int
):
    """``(ids, which ids are NULL, Segment)`` of the documents read, about ``size`` postings each."""
    ids, nulls, docs, terms, counts, lengths = [], [], [], [], [], []

    def segment():
        doc, term, tf, n = (np.array(x, np.int64) for x in (docs, terms, counts, lengths))
        length = 50 + 50 * n[doc] * documents // max(1, words)
        gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
        return np.array(ids, np.int64), np.array(nulls, bool), Segment(doc, term, gains, len(ids), len(known))

    for batch in batches:
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
            found = terms_of(text)
            hits = Counter(map(known.get, found))
            hits.pop(None, None)
            if not hits:
                continue
            docs += [len(ids)] * len(hits)
            terms += hits.keys()
            counts += hits.values()
            ids.append(doc or 0)
            nulls.append(doc is None)
            lengths.append(len(found))
            if len(docs) >= size:
                yield segment()
                for x in (ids, nulls, docs, terms, counts, lengths):
                    x.clear()
    if ids:
        yield segment()


def _best(texts: DataFrame, queries: list[np.ndarray], known: dict[bytes, int], weights: np.ndarray, totals: tuple[int, int], k: int) -> DataFrame:
    """``(query, doc, score)``: for every task its ``k`` best documents of each query."""
    shared, size = texts.sparkSession.sparkContext.broadcast((queries, known, weights)), POSTINGS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, known, weights = shared.value
        none = np.zeros(0, np.int64)
        tops = [(none, none.astype(bool), none)] * len(queries)
        for ids, nulls, segment in _segments(batches, known, weights, *totals, size):
            for n, query in enumerate(queries):
                old = tops[n]
                docs, scores = segment.search(query, k, int(old[2][-1]) if len(old[2]) == k else 0)
                new = [np.concatenate(x) for x in zip(old, (ids[docs], nulls[docs], scores))]
                order = np.lexsort((new[0], new[1], -new[2]))[:k]
                tops[n] = tuple(x[order] for x in new)
        for n, (ids, nulls, scores) in enumerate(tops):
            if len(ids):
                columns = [pa.array(np.full(len(ids), n)), pa.array(ids, mask=nulls), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "doc", "score"])

    return texts.mapInArrow(run, "query long, doc long, score long")


def _term_counts(texts: DataFrame, known: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """In how many documents each known term occurs; the number of documents with terms and of all their terms."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count():
        def rows(batch: pa.RecordBatch):
            known, having, documents, words = shared.value, Counter(), 0, 0
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                documents += bool(found)
                words += len(found)
                having.update(known.keys() & set(found))
            numbers = {known[t]: n for t, n in having.items()} | {-1: documents, -2: words}
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (numbers, numbers.values())], names=["term", "n"])

        return rows

    sums = dict(emit_rows(texts, count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return np.array([sums.get(n, 0) for n in range(len(known))], np.int64), sums.get(-1, 0), sums.get(-2, 0)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(item id, rank, doc id, score)``: the ``k`` documents that score highest for each text of ``items``.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for ``N`` documents
    with terms and ``df`` with this one.  It adds its weight times
    ``10^9 tf div (1000 tf + 20 m)`` to a document that holds it ``tf`` times,
    where ``m`` is 50 for an empty document and 100 for one of mean length.
    Results score above 0; equal scores rank by id, NULL ids last.

    Document ids are integers; rows that repeat an id are ranked one by one.  A
    NULL text has no terms.  Items without terms, and all items when there are no
    documents, have no results.  Items that repeat an id and its terms count once;
    the texts of an id that differ are ranked apart.  Other columns are ignored.

    Items are answered ``QUERIES_A_PASS`` at a time, so the driver and the tasks
    never hold more of them, however many there are.
    """
    item = items.select(
        F.col(quoted(item_id_col)).alias("item"), F.col(quoted(item_text_col)).cast("string").cast("binary").alias("text")
    ).distinct()
    passes = max(1, math.ceil(item.count() / QUERIES_A_PASS))
    texts = utf8(docs, id_col, text_col)
    results = []
    for part in range(passes):
        rows = item.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        asked = list(dict.fromkeys((r["item"], tuple(sorted(set(terms_of(r["text"]))))) for r in rows))
        known = {t: n for n, t in enumerate(sorted({t for _, terms in asked for t in terms}))}
        queries = [np.array([known[t] for t in terms], np.int64) for _, terms in asked]
        having, documents, words = _term_counts(texts, known)
        weights = np.array([term_weight(documents, n) for n in having.tolist()], np.int64)
        best = _best(texts, queries, known, weights, (documents, words), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            [(n, i) for n, (i, _) in enumerate(asked)], f"query long, item {item.schema['item'].dataType.simpleString()}"
        )
        found = ranked.join(names, "query").select(
            F.col("item").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"
        )
        results.append(saved(found) if passes > 1 else found)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
