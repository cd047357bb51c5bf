"""Removes lines that many documents share, such as menus, notices and footers.

Two Bloom filters find the suspects: one holds the lines seen at least once,
the other those that may have been seen twice.  Only lines in the second
filter are shuffled, to count their documents exactly and to find the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField
from pyspark.storagelevel import StorageLevel

from quotaline.llm.batches import emit_rows, quoted, utf8, with_computed
from quotaline.llm.bitmaps import SeenFilters, bits_for, build_filters, merge_filters

# At most 2**29 bits (64 MB) of filter reach the driver and each task.
MOST_FILTER_BITS = 1 << 29


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: ASCII white space stripped at both ends, A-Z lower-cased."""
    return line.strip().lower()


def _keys(text: bytes | None) -> list[bytes]:
    return [k for k in map(line_key, (text or b"").split(b"\n")) if k]


def _line_hashes(batch: pa.RecordBatch) -> np.ndarray:
    digests = [xxhash.xxh3_64_intdigest(k) for t in batch.column("text").to_pylist() for k in set(_keys(t))]
    return np.array(digests, np.uint64)


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, line)`` for every line that another document may have too, once per document; ``line`` is a digest."""
    spark = docs.sparkSession
    texts = utf8(docs, id_col, text_col)
    lines = docs.select(F.sum(F.length(quoted(text_col)) - F.length(F.replace(quoted(text_col), F.lit("\n"))) + 1))
    bits = bits_for(lines.first()[0] or 0, MOST_FILTER_BITS)
    repeated = spark.sparkContext.broadcast(merge_filters(build_filters(texts, lambda: _line_hashes, bits), bits))

    def suspects():
        twice = np.frombuffer(repeated.value, np.uint8)

        def rows(batch: pa.RecordBatch):
            owners, keys = [], []
            for n, text in enumerate(batch.column("text").to_pylist()):
                found = set(_keys(text))
                owners += [n] * len(found)
                keys += found
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
            hit = np.flatnonzero(SeenFilters.holds(twice, hashes, bits))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(np.array(owners, np.int64)[hit])),
                    pa.array([xxhash.xxh3_128_digest(keys[h]) for h in hit], pa.binary()),
                ],
                names=["doc", "line"],
            )

        return rows

    return emit_rows(texts, suspects, f"doc {texts.schema['doc'].dataType.simpleString()}, line binary")


def remove_shared_lines(
    docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, text, n_lines, n_dropped)``: every document without the lines found in ``min_docs`` documents or more.

    A text is split at ``\\n``; a NULL or empty text is one empty line, and
    blank lines are never dropped.  Each row counts as a document, so rows
    sent twice count twice.  With ``keep_first`` the document with the
    smallest id keeps its lines.  Kept lines stay unchanged and in order.
    Other columns of ``docs`` are ignored; an empty table gives an empty one.
    """
    suspects = shared_lines(docs, id_col, text_col).persist(StorageLevel.DISK_ONLY)
    shared = (
        suspects.groupBy("line")
        .agg(F.count("*").alias("n"), F.min("doc").alias("first"))
        .where(F.col("n") >= min_docs)
        .select("line", "first")
    )
    drops = suspects.join(shared, "line")
    if keep_first:
        drops = drops.where(~F.col("doc").eqNullSafe(F.col("first")))
    drops = drops.groupBy(F.col("doc").alias("owner")).agg(F.collect_set("line").alias("drop"))
    texts = utf8(docs, id_col, text_col)
    marked = texts.join(drops, F.col("doc").eqNullSafe(F.col("owner")), "left").select("doc", "text", "drop")

    def cut():
        def columns(batch: pa.RecordBatch):
            texts, total, dropped = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
                lines = (text or b"").split(b"\n")
                kept = lines
                if drop:
                    drop = set(drop)
                    kept = [x for x in lines if not (k := line_key(x)) or xxhash.xxh3_128_digest(k) not in drop]
                texts.append(b"\n".join(kept))
                total.append(len(lines))
                dropped.append(len(lines) - len(kept))
            return pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total), pa.array(dropped)

        return columns

    fields = [StructField("kept", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    out = with_computed(marked, cut, fields, keep=["doc"])
    return out.select(F.col("doc").alias(id_col), F.col("kept").alias(text_col), "n_lines", "n_dropped")
