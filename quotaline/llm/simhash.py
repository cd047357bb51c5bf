"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint is cut into three segments of at most 23 bits.  When two
fingerprints differ in three bits at most, at least two of their segments
differ in one bit at most.  The perfect Golay code has exactly one codeword
within three bits of any segment, so the codeword next to one segment lies
within four bits of the other.  Every fingerprint therefore goes to a few
keys made of two codeword numbers, and close fingerprints always meet under
one; there they are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from quotaline.llm.batches import fresh_name, quoted, saved, with_computed
from quotaline.llm.components import connected_components, local_roots

SEED = 42
# Generator polynomial of the binary Golay code of length 23.
GENERATOR, LENGTH, CHECK_BITS = 0b110001110101, 23, 11
SEGMENTS = ((0, 23), (23, 23), (46, 18))
# The two-codeword keys meet every pair of fingerprints up to this distance.
MOST_BITS = 3
# Pairs compared at a time within one task.
BLOCK = 2_000_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: len(words) - size])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], "<u8")
    ones = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for part in np.array_split(hashes, len(hashes) // 100_000 + 1)
    )
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(
    docs: DataFrame, shingle: int = 3, text_col: str = "text", keep: list[str] | None = None
) -> tuple[DataFrame, str]:
    """``docs`` with a ``long`` column of fingerprints (the 64 bits as a signed number), and that column's name."""
    name = fresh_name(docs, "fingerprint")

    def compute():
        def columns(batch: pa.RecordBatch):
            texts = batch.column(text_col).cast(pa.binary()).to_pylist()
            return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

        return columns

    keep = list(docs.columns if keep is None else keep)
    needed = docs.select(*(quoted(c) for c in dict.fromkeys([*keep, text_col])))
    return with_computed(needed, compute, [StructField(name, LongType())], keep), name


def _remainders() -> np.ndarray:
    """Remainder of every 23-bit word with zero check bits, modulo the generator."""
    out = np.arange(1 << (LENGTH - CHECK_BITS), dtype=np.int64) << CHECK_BITS
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        out = np.where(out >> bit & 1, out ^ (GENERATOR << (bit - CHECK_BITS)), out)
    return out


class GolayKeys:
    """Numbers of the codewords near 23-bit words."""

    def __init__(self):
        self.remainders = _remainders()
        flips = [[] for _ in range(1 << CHECK_BITS)]
        for weight in range(5):
            for bits in combinations(range(LENGTH), weight):
                error = sum(1 << b for b in bits)
                flips[int(self.syndrome(np.array([error]))[0])].append(error)
        most = max(map(len, flips))
        self.used = np.array([[k < len(f) for k in range(most)] for f in flips])
        # The first is the nearest codeword; the others are four bits away.
        self.errors = np.array([f + [0] * (most - len(f)) for f in flips], np.int64)

    def syndrome(self, words: np.ndarray) -> np.ndarray:
        return self.remainders[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word, numbers of the codewords within four bits, nearest first, and which entries count."""
        s = self.syndrome(words)
        return (words[:, None] ^ self.errors[s]) >> CHECK_BITS, self.used[s]


def _keyed(prints: np.ndarray, golay: GolayKeys) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(key, print, nearest)`` arrays: every key of every fingerprint, and whether it is made of nearest codewords."""
    near = [golay.near(((prints >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64)) for at, n in SEGMENTS]
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        (left, left_used), (right, right_used) = near[i], near[j]
        key = (np.int64(pair) << 24) | (left[:, :, None] << 12) | right[:, None, :]
        row, a, b = np.nonzero(left_used[:, :, None] & right_used[:, None, :])
        yield key[row, a, b], prints[row], (a == 0) & (b == 0)


def _close_pairs(
    key: np.ndarray, prints: np.ndarray, nearest: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different fingerprints within ``max_bits`` under one key, as a spanning forest per block."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.append(starts, len(key)))
    group = np.repeat(np.arange(len(starts)), sizes)
    rows = np.flatnonzero(nearest & (sizes[group] > 1))
    partners = sizes[group[rows]]
    reach = np.cumsum(partners)
    at = 0
    while at < len(rows):
        to = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + BLOCK, "right")))
        n = partners[at:to]
        left = np.repeat(rows[at:to], n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[group[rows[at:to]]], n)
        close = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        pairs = prints[left[close]], prints[right[close]]
        values, ends = np.unique(np.concatenate(pairs), return_inverse=True)
        root = local_roots(ends[: len(ends) // 2], ends[len(ends) // 2 :], len(values))
        linked = np.flatnonzero(root != np.arange(len(values)))
        yield values[linked], values[root[linked]]
        at = to


def fingerprint_groups(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """``(node, root)`` for the distinct fingerprints of column ``prints`` linked with any other one.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked, up to
    three; groups are the connected components, named by their smallest
    fingerprint.  Under a shared key a task keeps only enough links to connect
    what it has compared, so a large family of near copies yields few rows.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}, not {max_bits}")

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = GolayKeys()
        for batch in batches:
            for key, value, nearest in _keyed(batch.column(0).to_numpy().view(np.uint64), golay):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.astype(np.int32)), pa.array(value.view(np.int64)), pa.array(nearest)],
                    names=["key", "print", "nearest"],
                )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            rest = [c[last:] for c in now]
            yield from links([c[:last] for c in now])
        if rest is not None:
            yield from links(rest)

    def links(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, value, nearest = columns
        for a, b in _close_pairs(key, value.view(np.uint64), nearest, max_bits) if len(key) else ():
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    keyed = prints.distinct().mapInArrow(keys, "key int, print long, nearest boolean")
    sorted_keys = keyed.repartition("key").sortWithinPartitions("key")
    return connected_components(sorted_keys.mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: the SimHash and the smallest id reachable through links.

    Texts are lower-cased (A-Z), split at ASCII white space and cut into
    ``shingle``-word shingles; a shorter text is one shingle, and texts without
    words (NULL, empty, blank) share fingerprint zero, which links like any
    other.  Equal fingerprints always link.  Rows sent twice and rows with the
    same id each get a row; a NULL id never names a group unless all of its
    ids are NULL.  Other columns are ignored; an empty table gives an empty one.
    """
    docs = docs.select(F.col(quoted(id_col)).alias("doc"), F.col(quoted(text_col)).alias("text"))
    prints, name = with_fingerprints(docs, shingle, "text", keep=["doc"])
    return _with_first(saved(prints), name, F.col("doc"), max_bits).select(
        F.col("doc").alias(id_col), F.col(name).alias("fingerprint"), F.col("first").alias("component_id")
    )


def _with_first(prints: DataFrame, name: str, order: Column, max_bits: int) -> DataFrame:
    """``prints`` with a column ``first``: the smallest ``order`` in the group of the row's fingerprint ``name``."""
    classes = prints.groupBy(name).agg(F.min(order).alias("low"))
    roots = fingerprint_groups(classes.select(name), max_bits)
    named = classes.join(roots, classes[name] == roots["node"], "left").select(
        F.col(name).alias("print"), F.coalesce("root", name).alias("root"), "low"
    )
    lowest = named.groupBy("root").agg(F.min("low").alias("first"))
    members = named.join(lowest, "root").select("print", "first")
    return prints.join(members, prints[name] == members["print"]).drop("print")


def one_per_group(
    docs: DataFrame, shingle: int = 3, max_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, unchanged: the one with the smallest id.

    Rows are told apart by id and text, so ids may be NULL or stand for several
    texts.  A NULL id comes after all others, and equal ids go by a digest of
    the text.  Of several rows with the same id and text one stays.
    """
    digest, doc, mark = (fresh_name(docs, n) for n in ("digest", "doc", "mark"))
    marked = docs.withColumn(digest, F.md5(F.col(quoted(text_col)).cast("binary")))
    slim = marked.select(F.col(quoted(id_col)).alias(doc), F.col(digest).alias(mark), F.col(quoted(text_col)).alias("text"))
    prints, name = with_fingerprints(slim, shingle, "text", keep=[doc, mark])
    order = F.struct(F.col(doc).isNull().alias("unnamed"), doc, mark)
    # NULL fields count as equal within structs.
    stays = (order == F.col("first")).alias("stays")
    rows = saved(_with_first(saved(prints), name, order, max_bits).select(doc, mark, stays))
    same = F.col(quoted(id_col)).eqNullSafe(F.col(doc)) & F.col(digest).eqNullSafe(F.col(mark))
    kept = marked.join(rows.where("not stays").select(doc, mark).distinct(), same, "left_anti")
    repeats = rows.where("stays").groupBy(doc, mark).count().where("count > 1").select(doc, mark)
    if not repeats.isEmpty():
        once = kept.join(repeats, same, "left_semi").dropDuplicates([id_col, digest])
        kept = kept.join(repeats, same, "left_anti").unionByName(once)
    return kept.drop(digest)
