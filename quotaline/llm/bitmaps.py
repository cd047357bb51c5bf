"""Bitmaps over hashed keys, built by many tasks and merged in small segments."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BYTES = 1 << 14
PART_SCHEMA = "segment int, once binary, twice binary"


class SeenFilters:
    """Two Bloom filters: hashes seen at least once, and hashes that may have been seen twice.

    Every hash sets ``PROBES`` bits of the first filter; one whose bits were
    all set already goes to the second as well.  The second filter never
    misses a hash seen twice; it may hold others.
    """

    PROBES = 2

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    @classmethod
    def places(cls, hashes: np.ndarray, bits: int) -> list[np.ndarray]:
        mask = np.uint64(bits - 1)
        return [(hashes >> np.uint64(k * 27)) & mask for k in range(cls.PROBES)]

    @classmethod
    def holds(cls, filter_: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for p in cls.places(hashes, bits):
            found &= (filter_[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def _set(self, filter_: np.ndarray, hashes: np.ndarray) -> None:
        for p in self.places(hashes, self.bits):
            np.bitwise_or.at(filter_, p >> np.uint64(3), np.left_shift(np.uint8(1), (p & np.uint64(7)).astype(np.uint8)))

    def add(self, hashes: np.ndarray) -> None:
        """Take in hashes, repeats included."""
        hashes, counts = np.unique(hashes, return_counts=True)
        self._set(self.twice, hashes[(counts > 1) | self.holds(self.once, hashes, self.bits)])
        self._set(self.once, hashes)

    def segments(self) -> Iterator[pa.RecordBatch]:
        """The filled segments of both filters as rows of ``PART_SCHEMA``."""
        yield from _segment_rows(self.once, self.twice)


def _segment_rows(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = min(SEGMENT_BYTES, len(once))
    filled = np.flatnonzero(once.reshape(-1, size).any(axis=1))
    for part in np.array_split(filled, max(1, len(filled) // 256)):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part, pa.int32()),
                pa.array([once[s * size : (s + 1) * size].tobytes() for s in part], pa.binary()),
                pa.array([twice[s * size : (s + 1) * size].tobytes() for s in part], pa.binary()),
            ],
            names=["segment", "once", "twice"],
        )


def build_filters(
    df: DataFrame, hasher: Callable[[], Callable[[pa.RecordBatch], np.ndarray]], bits: int
) -> DataFrame:
    """Each task's filters over the hashes of its rows, in segments; ``hasher`` runs once per task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, hashes = SeenFilters(bits), hasher()
        for batch in batches:
            seen.add(hashes(batch))
        yield from seen.segments()

    return df.mapInArrow(run, PART_SCHEMA)


def merge_filters(parts: DataFrame, bits: int) -> bytes:
    """The merged filter of hashes seen twice, ``bits / 8`` bytes on the driver.

    A hash seen once in each of two tasks has all its bits in both first
    filters, so their overlap joins the second filter.
    """
    size = min(SEGMENT_BYTES, bits // 8)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if segment in merged:
                    first, second = merged[segment]
                    once, twice = first | once, second | twice | (first & once)
                merged[segment] = once, twice
        for segment, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([twice.tobytes()], pa.binary())], names=["segment", "bits"]
            )

    whole = np.zeros(bits // 8, np.uint8)
    merged = parts.repartition("segment").mapInArrow(run, "segment int, bits binary")
    for row in merged.collect():
        whole[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def bits_for(keys: int, most: int, per_key: int = 16) -> int:
    """Filter size for ``keys`` hashes: a power of two, at most ``most`` bits; beyond it only precision drops."""
    return min(most, 1 << max(17, (max(1, keys) * per_key - 1).bit_length()))
