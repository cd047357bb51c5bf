"""Word hashes and rolling hashes of word sequences."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hash of a word, remembered until ``most`` words are held."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, mixed so that their order is random."""
    n = len(words) - size + 1
    h = np.zeros(max(0, n), np.uint64)
    for k in range(size if n > 0 else 0):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += words[k : n + k]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    low, have = values, 1
    while have < width:
        shift = min(have, width - have)
        low = np.minimum(low[: len(low) - shift], low[shift:])
        have += shift
    return low
