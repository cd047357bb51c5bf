"""Connected components of link tables, on Spark and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.llm.batches import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links``: the smallest node it reaches.

    ``links`` has two comparable columns, each row joining two nodes; loops,
    repeats and either direction are fine, rows with a NULL end are ignored.
    Alternates two star-making steps until nothing changes: every node points
    its larger neighbours to its smallest neighbour, then its smaller ones.
    The number of rounds grows with the logarithm of the longest chain.  Both
    steps are a minimum per node joined back, so a node with very many links
    is pre-aggregated and its join can be split; no neighbour list is built.
    Lineage is cut with a reliable checkpoint every round.  An empty table
    gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = _digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = saved(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        now = _digest(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _digest(edges: DataFrame) -> tuple:
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(h % 1_000_003), F.sum(h % 998_244_353)).first())


def local_roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For nodes ``0..n-1`` linked pairwise by ``i`` and ``j``, the smallest node each one reaches."""
    root = np.arange(n)
    while len(i):
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for end in (i, j):
            np.minimum.at(new, root[end], low)
            np.minimum.at(new, end, low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, root):
            break
        root = new
        open_ = root[i] != root[j]
        i, j = i[open_], j[open_]
    return root
