from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotaline.llm import sharding
from tests.llm.rows import documents


def checked(rows, shards):
    """Shards hold 0, 1, ... and differ by one row at most; returns the shards of each text."""
    slots, homes = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text][r.shard] += 1
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return homes


@pytest.mark.parametrize("sizes", [[1] * 200, [2] * 60 + [1] * 80, [3] * 40 + [90] + [1] * 70, [40] * 5, [1], []])
def test_even_and_together(spark, monkeypatch, sizes):
    monkeypatch.setattr(sharding, "PIECE", 50)
    texts = [f"text {k}" for k, n in enumerate(sizes) for _ in range(n)]
    docs = documents(spark, [(k, t, *[None] * 6) for k, t in enumerate(texts)])
    out = sharding.shard_documents(docs, F.col("text"), shards=8)
    assert out.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    homes = checked(out.collect(), 8)
    room = len(texts) // 8
    small = [h for h in homes.values() if 1 < h.total() <= room / 4]
    assert sum(len(h) > 1 for h in small) <= len(small) / 10 + 8
    for h in homes.values():
        if h.total() > room:
            assert len(h) < 8


def test_odd_rows(spark):
    docs = documents(spark)
    checked(sharding.shard_documents(docs, F.col("text"), shards=3).collect(), 3)
    checked(sharding.shard_documents(docs.withColumn("doc_id", F.lit(None).cast("long")), F.col("text"), 3).collect(), 3)
