import random

import numpy as np
import pytest
import xxhash

from quotaline.llm import simhash
from tests.llm.rows import by_id, documents, make_documents, sentence
from tests.llm.test_line_dedup import lowered


def plain_fingerprint(text, size):
    words = lowered(text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, link):
    root = list(range(len(values)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(values)):
        for b in range(a):
            if link(values[a], values[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return [top(k) for k in range(len(values))]


def test_matches_plain_comparison(spark):
    rows = [r for r in make_documents() if r[1] is None or len(r[1]) < 50_000]
    got = by_id(simhash.near_duplicates(documents(spark, rows)).collect())
    rows = sorted(rows, key=lambda r: r[0])
    prints = [plain_fingerprint(t, 3) for _, t, *_ in rows]
    roots = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    for k, (doc, *_) in enumerate(rows):
        assert got[doc].fingerprint % 2**64 == prints[k]
        assert got[doc].component_id == rows[roots[k]][0]
    assert len(set(roots)) < len(rows) - 10


@pytest.mark.parametrize("max_bits", [1, 3])
def test_no_link_is_missed(spark, max_bits):
    """Random fingerprints with planted neighbours at every distance up to five bits."""
    rng = random.Random(5)
    prints = set()
    for _ in range(400):
        base = rng.getrandbits(64)
        prints.add(base)
        for bits in range(1, 6):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    prints = sorted(prints)
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "p long")
    got = {r.node % 2**64: r.root % 2**64 for r in simhash.fingerprint_groups(table, max_bits).collect()}
    roots = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= max_bits)
    groups, expected = {}, {}
    for p, r in zip(prints, roots):
        groups.setdefault(got.get(p, p), set()).add(p)
        expected.setdefault(r, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
    kept = simhash.one_per_group(docs)
    assert kept.count() == groups and kept.columns == docs.columns
    assert simhash.one_per_group(documents(spark, [])).count() == 0


def test_missing_and_reused_ids_lose_no_group(spark):
    rng = random.Random(4)
    a, b, c, d, e, f, g = (sentence(rng, 30) for _ in range(7))
    rows = [
        (1, a), (None, a + "\n"), (None, b), (None, c), (None, c), (None, c + "\n"),
        (2, a + " "), (2, d), (3, e), (3, f), (4, f + "\n"), (5, None), (None, ""), (6, g), (6, g),
    ]
    kept = simhash.one_per_group(documents(spark, [(*r, *[None] * 6) for r in rows])).collect()
    texts = [(r.text or "").strip() for r in kept]
    assert sorted(texts) == sorted(["", a, b, c, d, e, f, g])
    assert {(r.doc_id, r.text) for r in kept} >= {(1, a), (None, b), (2, d), (3, e), (3, f), (5, None), (6, g)}
