import math
import re
from collections import Counter

import pytest

from quotaline.llm import ranked_search
from tests.llm.rows import documents, make_documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(rows, items, k):
    docs = [(doc, Counter(terms(text))) for doc, text, *_ in rows]
    n_docs, words = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    having = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, count in docs:
            m = 50 + 50 * sum(count.values()) * n_docs // max(1, words)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                for t in set(terms(text)) if count[t]
            )
            if score:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_items():
    import random

    rng = random.Random(5)
    return [(i, sentence(rng, rng.randrange(1, 40))) for i in range(25)] + [
        (30, None), (31, " .,"), (32, "nowhere else"), (33, "One TWO words été"), (33, "One TWO words été"), (33, "one"), (None, "sigma3"),
    ]


@pytest.mark.parametrize("postings,queries,k", [(2_000_000, 2000, 5), (300, 9, 5), (1000, 2000, 50)])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, postings, queries, k):
    monkeypatch.setattr(ranked_search, "QUERIES_A_PASS", queries)
    rows, items = make_documents() + [(None, "one two", *[None] * 6)], made_items()
    want = plain_ranking(rows, list(dict.fromkeys(items)), k)
    # With few postings at a time, a task merges the results of several indexes.
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    got = ranked_search.rank_documents(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), k=k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_blocks_are_skipped_without_losing_results():
    import random

    import numpy as np

    rng = random.Random(3)
    gains = {(d, t): rng.randrange(1, 1000) for d in range(3000) for t in {int(40 * rng.random() ** 3) for _ in range(6)}}
    docs, terms_ = np.array(sorted(gains)).T
    segment = ranked_search.Segment(docs, terms_, np.array([gains[k] for k in sorted(gains)]), 3000, 40)
    scored = []
    score, segment.scores = segment.scores, lambda docs, asked: scored.append(len(docs)) or score(docs, asked)
    for _ in range(30):
        query = rng.sample(range(40), 5)
        docs, scores = segment.search(np.array(query), 10, 0)
        every = sorted((sum(gains.get((d, t), 0) for t in query) for d in range(3000)), reverse=True)
        assert sorted(scores.tolist(), reverse=True)[:10] == every[:10]
    assert sum(scored) < 0.8 * 30 * len({d for d, _ in gains})


def test_empty_tables(spark):
    items = spark.createDataFrame(made_items(), "item_id long, text string")
    assert ranked_search.rank_documents(documents(spark, []), items).count() == 0
    assert ranked_search.rank_documents(documents(spark), items.limit(0)).count() == 0
