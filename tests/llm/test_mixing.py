import re
from collections import defaultdict

import pytest

from quotaline.llm import mixing
from tests.llm.rows import documents, make_documents


def plain_targets(sizes, weights, budget, most):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, target = budget * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else rate * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize(("budget", "most"), [(1.5, 2), (0.3, 1), (2.0, 2)])
def test_targets_and_taken_words(spark, budget, most):
    rows = [r for r in make_documents() if r[1] is None or len(r[1]) < 50_000]
    sizes, longest = defaultdict(int), defaultdict(int)
    for _, text, _, source, *_ in rows:
        n = len(re.findall("[^ \t\n\x0b\f\r]+", text or ""))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    chosen, mix = mixing.mix_sources(documents(spark, rows), budget=budget, most_copies=most)
    got = chosen.select("doc_id", "source", f"{mix}.*").collect()
    assert len(got) == len(rows)
    target = plain_targets(dict(sizes), (3, 1, 2), budget, most)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= most
        taken[r.source] += r.copies * r.size
    for source in sizes:
        assert abs(taken[source] - target[source]) <= longest[source] / 2
    again = mixing.mix_sources(documents(spark, rows[::-1]).repartition(5), budget=budget, most_copies=most)[0]
    assert sorted(map(str, again.select("doc_id", f"{mix}.*").collect())) == sorted(
        map(str, chosen.select("doc_id", f"{mix}.*").collect())
    )
    mixed = mixing.mixed_documents(documents(spark, rows), budget=budget, most_copies=most)
    assert mixed.columns == documents(spark, rows).columns and mixed.count() == sum(r.copies for r in got)


def test_empty_tables(spark):
    assert mixing.mixed_documents(documents(spark, [])).count() == 0
    assert mixing.mixed_documents(documents(spark, [(1, None, *[None] * 6), (None, "", *[None] * 6)])).count() >= 0
