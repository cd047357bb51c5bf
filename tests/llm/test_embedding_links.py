import math

import numpy as np
import pytest

from quotaline.llm import embedding_links
from tests.llm.test_simhash import plain_groups


def make_vectors(rng, n=300, dims=24):
    rows, base = [], rng.normal(size=(40, dims))
    for k in range(n):
        v = base[rng.integers(40)] + rng.normal(size=dims) * rng.choice([0.0, 0.1, 0.3])
        rows.append([k, [float(np.float32(x)) for x in v], int(rng.integers(3))])
    odd = [None, [], [0.0] * dims, [None] + [1.0] * (dims - 1), [math.nan] * dims, [math.inf] * dims, [1.0], [2.0], [1e30] * dims]
    rows += [[n + k, v, 1] for k, v in enumerate(odd)] + [[n + 20, rows[0][1], None], [n + 21, [1e-30] * dims, 1]]
    return rows


@pytest.mark.parametrize("tile", [2048, 20])
def test_matches_plain_comparison(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_links, "TILE", tile)
    monkeypatch.setattr(embedding_links, "ROWS", 16)
    rows = make_vectors(np.random.default_rng(2))
    got = {r.vec_id: r for r in embedding_links.linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}

    def unit(v):
        v = np.array([math.nan if x is None else x for x in v or []], float)
        return v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max() if len(v) and np.isfinite(v).all() and v.any() else None

    def linked(a, b):
        x, y = unit(a[1]), unit(b[1])
        return a[2] == b[2] is not None and x is not None and y is not None and len(x) == len(y) and x @ y >= 0.93

    roots = plain_groups(rows, linked)
    for k, row in enumerate(rows):
        r = got[row[0]]
        assert r.n_links == sum(linked(row, other) for other in rows if other is not row), row[0]
        assert r.component_id == rows[roots[k]][0]
    assert len(set(roots)) < len(rows) / 2


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_links.linked_embeddings(none).count() == 0
