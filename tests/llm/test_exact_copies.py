import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotaline.llm import exact_copies
from tests.llm.rows import documents, make_documents

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def expected(rows, best):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    out = []
    for text, ids in groups.items():
        keep = best((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("content_hash", [exact_copies.md5_bytes, lambda t: F.substring(F.md5(t), 1, 1)])
def test_groups_match_a_plain_grouping_even_when_hashes_collide(spark, keep, best, content_hash):
    rows = make_documents() + [(None, "only without id", *[None] * 6), (None, "one", *[None] * 6)]
    got = exact_copies.exact_copies(documents(spark, rows), keep=keep, content_hash=content_hash)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, best)


def test_texts_differ_by_case_space_and_accent_form(spark):
    rows = [(n, t, *[None] * 6) for n, t in enumerate(["a", "A", "a ", "é", "é", "a"])]
    got = {r.doc_id: r.keep_id for r in exact_copies.exact_copies(documents(spark, rows)).collect()}
    assert got == {0: 5, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5}


def test_empty_table_and_no_python(spark):
    out = exact_copies.exact_copies(documents(spark, []))
    assert out.columns == COLUMNS and out.count() == 0
    assert "Python" not in out._jdf.queryExecution().toString() and "Arrow" not in out._jdf.queryExecution().toString()
