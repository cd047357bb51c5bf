from collections import Counter

import pytest

from quotaline.llm import line_dedup
from tests.llm.rows import by_id, documents, make_documents

SPACE = " \t\n\x0b\f\r"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_match_a_plain_count(spark, keep_first):
    rows = make_documents()
    got = line_dedup.remove_shared_lines(documents(spark, rows), min_docs=4, keep_first=keep_first).collect()
    count, first = Counter(), {}
    for doc, text, *_ in rows:
        for key in {lowered(x.strip(SPACE)) for x in (text or "").split("\n")} - {""}:
            count[key] += 1
            first[key] = min(first.get(key, doc), doc)
    dropped = 0
    assert len(got) == len(rows)
    found = by_id(got)
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = [
            count[k := lowered(x.strip(SPACE))] >= 4 and not (keep_first and first[k] == doc) for x in lines
        ]
        kept = "\n".join(x for x, g in zip(lines, gone) if not g)
        assert (found[doc].text, found[doc].n_lines, found[doc].n_dropped) == (kept, len(lines), sum(gone))
        dropped += sum(gone)
    assert dropped > 10


def test_empty_table(spark):
    out = line_dedup.remove_shared_lines(documents(spark, []))
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"] and out.count() == 0
