import re

import pytest

from quotaline.llm import decontamination
from tests.llm.rows import by_id, documents, make_documents, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    found, hit, have = set(), set(), words(text)
    for item, body in items:
        w = words(body)
        size = min(window, len(w))
        phrases = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
        for k in range(len(have) - size + 1) if phrases else ():
            if tuple(have[k : k + size]) in phrases:
                hit |= set(range(k, k + size))
                found.add(item)
    return len(have), len(hit), sorted(found - {None})


@pytest.mark.parametrize("most_words", [500_000, 60])
def test_marks_match_a_plain_search(spark, monkeypatch, most_words):
    monkeypatch.setattr(decontamination, "MOST_ITEM_WORDS", most_words)
    rows = make_documents()
    texts = [t for _, t, *_ in rows if t and len(t) > 300]
    items = [
        (1, texts[0][30:280]), (2, texts[1][:200].upper()), (3, texts[2].split(" ")[0]), (4, None), (5, " - "),
        (None, texts[3][:120]), (1, texts[4][100:290]), (7, "Nothing like this is in any document of the table at all, really not"),
        (8, texts[0][60:250] + " " + texts[1][:150]), (9, " ".join(texts[5].split()[:3])),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    marked, shared = decontamination.mark_test_passages(documents(spark, rows), table, window=6)
    assert marked.columns[:-1] == documents(spark, rows).columns
    got = by_id(marked.select("doc_id", f"{shared}.*", decontamination.covered_words(shared).alias("hit")).collect())
    for doc, text, *_ in rows:
        r = got[doc]
        assert (r.n_words, r.hit, r["items"]) == expected(text, items, 6), doc
    assert sum(r.hit > 0 for r in got.values()) > 10


def test_share_decides_and_clean_documents_stay(spark):
    import random

    rng = random.Random(3)
    item = sentence(rng, 13)
    rows = [(k, sentence(rng, n) + " " + item, *[None] * 6) for k, n in ((1, 13 * 19), (2, 13 * 19 + 1))]
    rows += [(3, "plain text", *[None] * 6), (4, None, *[None] * 6)]
    kept = decontamination.without_contaminated(
        documents(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert kept.columns == documents(spark, rows).columns


def test_long_passages_are_cut_from_texts(spark):
    import random

    rng = random.Random(6)
    item, before, after = sentence(rng, 40), "Été: " + sentence(rng, 480) + ",\n", sentence(rng, 480) + "!"
    short = " ".join(item.split(" ")[:13])
    texts = {
        1: (before + item + " " + after, before + after),
        2: (before + short + " " + after, before + short + " " + after),
        3: ("(" + short.upper().replace("É", "é").replace("Ñ", "ñ") + ") " + after[:300], "() " + after[:300]),
        4: (before + item + "\n" + after + " " + item, before + after + " "),
        5: (None, None),
        6: ("plain  text", "plain  text"),
    }
    docs = documents(spark, [(k, t, *[None] * 6) for k, (t, _) in texts.items()])
    left = decontamination.without_test_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.schema == docs.schema
    assert {r.doc_id: r.text for r in left.collect()} == {k: t for k, (_, t) in texts.items()}


def test_no_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_contaminated(documents(spark), none).count() == documents(spark).count()
    assert decontamination.without_contaminated(documents(spark, []), none).count() == 0
