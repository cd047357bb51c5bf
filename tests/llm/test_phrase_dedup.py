import pytest

from quotaline.llm import phrase_dedup
from tests.llm.rows import by_id, documents, make_documents


@pytest.mark.parametrize(("window", "crowd", "broadcast"), [(13, 20_000, 100), (6, 20_000, 0), (6, 2, 100), (3, 1, 100)])
def test_matches_plain_search(spark, monkeypatch, window, crowd, broadcast):
    monkeypatch.setattr(phrase_dedup, "CROWD", crowd)
    monkeypatch.setattr(phrase_dedup, "MOST_BROADCAST_TEXTS", broadcast)
    monkeypatch.setattr(phrase_dedup, "PIECES", 50)
    rows = make_documents()
    got = by_id(phrase_dedup.without_repeated_passages(documents(spark, rows), window=window).collect())
    first = {}
    split = {doc: [w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w] for doc, t, *_ in rows}
    for doc, words in split.items():
        for k in range(len(words) - window + 1):
            phrase = tuple(words[k : k + window])
            first[phrase] = min(doc, first.get(phrase, doc))
    removed = 0
    for doc, words in split.items():
        gone = {
            k + j
            for k in range(len(words) - window + 1)
            if first[tuple(words[k : k + window])] < doc
            for j in range(window)
        }
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[doc].text, got[doc].n_words, got[doc].n_removed) == (kept, len(words), len(gone))
        removed += len(gone)
    assert removed > 100


def test_null_ids_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = [(None, text, *[None] * 6), (5, text, *[None] * 6), (5, text + " more", *[None] * 6)]
    got = phrase_dedup.without_repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 20), (5, 0), (5, 0)]
    assert phrase_dedup.without_repeated_passages(documents(spark, [])).count() == 0
