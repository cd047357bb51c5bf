"""Patterns against a plain statement of the rules, and the tagger on held-out text; all data is made up."""

import random
import re

import numpy as np

from quotaline.llm import personal_data as pii
from quotaline.llm.tagger import CharTagger
from tests.llm.rows import documents, sentence


def plain_spans(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in digits(m[0])][::-1]
        if 12 <= len(d) <= 19 and sum(v if k % 2 == 0 else sum(divmod(2 * v, 10)) for k, v in enumerate(d)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(a, pii.KINDS[k], b) for a, k, b in sorted(found)]


def test_patterns_match_plain_rules():
    rng = random.Random(1)
    parts = ["a@b.c", "@", "x.y@", "@d-e.f", ".", "1.2.3.4", "256", "4111 1111 1111 1111", "-", " ", "+1 (017) 555-7713", "00", "9", "é", "+"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 12)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_gradient():
    tagger, rng = CharTagger(5, 3, 3, 4), np.random.default_rng(0)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    windows, tags = rng.integers(5, size=(3, 6)), rng.integers(3, size=(3, 6))
    gradient = tagger.gradient(windows, tags)[1]
    for name, value in tagger.p.items():
        at, step = tuple(rng.integers(n) for n in value.shape), 1e-4
        kept = value[at]
        value[at] = kept + step
        above = tagger.gradient(windows, tags)[0]
        value[at] = kept - step
        below = tagger.gradient(windows, tags)[0]
        value[at] = kept
        assert abs((above - below) / 2 / step - gradient[name][at]) < 1e-5, name


def test_spans_of_every_row(spark):
    rng = random.Random(2)
    private = ["jo.{0}@mail{0}.example.com", "10.20.{0}.7", "+1 (0{0}) 555-77{0}", "4111111111111111"]
    rows = [
        (k, sentence(rng, 20) + " " + private[k % 4].format(10 + k % 80) + " " + sentence(rng, 12), *[None] * 6) for k in range(300)
    ]
    rows += [(900, "write to jo.doe (at) mail7.example (dot) com today", *[None] * 6), (901, None, *[None] * 6), (902, "", *[None] * 6)]
    rows += [(903, "write to jo.doe at mail7 dot example dot com today", *[None] * 6)]
    marked, name = pii.find_personal_data(documents(spark, rows))
    got = {r.doc_id: r[name] for r in marked.collect()}
    for doc, text, *_ in rows:
        assert [(s.start, s.kind, s.end) for s in got[doc] if s.by_pattern] == plain_spans(text or "")
    assert [s.kind for s in got[900]] == ["email"]
    assert [s.kind for s in got[903]] == ["email"]
    assert pii.find_personal_data(documents(spark, []))[0].count() == 0


def test_bare_at_and_dot_are_read():
    # Made-up address.
    assert pii.window_starts("write to jane at example dot com") and not pii.window_starts("look at that house over there")
