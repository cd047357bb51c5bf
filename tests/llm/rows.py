"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import Row

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau été ñu 上".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard int, `a.b` string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def make_documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Texts with copies, near copies, shared lines and passages; NULLs, blanks, repeated rows, one long text."""
    rng = random.Random(seed)
    passage, line = sentence(rng, 40), "  Read MORE here \t"
    texts: list[str | None] = [None, "", " \n\t ", "\n\n", "one", "Two words", None, "", "   "]
    for k in range(n):
        text = sentence(rng, rng.randrange(5, 120))
        if k % 5 == 0:
            text += "\n" + line + "\n" + sentence(rng, 8)
        if k % 7 == 0:
            text = text + " " + passage[: rng.randrange(60, len(passage))] + "\t" + sentence(rng, 3)
        if k % 9 == 0 and len(texts) > 12:
            text = rng.choice([t for t in texts[9:] if t])
        if k % 11 == 0 and len(texts) > 12:
            words = rng.choice([t for t in texts[9:] if t]).split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        texts.append(text)
    texts.append(sentence(rng, 30_000))
    ids = list(range(100, 100 + len(texts)))
    rng.shuffle(ids)
    rows = [
        (i, t, rng.choice(["en", "de", None]), rng.choice(["b", "a", "c", "é", None]), None, "x", 3, "y")
        for i, t in zip(ids, texts)
    ]
    return rows + rows[20:23]


def documents(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(make_documents() if rows is None else rows, SCHEMA)


def by_id(rows: list[Row]) -> dict:
    return {r[0]: r for r in rows}
