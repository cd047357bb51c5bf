"""Held-out accuracy of the text models on small made-up corpora; the insults are made up for the tests."""

import random

import numpy as np

from quotaline.llm import learning, quality, toxicity
from tests.llm.rows import documents, sentence

INSULTS = ["blorfhead", "grumzwit", "snarvling"]


def toxic_corpus(seed, n=500):
    rng = random.Random(seed)
    texts, labels = [], []
    for k in range(n):
        words = sentence(rng, rng.randrange(10, 150)).split(" ")
        if toxic := k % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words).encode())
        labels.append(int(toxic))
    return texts, np.array(labels)


def test_toxicity_finds_disguised_insults():
    model = toxicity.train_toxicity(*toxic_corpus(1))
    texts, labels = toxic_corpus(2)
    found = model.scorer()(texts) >= 0.3
    assert (found == (labels == 1)).mean() > 0.97
    disguised = [b"you b.l.o.r.f.h.e.a.d there", b"such a grumxzwit again", b"s n a r v l i n g"]
    assert (model.scorer()(disguised) >= 0.3).all()
    assert (model.scorer()([None, b"", b" \n", b"alpha beta gamma", b"x" * 100_000]) < 0.3).all()


def test_quality_separates_junk():
    rng = random.Random(4)
    good = [(sentence(rng, rng.randrange(5, 200)) + ".").encode() for _ in range(300)]
    poor = [b" | ".join(t.split()[:40]) if k % 2 else t.upper().replace(b" ", b"!! ") for k, t in enumerate(good)]
    labels = np.repeat([1, 0], 200)
    model = quality.train_quality(good[:200] + poor[:200], labels)
    assert (model.score(good[200:]) >= 0.7).mean() > 0.97 and (model.score(poor[200:]) < 0.7).mean() > 0.97
    scores = model.score([None, b"", b"a" * 1_000_000])
    assert np.isfinite(scores).all() and ((scores >= 0) & (scores <= 1)).all()


def test_one_class_or_no_labels():
    for labels in ([], [1, 1], [0, 0]):
        texts = [b"some words here"] * len(labels)
        for train in (toxicity.train_toxicity, quality.train_quality):
            model = train(texts, np.array(labels, np.int64))
            score = (model.scorer() if train is toxicity.train_toxicity else model.score)([b"text", None])
            assert ((score >= 0) & (score <= 1)).all()


def test_every_row_and_column_stays(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(d.doc_id, d.doc_id % 3 % 2) for d in docs.collect()] + [(None, 1), (1, None)], "doc_id long, toxic int")
    texts, marks, share = learning.labelled_texts(docs, labels, "toxic", (30, 20))
    assert len(texts) == len(marks) >= 40 and 0 < share < 1
    model = toxicity.train_toxicity(*toxic_corpus(1, 100))
    kept = toxicity.without_toxic(docs, model, threshold=1.1)
    assert kept.count() == docs.count() and kept.columns == docs.columns
    assert toxicity.without_toxic(documents(spark, []), model).count() == 0
