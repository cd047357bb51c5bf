"""The corpus queries and the corpus pipeline on a small folder, against plain versions. All texts are made up."""

import hashlib
import random
import re
import tempfile
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from quotaline.llm import queries
from tests.llm.rows import make_documents, sentence

SPACE = " \t\n\x0b\f\r"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, shard int, size string, copies int, `a.b` string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, label string, embedding array<float>",
}


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return [w for w in re.split(f"[{SPACE}]+", text or "") if w]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_tables():
    """Documents with unique ids, NULL and empty texts, copies, shared lines and benchmark passages; labels for most."""
    rng, docs = random.Random(9), {}
    for doc, text, lang, source, *_ in make_documents(seed=7, n=150):
        docs[doc] = (doc, text, lang, source)
    bench = [(n, sentence(rng, 30)) for n in range(6)] + [(7, "Short one only"), (8, None), (10, docs[150][1] or "one two")]
    for n in range(40):
        passage = words(bench[n % 6][1])[: rng.choice([12, 13, 25])]
        docs[1000 + n] = (1000 + n, f"{sentence(rng, n * 3)} {' '.join(passage)} mail a.b{n}@example.org {sentence(rng, 4)}", "en", "b")
    docs[1100] = (1100, f"{sentence(rng, 400)} {' '.join(words(bench[0][1])[:13])}", "en", "b")
    insults = ["you vile rotten toad", "such a filthy brainless goat"]
    for n in range(160):
        docs[2000 + n] = (2000 + n, f"{sentence(rng, 12)} {insults[n % 2]} {sentence(rng, 9)}", "en", "a")
    labels = [(d, int(len(text or "") > 400), int(d >= 2000)) for d, text, *_ in docs.values() if d % 9]
    vectors = [(n, rng.choice("xy"), [rng.gauss(0, 1) for _ in range(8)]) for n in range(60)]
    vectors += [(100 + n, v[1], [x + rng.gauss(0, 0.05) for x in v[2]]) for n, v in enumerate(vectors[:30])]
    vectors += [(200, "x", None), (201, "x", [0.0] * 8), (202, None, vectors[0][2])]
    return {
        "documents": [(*d, None, 1, "x", 7, "y") for d in docs.values()], "labels": labels, "benchmark": bench, "embeddings": vectors,
    }


def stored(spark, tables):
    folder = tempfile.mkdtemp(prefix="run-corpus-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables[name], schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables():
    return made_tables()


@pytest.fixture(scope="module")
def folder(spark, tables):
    return stored(spark, tables)


def by_id(df):
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_shared_lines(spark, folder, tables):
    keys = {d: [lowered(x.strip(SPACE)) for x in (t or "").split("\n")] for d, t, *_ in tables["documents"]}
    having = Counter(k for found in keys.values() for k in set(found))
    want = {}
    for d, t, *_ in tables["documents"]:
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[d]) if not k or having[k] < 10]
        want[d] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert by_id(queries.shared_line_removal(spark, folder)) == want and any(w[1] for w in want.values())


def test_fingerprints_and_groups(spark, folder, tables):
    prints = {}
    for d, t, *_ in tables["documents"]:
        w = words(lowered(t))
        shingles = [" ".join(w[n : n + 3]) for n in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    root, changed = {d: d for d in prints}, True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= low < root[a]
            root[a] = min(low, root[a])
    assert by_id(queries.simhash_near_duplicates(spark, folder)) == {d: (f"{prints[d]:016x}", root[d]) for d in prints}


def test_contamination(spark, folder, tables):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    windows = defaultdict(set)
    for item, text in tables["benchmark"]:
        w = terms(text)
        for n in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[n : n + 13])].add(item)
    want = {}
    for d, t, *_ in tables["documents"]:
        w, hit, items = terms(t), set(), set()
        for size in {len(x) for x in windows}:
            for n in range(len(w) - size + 1):
                if found := windows.get(tuple(w[n : n + size])):
                    hit |= set(range(n, n + size))
                    items |= found
        want[d] = (len(w), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit) and 20 * len(hit) >= len(w))
    assert by_id(queries.benchmark_contamination(spark, folder)) == want
    assert {w[-1] for w in want.values() if w[1]} == {True, False}


def test_repeated_passages(spark, folder, tables):
    first, want = {}, {}
    texts = {d: words(t) for d, t, *_ in tables["documents"]}
    for d in sorted(texts):
        gone = set()
        for n in range(len(texts[d]) - 12):
            if first.setdefault(tuple(texts[d][n : n + 13]), d) < d:
                gone |= set(range(n, n + 13))
        want[d] = (len(texts[d]), len(gone), sha(" ".join(w for n, w in enumerate(texts[d]) if n not in gone)))
    assert by_id(queries.repeated_passage_removal(spark, folder)) == want


def test_linked_vectors(spark, folder, tables):
    good = {v: (label, x) for v, label, x in tables["embeddings"] if label and x and any(x)}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5

    links = {v: {u for u, (k, y) in good.items() if u != v and k == label and cosine(x, y) >= 0.93} for v, (label, x) in good.items()}
    got = by_id(queries.embedding_near_duplicates(spark, folder))
    assert {v: r[0] for v, r in got.items()} == {v: len(links.get(v, ())) for v, *_ in tables["embeddings"]}
    assert all(got[v][1] <= min({v, *links.get(v, ())}) and got[v][2] == (got[v][1] == v) for v in got)


def test_mix_and_shards_keep_their_laws(spark, folder, tables):
    sizes = {d: len(words(t)) for d, t, *_ in tables["documents"]}
    mix = by_id(queries.source_mix(spark, folder))
    assert {d: r[0] for d, r in mix.items()} == sizes and all(r[3] <= 2 * r[0] for r in mix.values())
    by_source = defaultdict(list)
    for d, _, _, source, *_ in tables["documents"]:
        by_source[source].append(mix[d])
    largest = max(sizes.values())
    assert all(abs(sum(r[3] for r in rows) - rows[0][2]) <= largest for rows in by_source.values())
    shards = defaultdict(list)
    for d, (size, crc, law, shard, slot, grown) in by_id(queries.balanced_shards(spark, folder)).items():
        assert (law, grown) == ("rows", None)
        shards[shard].append(slot)
    assert len(shards) == 8 and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_classifiers_cover_every_document(spark, folder, tables):
    for query, threshold in ((queries.toxicity_scores, 0.3), (queries.quality_scores, 0.7)):
        got = by_id(query(spark, folder))
        assert got.keys() == {d[0] for d in tables["documents"]}
        assert all(0 <= score <= 1 and predicted == (score >= threshold) for _, score, predicted in got.values())
    held = {d: score for d, (out, score, _) in by_id(queries.toxicity_scores(spark, folder)).items() if out}
    pairs = [(held[a], held[b]) for a in held if a >= 2000 for b in held if b < 2000]
    assert sum(bad > good for bad, good in pairs) > 0.95 * len(pairs) > 0


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, folder, tables):
    out = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in out}
    texts = {d: t for d, t, *_ in tables["documents"]}
    contaminated = {d for d, r in by_id(queries.benchmark_contamination(spark, folder)).items() if r[-1]}
    toxic = {d for d, r in by_id(queries.toxicity_scores(spark, folder)).items() if r[-1]}
    assert ids and not ids & (contaminated | toxic) and ids <= texts.keys()
    assert max(Counter(r.doc_id for r in out).values()) <= 2
    kept = [texts[d] for d in ids if texts[d]]
    assert len(set(kept)) == len(kept)


def test_pipeline_runs_on_an_empty_document_table(spark, tables):
    assert corpus_pipeline.run(spark, stored(spark, tables | {"documents": []})).count() == 0
