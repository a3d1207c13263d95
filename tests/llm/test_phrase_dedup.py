from __future__ import annotations

import os
import random

from dailypanel.llm import phrase_dedup


def brute_force(rows):
    """(doc_id, words, removed, kept) by looking up every run of 50 words."""
    words = {i: [w.decode() for w in (t or "").encode().split()] for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    out = []
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - 49):
            if first[tuple(own[at:at + 50])] < i:
                gone.update(range(at, at + 50))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(out)


def test_equals_brute_force(make_documents):
    """Made-up texts: shared passages of 45 to 200 words, whole copies, repetition within a text."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(n)] for n in (45, 49, 50, 51, 75, 120, 200)]
    texts = [None, "", "one", " ".join(passages[2]), " ".join(passages[2]), "same " * 70, "same " * 60 + "end"]
    for _ in range(150):
        parts = [[word() for _ in range(rng.randrange(60))]]
        for _ in range(rng.randrange(4)):
            own = rng.choice(passages)
            cut = rng.randrange(len(own) // 2) if rng.random() < 0.5 else 0
            parts += [own[cut:], [word() for _ in range(rng.randrange(30))]]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
        if rng.random() < 0.1:
            texts.append(texts[-1])
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = phrase_dedup.without_repeated_passages(make_documents(rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_whole_table(spark, make_documents):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").collect()]
    got = phrase_dedup.without_repeated_passages(make_documents(rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_odd_rows(make_documents):
    text = " ".join(f"w{i}" for i in range(60))
    got = phrase_dedup.without_repeated_passages(make_documents([(None, text), (5, text), (5, text), (8, text)])).collect()
    assert sorted(((r.doc_id or 0), r.n_removed) for r in got) == [(0, 0), (5, 0), (5, 0), (8, 60)]
    assert phrase_dedup.without_repeated_passages(make_documents([])).collect() == []
