from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from dailypanel.llm import ngram_join


def brute_force(rows, percent=80):
    """Components by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        data = (text or "").encode().lower().split()
        k = min(5, len(data))
        sets.append({tuple(data[i:i + k]) for i in range(len(data) - k + 1)} if data else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows(seed, n=260):
    """Invented word salad: families of edited copies, shared passages, short and empty texts."""
    rng = random.Random(seed)
    word = lambda: "w" + str(rng.randrange(5000))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three four five", "a b c d e f", "a b c d e f g"]
    while len(texts) < n:
        base = [word() for _ in range(rng.choice([6, 30, 120, 300]))]
        if rng.random() < 0.4:
            base = passage + base[:rng.randrange(25)]
        for _ in range(rng.choice([1, 1, 2, 8])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25 + 1)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_brute_force(make_documents):
    rows = made_up_rows(1)
    got = ngram_join.similar_documents(make_documents(rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_families_larger_than_a_block(make_documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    monkeypatch.setattr(ngram_join, "FAMILY", 5)
    rows = made_up_rows(2, 150)
    got = ngram_join.similar_documents(make_documents(rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


@pytest.mark.parametrize("shared", [0, 60])
def test_links_within_a_large_group_of_near_copies(shared):
    """Made-up sets: copies of one set with up to eight changes, and strangers that hold a part of it."""
    rng = np.random.default_rng(shared)
    base = np.arange(100)
    sets = [np.unique(np.r_[rng.choice(base, 100 - k, replace=False), rng.integers(1000, 10**6, k)])
            for k in rng.integers(0, 25, 150)]
    sets += [np.unique(np.r_[base[:shared], rng.integers(1000, 10**6, 60)]) for _ in range(50)]

    def classes(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == x) for x in root}

    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    links = ngram_join.occurrence_links(sets, list(range(len(sets))), 80)
    assert set(links) <= {*pairs, *((j, i) for i, j in pairs)}
    assert classes(links) == classes(pairs)
    assert len(links) == len(sets) - len(classes(pairs))


@pytest.mark.parametrize("most", [2, 3, 7, 100])
@pytest.mark.parametrize("rows", [1, 4, 1000])
def test_lengths_of_lists_cut_between_batches(most, rows):
    shingle = np.sort(np.random.default_rng(rows).choice([1, 2, 3, 5, 8, 9, 10, 40], 60, p=[.5, .2, .1, .1, .04, .03, .02, .01]))
    table = pa.table({"node": np.arange(60), "shingle": shingle})
    got = [r for b in ngram_join._shared(most)(table.to_batches(rows)) for r in zip(*(c.to_pylist() for c in b.columns))]
    times = {s: int((shingle == s).sum()) for s in shingle}
    assert sorted(got) == [(i, min(times[s], most), s) for i, s in enumerate(shingle) if times[s] > 1]


def test_heap_merges_the_lists_of_ordinary_families(spark, monkeypatch):
    """Documents of a stored table that share their smallest shingle."""
    import os
    from collections import defaultdict
    texts = [r.text for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("text").collect()]
    sets = list({ngram_join.set_key(s): s for s in (ngram_join.shingle_set((t or "").encode(), 5) for t in texts) if len(s)}.values())
    first = defaultdict(list)
    for i, s in enumerate(sets):
        first[int(s[0])].append(i)
    merged = []
    monkeypatch.setattr(ngram_join.heapq, "merge", lambda *lists, real=ngram_join.heapq.merge: merged.append(len(lists)) or real(*lists))
    families = [f for f in first.values() if len(f) > 1]
    links = [ngram_join.occurrence_links([sets[i] for i in f], list(range(len(f))), 80) for f in families]
    assert merged and sum(map(len, links)) > 0


def test_empty_table_and_repeated_rows(make_documents):
    assert ngram_join.similar_documents(make_documents([])).collect() == []
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "x y"), (3, "A b C d e f")]
    got = {tuple(r) for r in ngram_join.similar_documents(make_documents(rows)).collect()}
    assert got == {(7, 2, 3), (3, 2, 3), (None, 1, None)}
