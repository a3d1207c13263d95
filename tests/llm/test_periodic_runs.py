from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from dailypanel.llm import periodic_runs


def brute_force(words, shortest=24, periods=3):
    """Maximal runs found by comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(shortest, periods * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


@pytest.mark.parametrize("shortest", [6, 12, 24])
def test_runs_equal_brute_force(shortest):
    rng = random.Random(shortest)
    for _ in range(400):
        words, size = [], rng.randrange(70)
        while len(words) < size:
            words += [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 8))] * rng.randrange(1, 7)
        hashes = np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        narrowed = [(a + start, length, period) for a, b in periodic_runs.repetitive_stretches(hashes, shortest, 3)
                    for start, length, period in periodic_runs.periodic_runs(words[a:b], shortest, 3)]
        assert sorted(narrowed) == periodic_runs.periodic_runs(words, shortest, 3) == brute_force(words, shortest)


def made_up_texts(rng):
    """Invented word salad in which phrases repeat, with odd white space, long runs and texts without words."""
    texts = [None, "", " \n\t", "one", "ha " * 24, "ha " * 23, "a b\tc " * 8 + "a b", "x " * 60_000]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            phrase = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 30))]
            parts += phrase * rng.choice([1, 1, 2, 3, 3, 5])
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts


def test_digests_equal_brute_force(make_documents):
    rows = list(enumerate(made_up_texts(random.Random(5))))
    got = {r.doc_id: r for r in periodic_runs.run_digests(make_documents(rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 5000 else [(0, len(words), 1)]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert tuple(got[doc_id]) == (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                      hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_empty_table_repeated_rows_and_clashing_columns(make_documents):
    assert periodic_runs.without_periodic_runs(make_documents([])).collect() == []
    rows = make_documents([(1, "no no no " * 10), (1, "no no no " * 10), (None, "a b c")])
    clashing = rows.selectExpr("*", "1 as runs", "'x' as kept", "2 as most")
    got = sorted(periodic_runs.without_periodic_runs(clashing).collect(), key=str)
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.kept) for r in got] == [(1, [(0, 30, 1)], "no")] * 2 + [(None, [], "a b c")]
