from __future__ import annotations

import numpy as np
import pytest

from dailypanel.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k=20):
    """{query id: [(vec_id, score)]} over all usable vectors, for ids divisible by 20."""
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, x in good:
        if q % 20 == 0:
            scores = [(i, float((x * y).sum())) for i, y in good if i != q]
            out[q] = sorted(scores, key=lambda s: (-s[1], s[0]))[:k]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("spread", [0.3, 5.0])
def test_recall_and_scores(spark, spread, monkeypatch):
    """Made-up vectors of different lengths around 12 centres, one of them repeated 300 times."""
    monkeypatch.setattr(nearest_vectors, "BLOCK", 150)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 1500)] + spread * rng.normal(size=(1500, 16))) * rng.uniform(0.5, 2, (1500, 1))
    points[::5] = points[0]
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(5)
    got, want = found(nearest_vectors.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)), brute_force(rows)
    assert got.keys() == want.keys()
    exact = {i: np.array(v) for i, v in rows}
    assert all(len(r) == 20 and all(abs(s - exact[q] @ exact[i]) < 1e-9 for i, s in r) for q, r in got.items())
    assert all(r == sorted(r, key=lambda s: (-s[1], s[0])) for r in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_cells_are_visited_by_falling_sum():
    rng = np.random.default_rng(1)
    first, second = rng.normal(size=7), rng.normal(size=9)
    counts = rng.integers(0, 4, (7, 9))
    cells = list(nearest_vectors.visited_cells(first, second, counts, int(counts.sum()) + 1))
    assert sorted(cells) == [(i, j) for i in range(7) for j in range(9)]
    sums = [first[i] + second[j] for i, j in cells]
    assert sums == sorted(sums, reverse=True)
    some = list(nearest_vectors.visited_cells(first, second, counts, 20))
    assert some == cells[:len(some)] and sum(counts[c] for c in some) >= 20 > sum(counts[c] for c in some[:-1])


def test_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (20, [2.0, 0.0]), (3, [0.5, 0.5]), (4, [0.5, 0.5]), (40, None), (60, [0.0, 0.0]), (80, [1.0, None]),
            (100, [nan, 1.0]), (120, [inf, 1.0]), (None, [1.0, 1.0]), (140, [])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).selectExpr("*", "1 as block", "2 as cells", "3 as score")
    got = found(nearest_vectors.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors))
    assert got == brute_force(rows) == {0: [(20, 2.0), (3, 0.5), (4, 0.5)], 20: [(0, 2.0), (3, 1.0), (4, 1.0)]}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0, 2.0], 0)], SCHEMA)
    assert nearest_vectors.nearest_vectors(empty, empty).collect() == []
    assert nearest_vectors.nearest_vectors(empty, one).collect() == []
    assert nearest_vectors.nearest_vectors(one, one).collect() == []
