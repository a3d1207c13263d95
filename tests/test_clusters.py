"""Connected components, patient clusters, k-means and exact ranks against plain versions of them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from dailypanel.operators.components import connected_components
from dailypanel.plans import clusters, diversity, line_list
from dailypanel.plans.profiles import comparable_growth, feature_table, labelled_days
from tests.conftest import rows_of


def union_find(nodes, links):
    """{node: smallest node linked to it}."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_hubs_and_random_links(spark):
    rng = random.Random(1)
    chain = [(str(i), str(i + 1)) for i in range(1000, 1300)]
    hub = [("hub", f"h{i}") for i in range(400)]
    loose = [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)]
    links = chain + hub + loose + loose[:20] + [("alone", "alone"), (None, "x"), ("y", None)]
    rng.shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()))
    real = [(a, b) for a, b in links if a and b and a != b]
    assert got == union_find({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_infection_clusters_equal_union_find(spark, tables_root, folder):
    import re
    records = line_list.line_list_clean(spark, f"{tables_root}/{folder}").collect()
    patients = {r.patientnumber for r in records} - {"Not Available"}
    links = [(r.patientnumber, number) for r in records if r.patientnumber in patients
             for number in re.findall("P([0-9]+)", r.contractedfromwhichpatientsuspected) if number in patients]
    roots = union_find(patients, links)
    sizes = Counter(roots.values())
    got = sorted(rows_of(clusters.infection_clusters(spark, f"{tables_root}/{folder}")))
    assert got == sorted((p, r, sizes[r]) for p, r in roots.items())
    assert max(sizes.values()) > 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_area_is_in_the_nearest_cluster(spark, tables_root, folder):
    features = feature_table(spark, f"{tables_root}/{folder}").toPandas()
    features["report_date"] = features.report_date.astype("datetime64[s]")
    latest = features.loc[features.groupby("area").report_date.idxmax()]
    x = latest.set_index("area").select_dtypes("number").astype(float)
    x = x.fillna(x.mean()).dropna(axis=1)
    x = x.loc[:, x.nunique() > 1]
    x = (x - x.mean()) / x.std()
    got = {r.area: r for r in clusters.area_clusters(spark, f"{tables_root}/{folder}").collect()}
    assert set(got) == set(x.index) and {r.cluster for r in got.values()} == {1, 2, 3, 4}
    label = np.array([got[a].cluster for a in x.index])
    means = np.array([x[label == c].mean() for c in (1, 2, 3, 4)])
    distance = np.linalg.norm(x.to_numpy()[:, None] - means[None], axis=2)
    own = distance[np.arange(len(x)), label - 1]
    assert (own > distance.min(axis=1) + 1e-9).sum() <= max(1, len(x) // 100)
    assert np.allclose(own, [got[a].distance for a in x.index])
    assert all(r["size"] == (label == r.cluster).sum() for r in got.values())


def test_few_distinct_areas(spark):
    """Made-up feature rows: three distinct ones, a constant column and one without values."""
    rows = [(f"a{i}", 18000 + i, float(i % 3), 5.0, None) for i in range(9)]
    table = spark.createDataFrame(rows, "area string, day int, x double, same double, none double").selectExpr(
        "area", "date_from_unix_date(day) as report_date", "x", "same", "none")
    got = {r.area: (r.cluster, r["size"], r.distance) for r in clusters.grouped_areas(table).collect()}
    assert len({c for c, _, _ in got.values()}) == 3 and {s for _, s, _ in got.values()} == {3}
    assert all(got[f"a{i}"] == got[f"a{i % 3}"] and got[f"a{i}"][2] < 1e-9 for i in range(9))
    alike = clusters.grouped_areas(table.where("x = 0")).collect()
    assert {(r.cluster, r["size"], r.distance) for r in alike} == {(1, 3, 0.0)}
    assert clusters.grouped_areas(table.where("x > 5")).collect() == []


def test_chi_square_tail_against_numeric_integration():
    import math
    for freedom in (1, 2, 3, 8, 35, 400):
        for x in (0.5 * freedom, freedom, 1.7 * freedom):
            grid = np.linspace(math.sqrt(x), math.sqrt(x) + 40, 400_001)  # y = sqrt(t) takes away the pole at 0
            density = 2 * np.exp((freedom - 1) * np.log(grid) - grid ** 2 / 2 - freedom / 2 * math.log(2) - math.lgamma(freedom / 2))
            assert abs(diversity.chi_square_tail(x, freedom) - np.trapezoid(density, grid)) < 1e-8
    assert diversity.chi_square_tail(0.0, 4) == 1.0 and diversity.chi_square_tail(1e5, 3) == 0.0


def plain_rank_test(rows):
    """(areas, reports, h) of (area, value) rows, from one sorted list."""
    values = sorted(v for _, v in rows)
    n, places = len(values), {}
    for i, v in enumerate(values, 1):
        places.setdefault(v, []).append(i)
    sums, sizes = Counter(), Counter()
    for area, v in rows:
        sums[area] += sum(places[v]) / len(places[v])
        sizes[area] += 1
    ties = sum(len(p) ** 3 - len(p) for p in places.values())
    if len(sizes) < 2 or len(places) < 2:
        return len(sizes), n, None
    return len(sizes), n, (12 / (n * (n + 1)) * sum(s * s / sizes[a] for a, s in sums.items()) - 3 * (n + 1)) / (1 - ties / (n ** 3 - n))


def test_growth_diversity_equals_plain_ranks(spark, data_dir):
    rows = comparable_growth(labelled_days(spark, data_dir)).where("case_growth is not null").select("phase", "area", "case_growth").collect()
    got = {r.phase: r for r in diversity.growth_diversity(spark, data_dir).collect()}
    assert set(got) == {r.phase for r in rows}
    for phase, r in got.items():
        areas, reports, h = plain_rank_test([(x.area, x.case_growth) for x in rows if x.phase == phase])
        assert (r.areas, r.reports) == (areas, reports)
        if h is None:
            assert r.h is None and r.p_value is None
        else:
            assert abs(r.h - h) <= 1e-6 * max(1, h)
            assert abs(r.p_value - diversity.chi_square_tail(h, areas - 1)) < 1e-9
