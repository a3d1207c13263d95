"""Growth curve fits against a plain search with many random parameters, and over a whole archive."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from dailypanel.operators.growth import curve, fit_curves, fit_series
from dailypanel.plans.trends import growth_fits, outbreak_curve_fit
from tests.conftest import rows_of

DAYS = np.arange(0.0, 120.0)
#: Made-up outbreaks: whole and half-seen waves, steps, revisions, and series too short to tell.
SERIES = {
    "wave": (DAYS, 3000 / (1 + np.exp(-0.1 * (DAYS - 60)))),
    "noisy wave": (DAYS, 3000 / (1 + np.exp(-0.1 * (DAYS - 60))) + 80 * np.sin(DAYS * 1.7)),
    "early wave": (DAYS, 90000 / (1 + np.exp(-0.06 * (DAYS - 115)))),
    "exponential": (DAYS, 10 + 1.06 ** DAYS),
    "line": (DAYS, 10 + 7 * DAYS),
    "step": (DAYS, np.where(DAYS < 50, 0.0, np.where(DAYS == 50, 90.0, 100.0))),
    "two steps": (DAYS, 100.0 * (DAYS > 30) + 300.0 * (DAYS > 80)),
    "falling": (DAYS, 1000 - 5 * DAYS),
    "nothing": (DAYS, 0 * DAYS),
    "gaps": (np.array([0.0, 1, 9, 40, 41]), np.array([2.0, 2, 50, 700, 640])),
    "two days": (np.array([0.0, 3]), np.array([5.0, 900])),
    "one day": (np.array([0.0]), np.array([5.0])),
}


def rms(y, fitted):
    return float(np.sqrt(np.mean((y - fitted) ** 2, axis=-1).min()))


def plain_search(name, x, y, rng):
    """Lowest error of 60,000 random curves; heights follow from least squares."""
    if name == "linear":
        return rms(y, curve(name, x, np.linspace(-50, 1000, 60000)[:, None]))
    if name == "exponential":
        return rms(y, curve(name, x, np.exp(rng.uniform(-1, 3 * math.log(y.max() + 20) / max(x.max(), 1), 60000))[:, None]))
    b = np.exp(rng.uniform(math.log(1e-3), math.log(20), 60000))[:, None]
    rise = 1 / (1 + np.exp(np.clip(b * (rng.uniform(-20, x.max() + 40, 60000)[:, None] - x), -300, 300)))
    return rms(y, np.maximum(rise @ y / np.maximum((rise * rise).sum(axis=1), 1e-200), 1e-12)[:, None] * rise)


@pytest.mark.parametrize("series", SERIES)
def test_no_random_curve_is_closer(series):
    x, y = SERIES[series]
    rng = np.random.default_rng(1)
    for name, a, b, c, rmse in fit_curves(x, y):
        assert math.isclose(rmse, rms(y, curve(name, x, a, b, c)), abs_tol=1e-9)
        assert all(math.isfinite(v) for v in (a, b, c) if v is not None)
        assert name == "linear" or a > 0 and (b is None or b > 0)
        lowest = plain_search(name, x, y, rng)
        assert rmse <= lowest + max(0.01, 0.01 * lowest), (name, rmse, lowest)


def test_known_parameters_are_found():
    fits = {name: {fit[0]: fit[1:] for fit in fit_curves(*SERIES[name])} for name in ("wave", "exponential", "line")}
    assert np.allclose(fits["wave"]["logistic"][:3], (3000, 0.1, 60), rtol=1e-3)
    assert math.isclose(fits["exponential"]["exponential"][0], 1.06, rel_tol=1e-6)
    assert math.isclose(fits["line"]["linear"][0], 7)


def test_series_together_fit_as_well_as_alone_and_share_the_search():
    """600 made-up waves; searched one after another they take far longer."""
    rng = np.random.default_rng(2)
    waves = [(DAYS[:n], 10 ** rng.uniform(1, 5) / (1 + np.exp(-rng.uniform(0.03, 0.5) * (DAYS[:n] - rng.uniform(0, 150)))) + rng.normal(0, 2, n))
             for n in rng.integers(3, 120, 600)]
    began = time.process_time()
    together = fit_series([*waves, *SERIES.values()])
    assert time.process_time() - began < 20
    for found, (x, y) in zip([*together[:20], *together[600:]], [*waves[:20], *SERIES.values()]):
        for fit, alone in zip(found, fit_curves(x, y)):
            assert fit[0] == alone[0] and abs(fit[4] - alone[4]) <= max(0.01, 0.01 * min(fit[4], alone[4]))


def test_curves_are_ranked(spark):
    rows = [(name, int(d), float(v)) for name in ("wave", "line", "one day") for d, v in zip(*SERIES[name])]
    points = spark.createDataFrame(rows + [("line", None, 3.0), ("line", 4, None)], "area string, x int, y double")
    got = {(r.area, r["rank"]): r.curve for r in growth_fits(points).collect()}
    assert len(got) == 9
    assert got["wave", 1] == "logistic" and got["line", 1] == "linear"
    assert [got["one day", k] for k in (1, 2, 3)] == ["logistic", "linear", "exponential"]
    assert growth_fits(points.limit(0)).collect() == []


def test_every_area_has_three_curves(spark, data_dir):
    from dailypanel.plans.regional import regional_daily
    rows = rows_of(outbreak_curve_fit(spark, data_dir))
    areas = {r.area for r in regional_daily(spark, data_dir).select("area").distinct().collect()}
    assert sorted((r[0], r[6]) for r in rows) == sorted((area, k) for area in areas for k in (1, 2, 3))
