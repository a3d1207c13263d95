"""Least-squares growth curves of many series at once: linear, exponential and logistic.

The linear curve has a closed form. The other two have several local optima, so their
parameters are sought on a grid that covers every shape the curve can take, and the best
places are then narrowed down by damped Gauss-Newton steps. The logistic's height follows
from its rate and midpoint, which leaves two parameters to search. On the grid the squared error
of every curve for every series is a matrix product, so series share the cost of the curves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Where the linear and the exponential curve start from.
START = 10.0
#: Numbers held in one array during the search, series searched together, and optima of the grid that are narrowed down.
BLOCK, TOGETHER, OPTIMA = 4_000_000, 256, 6


def curve(name: str, x: np.ndarray, a: float, b: float | None = None, c: float | None = None) -> np.ndarray:
    if name == "linear":
        return START + a * x
    if name == "exponential":
        return START + a ** x
    return a * _rise(b * (c - x))


def _rise(z: np.ndarray) -> np.ndarray:
    """Logistic curves of height 1, given rate * (midpoint - x)."""
    return 1 / (1 + np.exp(np.clip(z, -700, 700)))


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", a, b)


def fit_linear(x: np.ndarray, y: np.ndarray, there: np.ndarray) -> np.ndarray:
    return _dot(x, (y - START) * there) / np.maximum(_dot(x, x * there), 1e-300)


def _by_day(x: np.ndarray, y: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct x of all series, and per x and series the number of points and the sum of their y."""
    days, at = np.unique(x, return_inverse=True)
    cell = (at.reshape(x.shape) * len(x) + np.arange(len(x))[:, None]).ravel()
    size = len(days) * len(x)
    return (days, np.bincount(cell, there.ravel(), size).reshape(len(days), -1),
            np.bincount(cell, (y * there).ravel(), size).reshape(len(days), -1))


def fit_exponential(x: np.ndarray, y: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The bases; beyond the highest rate searched the curve alone is worse than none at all."""
    over, span = (y - START) * there, x.max(axis=1)
    highest = np.log(np.abs(over).max(axis=1) + np.linalg.norm(over, axis=1) + np.sqrt(there.sum(axis=1)) + 1) / np.maximum(span, 1e-9)
    highest = np.where(span > 0, highest, 0.0)
    # neighbouring rates differ by so little that the curves' last values stay within a tenth of each other
    low, top = 0.02 / max(span.max(), 1.0), max(highest.max(), 1e-6)
    ratio = 0.1 / max((highest * span).max(), 10.0)
    rates = np.concatenate([[-50.0], -np.geomspace(20, 1e-4, 400), np.arange(0, 1, 0.1) * low,
                            np.geomspace(low, max(top, 2 * low), int(np.log(max(top / low, 2)) / ratio) + 2)])
    days, counts, sums = _by_day(x, over, there)
    errors = np.empty((len(rates), len(x)))
    for rows in _blocks(len(rates), len(days)):
        values = np.exp(np.minimum(rates[rows, None] * days, 340))
        errors[rows] = (values * values) @ counts - 2 * values @ sums
    errors[rates[:, None] > np.maximum(highest, 2 * low) * (1 + ratio)] = np.inf
    padded = np.pad(errors, ((1, 1), (0, 0)), constant_values=np.inf)
    errors[(errors > padded[:-2]) | (errors > padded[2:])] = np.inf
    series = np.arange(len(x))
    starts = []
    for _ in range(OPTIMA):
        starts.append(errors.argmin(axis=0))
        errors[starts[-1], series] = np.inf
    rate = rates[np.stack(starts, axis=1)]

    def state(rate):
        value = np.exp(np.minimum(rate[..., None] * x[:, None], 340)) * there[:, None]
        left = over[:, None] - value
        return _dot(left, left), value, left

    error, value, left = state(rate)
    damping = np.full(rate.shape, 1e-3)
    for _ in range(40):
        slope = value * x[:, None]
        step = _dot(slope, left) / np.maximum(_dot(slope, slope) * (1 + damping), 1e-300)
        moved = np.clip(rate + np.clip(step, -1, 1), -50, np.maximum(highest, 2 * low)[:, None] * (1 + ratio))
        new_error, new_value, new_left = state(moved)
        better = new_error < error
        if not (new_error < error * (1 - 1e-12)).any() and damping.min() > 1e3:
            break
        damping = np.where(better, damping / 5, damping * 8)
        rate, error = np.where(better, moved, rate), np.where(better, new_error, error)
        value, left = np.where(better[..., None], new_value, value), np.where(better[..., None], new_left, left)
    return np.where(span > 0, np.exp(rate[series, error.argmin(axis=1)]), 1.0)


def _blocks(rows: int, width: int) -> Iterator[slice]:
    size = max(1, BLOCK // max(width, 1))
    return (slice(at, at + size) for at in range(0, rows, size))


def _logistic_starts(x: np.ndarray, y: np.ndarray, there: np.ndarray, span: float) -> tuple[np.ndarray, np.ndarray]:
    """Rates and midpoints of the grid's best places for each series, apart from each other.

    Midpoints reach so far to both sides that the series may lie on the flat top or in the exponential
    foot of the curve; rates reach from nearly constant to a step between two days.
    """
    rates, gap = np.geomspace(0.1 / span, 8, 36), 0.7
    sizes = np.ceil((rates * span + 40) / gap).astype(int)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    row = np.repeat(np.arange(len(rates)), sizes)
    b = rates[row]
    c = (-20 + gap * (np.arange(len(row)) - first[row])) / b
    days, counts, sums = _by_day(x, y, there)
    gains = np.empty((len(b), len(x)))
    for rows in _blocks(len(b), len(days)):
        rise = _rise(b[rows, None] * (c[rows, None] - days))
        gains[rows] = np.maximum(rise @ sums, 0) ** 2 / np.maximum((rise * rise) @ counts, 1e-300)
    series, starts = np.arange(len(x)), []
    for _ in range(OPTIMA):
        best = gains.argmax(axis=0)
        starts.append(best)
        for near in (-1, 0, 1):
            other = np.clip(row[best] + near, 0, len(rates) - 1)
            middle = np.rint((c[best] * rates[other] + 20) / gap).astype(int)
            for away in range(-2, 3):
                gains[first[other] + np.clip(middle + away, 0, sizes[other] - 1), series] = -1
    starts = np.stack(starts, axis=1)
    return b[starts], c[starts]


def _narrowed(x: np.ndarray, y: np.ndarray, there: np.ndarray, span: float, b: np.ndarray, c: np.ndarray, steps: int) -> tuple[np.ndarray, ...]:
    """Rates, midpoints, heights and squared errors after damped Gauss-Newton steps from each start of each series."""
    x, y, there = x[:, None], y[:, None], there[:, None]

    def state(b, c):
        z = b[..., None] * (c[..., None] - x)
        rise = _rise(z) * there
        size = np.maximum(_dot(rise, rise), 1e-300)
        height = np.maximum(_dot(rise, y) / size, 1e-9)
        left = y - height[..., None] * rise
        return _dot(left, left), height, size, z, rise, left

    now = state(b, c)
    damping = np.full(b.shape, 1e-2)
    for _ in range(steps):
        error, height, size, z, rise, left = now
        bend = -height[..., None] * rise * (1 - rise)
        by_rate = bend * z
        by_rate -= rise * (_dot(rise, by_rate) / size)[..., None]
        by_middle = bend - rise * (_dot(rise, bend) / size)[..., None]
        rr, mm, rm = _dot(by_rate, by_rate) * (1 + damping), _dot(by_middle, by_middle) * (1 + damping), _dot(by_rate, by_middle)
        gr, gm = _dot(by_rate, left), _dot(by_middle, left)
        whole = rr * mm - rm * rm
        sure = whole > 1e-300
        whole = np.where(sure, whole, 1.0)
        step_b = np.where(sure, np.clip((mm * gr - rm * gm) / whole, -1, 1), 0.0)
        step_c = np.where(sure, np.clip((rr * gm - rm * gr) / whole, -5, 5), 0.0)
        new_b = np.clip(b * np.exp(step_b), 1e-7 / span, 1000)
        # the midpoint moves in units of the curve's own width, but never leaves the foot searched on the grid
        new_c = np.minimum(c + step_c / b, span + 20 / new_b)
        new = state(new_b, new_c)
        better = new[0] < error
        damping = np.where(better, damping / 5, damping * 6)
        b, c = np.where(better, new_b, b), np.where(better, new_c, c)
        now = tuple(np.where(better if n.ndim == 2 else better[..., None], n, o) for n, o in zip(new, now))
    return b, c, now[1], now[0]


def fit_logistic(x: np.ndarray, y: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Heights, rates and midpoints."""
    span, series = max(float(x.max()), 1.0), np.arange(len(x))[:, None]
    b, c, _, error = _narrowed(x, y, there, span, *_logistic_starts(x, y, there, span), steps=10)
    best = np.argsort(error, axis=1)[:, :2]
    b, c, height, error = _narrowed(x, y, there, span, b[series, best], c[series, best], steps=40)
    best = error.argmin(axis=1)[:, None]
    return height[series, best][:, 0], b[series, best][:, 0], c[series, best][:, 0]


def fit_series(series: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[list[tuple[str, float, float | None, float | None, float]]]:
    """For each series (x, y): (curve, a, b, c, root mean squared error) of the three curves; parameters that a curve lacks are None.

    Series of like length are searched together.
    """
    found: list = [None] * len(series)
    order = sorted(range(len(series)), key=lambda i: (series[i][0].max(), len(series[i][0])))
    while order:
        longest = max(len(series[i][0]) for i in order[:TOGETHER])
        some = order[:max(1, min(TOGETHER, BLOCK // (OPTIMA * longest)))]
        order = order[len(some):]
        x, y, there = (np.zeros((len(some), longest)) for _ in range(3))
        for k, i in enumerate(some):
            n = len(series[i][0])
            x[k, :n], y[k, :n], there[k, :n] = *series[i], 1.0
        linear, base, logistic = fit_linear(x, y, there), fit_exponential(x, y, there), fit_logistic(x, y, there)
        for k, i in enumerate(some):
            fits = [("linear", float(linear[k]), None, None), ("exponential", float(base[k]), None, None),
                    ("logistic", *(float(p[k]) for p in logistic))]
            at, values = series[i]
            found[i] = [(*fit, float(np.sqrt(np.mean((values - curve(fit[0], at, *fit[1:])) ** 2)))) for fit in fits]
    return found


def fit_curves(x: np.ndarray, y: np.ndarray) -> list[tuple[str, float, float | None, float | None, float]]:
    """The three curves of one series, as ``fit_series`` gives them."""
    return fit_series([(x, y)])[0]
