"""Drought index and events, the trend test and their distribution functions. All readings are made up."""

from __future__ import annotations

import math
import random
from statistics import NormalDist, mean, median

import numpy as np
import pytest

from stationclimate.functions.distributions import gamma_cdf, normal_quantile
from stationclimate.operators.droughts import drought_events, drought_index
from stationclimate.operators.trend_test import temperature_trend_test


def test_gamma_cdf_known_values():
    x = np.array([0.01, 0.5, 1.0, 5.0, 30.0, 700.0])
    assert gamma_cdf(x, np.ones(6)) == pytest.approx(1 - np.exp(-x), abs=1e-14)
    assert gamma_cdf(x, np.full(6, 0.5)) == pytest.approx([math.erf(math.sqrt(v)) for v in x], abs=1e-13)
    poisson = lambda n, v: 1 - math.exp(-v) * sum(v ** k / math.factorial(k) for k in range(n))
    assert gamma_cdf(np.array([2.0, 8.0, 20.0]), np.full(3, 8.0)) == pytest.approx([poisson(8, v) for v in (2, 8, 20)], abs=1e-13)
    rising = gamma_cdf(np.linspace(90, 110, 2001), np.full(2001, 99.0))
    assert (np.diff(rising) > 0).all()
    assert gamma_cdf(np.array([1e6]), np.array([1e6])) == pytest.approx([0.5 + 1 / (3 * math.sqrt(2 * math.pi * 1e6))], abs=1e-7)


def test_normal_quantile():
    found = normal_quantile(np.array([0.0, 0.5, 0.975, 1.0]), 3.09)
    assert found == pytest.approx([-3.09, 0.0, 1.959963984540054, 3.09], abs=1e-12)


def frame(spark, rain):
    return spark.createDataFrame([(*k, v) for k, v in rain.items()], "station string, year int, month int, rain_mm double")


@pytest.fixture(scope="module")
def rain():
    rng = random.Random(8)
    made = {("wet", y, m): round(rng.gammavariate(2, 30), 1) for y in range(1950, 2000) for m in range(1, 13) if rng.random() < 0.98}
    made |= {("dry", y, m): round(max(0.0, rng.gauss(-1, 2)), 1) for y in range(1950, 1990) for m in range(1, 13)}
    made |= {("even", y, m): 5.0 for y in range(1900, 1940) for m in range(1, 13)}
    made |= {("short", y, m): 1.0 * y for y in range(1, 20) for m in range(1, 13)}
    made["wet", 1960, 5] = None
    made["wet", 1961, 13] = 9000.0
    return made


def test_drought_index(spark, rain):
    rows = {(r.station, r.year, r.month): (r.rain_3m_mm, r.spi) for r in drought_index(frame(spark, rain)).collect()}
    months = {(s, 12 * y + m - 1): v for (s, y, m), v in rain.items() if m <= 12 and v is not None}
    totals = {(s, n // 12, n % 12 + 1): sum(months[s, n - k] for k in range(3)) for s, n in months if (s, n - 1) in months and (s, n - 2) in months}
    assert rows.keys() == totals.keys()
    for (s, y, m), total in totals.items():
        like = [round(v, 1) for (s2, _, m2), v in totals.items() if (s2, m2) == (s, m)]
        wet = [v for v in like if v > 0]
        got_total, spi = rows[s, y, m]
        assert got_total == pytest.approx(total, abs=1e-9)
        if len(like) < 30 or len(set(wet)) < 2:
            assert spi is None
            continue
        share = like.count(0) / len(like)
        if round(total, 1) > 0:
            a = math.log(mean(wet)) - mean(map(math.log, wet))
            shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
            share += (1 - share) * float(gamma_cdf(np.array([total * shape / mean(wet)]), np.array([shape]))[0])
        want = max(-3.09, min(3.09, NormalDist().inv_cdf(min(max(share, 1e-9), 1 - 1e-9))))
        assert spi == pytest.approx(want, abs=1e-7)
    for m in range(1, 13):
        order = [spi for _, spi in sorted(v for k, v in rows.items() if k[0] == "wet" and k[2] == m)]
        assert order == sorted(order)


def test_drought_events(spark):
    series = {(1999, 11): -0.5, (1999, 12): -1.0, (2000, 1): -0.1, (2000, 2): 0.0, (2000, 3): -0.9, (2000, 5): -2.0, (2000, 6): None, (2000, 7): -1.5, (2000, 8): -0.5}
    index = spark.createDataFrame([("a", y, m, v) for (y, m), v in series.items()], "station string, year int, month int, spi double")
    found = sorted(tuple(r)[1:7] + (round(r.severity, 9),) for r in drought_events(index).collect())
    assert found == [(1999, 11, 2000, 1, 3, -1.0, 1.6), (2000, 5, 2000, 5, 1, -2.0, 2.0), (2000, 7, 2000, 8, 2, -1.5, 2.0)]
    assert drought_events(index.where("false")).count() == 0


def test_trend(spark):
    rng = random.Random(5)
    series = {"up": [y / 10 for y in range(12)], "down": [-y / 7 + rng.random() / 9 for y in range(15)], "flat": [3.0] * 11,
              "ties": [rng.choice([1.0, 1.1, 1.2]) for _ in range(30)], "few": [1.0] * 9}
    rows = [(s, 1990 + i + i // 7, m, round(t, 1), 0.0) for s, ts in series.items() for i, t in enumerate(ts) for m in range(1, 13)]
    records = spark.createDataFrame(rows, "station string, year int, month int, tmax_c double, tmin_c double")
    found = {r.station: r for r in temperature_trend_test(records).collect()}
    assert found.keys() == series.keys() - {"few"}
    for s, r in found.items():
        at = [(1990 + i + i // 7, round(t, 1)) for i, t in enumerate(series[s])]
        pairs = [(b[1] - a[1], b[0] - a[0]) for i, a in enumerate(at) for b in at[i + 1:]]
        score, n = sum((d > 1e-9) - (d < -1e-9) for d, _ in pairs), len(at)
        equal = [sum(t == u for _, u in at) for t in {t for _, t in at}]
        v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in equal)) / 18
        z = (score - (score > 0) + (score < 0)) / math.sqrt(v) if score else 0.0
        assert (r.n_years, r.s) == (n, score) and r.z == pytest.approx(z)
        assert r.warming_per_decade == pytest.approx(10 * median(d / y for d, y in pairs), abs=1e-9)
        assert r.trend == ("warming" if z > 1.96 else "cooling" if z < -1.96 else "none")
    assert {s: r.trend for s, r in found.items() if s != "ties"} == {"up": "warming", "down": "cooling", "flat": "none"}
    assert temperature_trend_test(records.where("false")).count() == 0
