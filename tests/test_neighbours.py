"""Neighbour search, checks, gap filling and breaks against plain versions. All stations are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import mean, median, stdev

import pytest

from stationclimate.operators import neighbours as nb
from stationclimate.schema import STATION_REGISTRY

PLACES = {"pole": (90.0, 0.0), "near pole": (89.9, 170.0), "other pole": (-90.0, 5.0), "west": (0.0, -179.9), "east": (0.0, 179.9),
          "middle": (0.0, 180.0), "same 2": (51.0, 1.0), "same 1": (51.0, 1.0), "same 3": (51.0, 1.0)}


def places(seed, n):
    rng = random.Random(seed)
    crowd = {f"s{i:03d}": (round(rng.gauss(52, 1.5), 3), round(rng.gauss(-2, 2), 3)) for i in range(n)}
    return PLACES | crowd | {f"far{i}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(12)}


def plain_nearest(places, k):
    def metres(a, b):
        (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
        h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
        return round(2 * nb.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h))), 2)
    return {a: sorted((metres(places[a], places[b]), b) for b in places if b != a)[:k] for a in places}


@pytest.mark.parametrize("n", [0, 150])
def test_nearest_stations(spark, n):
    made = places(1, n)
    frame = spark.createDataFrame([(s, *at) for s, at in made.items()], "station string, latitude double, longitude double")
    found = defaultdict(list)
    for r in nb.nearest_stations(frame).collect():
        found[r.station].append((round(r.distance_m, 2), r.neighbour))
    for station, near in plain_nearest(made, 10).items():
        got = sorted(found[station])
        assert [b for _, b in got] == [b for _, b in near]
        assert [d for d, _ in got] == pytest.approx([d for d, _ in near], abs=0.02)


def test_few_stations(spark):
    frame = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0), ("c", 1.0, 1.0)], "station string, latitude double, longitude double")
    assert nb.nearest_stations(frame).count() == 6
    assert nb.nearest_stations(frame.where("station = 'a'")).count() == nb.nearest_stations(frame.where("false")).count() == 0


@pytest.fixture(scope="module")
def network():
    """Records of 25 stations over 24 years with gaps, and where most of them lie."""
    rng = random.Random(2)
    made = dict(sorted(places(3, 4).items()))
    records = {}
    for n, station in enumerate([*made, "nowhere"]):
        for year in range(2000, 2024):
            for month in range(0 if n == 3 else 1, 13):
                if rng.random() < (0.97 if n % 4 else 0.999):
                    jump = 3.0 if n == 8 and year >= 2011 else 0.0
                    value = lambda: None if rng.random() < 0.004 else round(10 + 8 * math.sin(month / 2) + rng.gauss(0, 1.7) + jump, 1)
                    records[station, year, month] = {"tmax_c": value(), "tmin_c": value()}
    return records, made


def plain_judged(records, made):
    readings = {(*k, m): v for k, r in records.items() if k[2] > 0 for m, v in r.items() if v is not None}
    years = defaultdict(list)
    for (s, y, mo, m), v in readings.items():
        years[s, mo, m].append(v)
    norm = {k: mean(v) for k, v in years.items()}
    near = plain_nearest({s: at for s, at in made.items() if any(k[0] == s and k[2] > 0 for k in records)}, 10)
    around = lambda s, y, mo, m: [readings[b, y, mo, m] - norm[b, mo, m] for _, b in near.get(s, []) if (b, y, mo, m) in readings]
    judged = {k: (v, len(a), v - norm[k[0], k[2], k[3]] - median(a)) for k, v in readings.items() if len(a := around(*k)) >= 3}
    return readings, norm, around, judged


@pytest.fixture(scope="module")
def frames(spark, network):
    records, made = network
    rows = spark.createDataFrame([(*k, r["tmax_c"], r["tmin_c"]) for k, r in records.items()],
                                 "station string, year int, month int, tmax_c double, tmin_c double")
    registry = spark.createDataFrame([(s, s, *at, None) for s, at in made.items()] + [("nowhere", "Nowhere", None, None, None), ("gone", "Gone", 51.0, 1.0, None)],
                                     STATION_REGISTRY)
    return rows, registry


def test_judged_readings_and_breaks(frames, network):
    _, _, _, want = plain_judged(*network)
    judged = nb.judged_readings(*frames)
    found = {(r.station, r.year, r.month, r.measure): (r.value, r.n_neighbours, r.difference) for r in judged.collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], abs=1e-9) for k in want)
    assert nb.neighbour_check(*frames, limit=4.0).count() == sum(abs(d) > 4 for _, _, d in want.values()) > 0

    years = defaultdict(lambda: defaultdict(list))
    for (s, y, _, m), (_, _, d) in want.items():
        if m == "tmax_c":
            years[s][y].append(d)
    breaks = {}
    for s, by_year in years.items():
        series = sorted((y, mean(d)) for y, d in by_year.items() if len(d) == 12)
        d = [x for _, x in series]
        if len(d) >= 15:
            z = [(x - mean(d)) / stdev(d) for x in d]
            t, k = max((k * mean(z[:k]) ** 2 + (len(d) - k) * mean(z[k:]) ** 2, -k) for k in range(1, len(d)))
            breaks[s] = (len(d), series[-k][0], t, mean(d[-k:]) - mean(d[:-k]))
    found = {r.station: (r.n_years, r.break_year, r.statistic, r.shift_c) for r in nb.station_breaks(judged, 15).collect()}
    assert found.keys() == breaks.keys() and len(found) > 3
    assert all(found[s] == pytest.approx(breaks[s], abs=1e-6) for s in breaks)
    jumped = list(network[1])[8]
    assert found[jumped][1] == 2011 and found[jumped][3] > 2


def test_break_of_a_planted_jump_and_ties(spark):
    rows = [(s, 1990 + y, m, "tmax_c", float(d(y))) for s, d in {"jump": lambda y: y >= 13, "flat": lambda y: 4, "up": lambda y: 10 <= y < 20}.items()
            for y in range(30) for m in range(1, 13)]
    judged = spark.createDataFrame(rows, "station string, year int, month int, measure string, difference double")
    found = {r.station: (r.n_years, r.break_year, round(r.statistic, 6), r.shift_c) for r in nb.station_breaks(judged).collect()}
    assert found.keys() == {"jump", "up"}
    assert found["jump"] == (30, 2003, 29.0, 1.0)
    assert found["up"][1] == 2000


def test_complete_series(frames, network):
    records, made = network
    readings, norm, around, _ = plain_judged(records, made)
    rows = {(r.station, r.year, r.month): r for r in nb.complete_temperature_series(*frames).collect()}
    spans = defaultdict(list)
    for s, y, m in records:
        if m > 0:
            spans[s].append(12 * y + m - 1)
    assert rows.keys() == {(s, n // 12, n % 12 + 1) for s, ns in spans.items() for n in range(min(ns), max(ns) + 1)}
    n_filled = 0
    for (s, y, m), r in rows.items():
        for measure, value, filled in (("tmax_c", r.tmax_c, r.tmax_filled), ("tmin_c", r.tmin_c, r.tmin_filled)):
            own, near = readings.get((s, y, m, measure)), around(s, y, m, measure)
            fill = own is None and len(near) >= 3 and (s, m, measure) in norm
            assert filled == fill
            assert value == pytest.approx(norm[s, m, measure] + mean(near), abs=1e-9) if fill else value == own
            n_filled += fill
    assert n_filled > 20


def test_a_year_of_a_station_is_told_as_one_row(frames):
    rows, registry = frames[0].where("month > 0"), frames[1]
    years = nb.temperature_years(rows, nb.station_norms(rows))
    assert years.count() == rows.select("station", "year").distinct().count()
    around = nb.neighbour_anomalies(years, nb.neighbours_of(rows, registry), lambda values: values[0])
    assert around.count() == around.select("station", "year").distinct().count() <= 25 * 24
