"""Properties: cell decoding equals the plain-number rule, and results ignore partitioning."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from stationclimate import reports
from stationclimate.functions.cells import decode_cell

_PLAIN = re.compile(r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\*?")


def _expected(cell: str, sunshine: bool):
    text = cell.rstrip("#") if sunshine else cell
    m = _PLAIN.fullmatch(text)
    if not m:
        return None, False
    return float(m.group(1)), text.endswith("*")


def _cells(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = "0123456789.+-eE*#xdfinaDFIN"
    cells = ["", "*", "-", ".", "e5", "1e", "--1", "1.2.3", "+.5", "5.", "1e+5", "0x1p3", "1d", "Infinity",
             "NaN", "-0.0", "12.3**", "---", "---*", "70.0*#", "70.0#*"]
    for _ in range(n):
        size = rng.randint(1, 7)
        cells.append("".join(rng.choice(alphabet) for _ in range(size)))
    return cells


def test_decode_matches_plain_number_rule(spark):
    cells = _cells(3000, 7)
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    plain_v, plain_e = decode_cell(F.col("c"))
    sun_v, sun_e = decode_cell(F.col("c"), sunshine=True)
    rows = df.select("c", plain_v.alias("v"), plain_e.alias("e"), sun_v.alias("sv"), sun_e.alias("se")).collect()
    for r in rows:
        assert (r["v"], r["e"]) == _expected(r["c"], False), r["c"]
        assert (r["sv"], r["se"]) == _expected(r["c"], True), r["c"]


def test_results_ignore_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.catalog.clearCache()
            results.append(sorted(tuple(r) for r in reports.decade_trends(spark, sf001).collect()))
            results.append(sorted(tuple(r) for r in reports.network_sunny_vs_cloudy(spark, sf001).collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.catalog.clearCache()


def test_sunny_and_cloudy_add_up(spark, sf001):
    recs = reports.records(spark, sf001)
    with_sun = recs.where(F.col("sun_hours").isNotNull()).count()
    assert reports.network_sunny_vs_cloudy(spark, sf001).agg(F.sum("n_months")).first()[0] == with_sun
    per_station = reports.sunny_vs_cloudy(spark, sf001).agg(F.sum("n_months")).first()[0]
    assert per_station == with_sun
