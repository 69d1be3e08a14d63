"""A station holding a third of all lines gives the same results as the SQL statement of the rules."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from compare import assert_same
from stationclimate.operators import climate, current, parsing
from stationclimate.schema import STATION_TEXT
from station_rows import file_rows


def _fetch(rng: random.Random, station: str, when: dt.datetime, months: int) -> tuple:
    # A made-up station file: header lines, then one line per month up to the fetch.
    lines = [f"Made-up {station}", "   yyyy  mm   tmax    tmin      af    rain     sun"]
    for k in range(months):
        year, month = 1990 + k // 12, k % 12 + 1
        cells = [f"{rng.uniform(0, 25):.1f}", f"{rng.uniform(-5, 12):.1f}{rng.choice(['', '*'])}",
                 str(rng.randint(0, 20)), rng.choice(["---", f"{rng.uniform(0, 150):.1f}"]),
                 rng.choice(["---", f"{rng.uniform(20, 250):.1f}#"])]
        lines.append(f"   {year}  {month:2d}   " + "   ".join(cells) + (" Provisional" if k >= months - 3 else ""))
    source = f"raw/{when:%Y/%m/%d/%H%M%S}/{station}data.txt"
    return source, when, "\n".join(lines)


def _network(spark, folder):
    rng = random.Random(11)
    fetches = []
    start = dt.datetime(2024, 1, 1)
    for d in range(40):
        fetches.append(_fetch(rng, "hotspot", start + dt.timedelta(days=7 * d), 60 + d))
    for s in range(30):
        for d in range(2):
            fetches.append(_fetch(rng, f"quiet{s:02d}", start + dt.timedelta(days=100 * d + s), 50 + d))
    rows = [r for src, ts, text in fetches for r in file_rows(src, text, ts)]
    df = spark.createDataFrame(rows, STATION_TEXT)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "station_text.parquet"))
    return spark.read.schema(STATION_TEXT).parquet(os.path.join(folder, "station_text.parquet")).repartition(6)


def test_hot_station(spark, scratch):
    lines = _network(spark, scratch)
    hot = lines.where("source LIKE '%hotspot%'").count() / lines.count()
    assert hot > 0.3
    recs = current.current_monthly_records(lines)
    assert_same(recs, scratch, current.CURRENT_MONTHLY_RECORDS_SQL)
    assert_same(current.month_revisions(parsing.parsed_records(lines)), scratch, current.MONTH_REVISIONS_SQL)
    assert_same(climate.decade_trends(recs), scratch, climate.DECADE_TRENDS_SQL)
    plan = recs._jdf.queryExecution().executedPlan().toString()
    # No aggregate or window over raw lines is keyed by station alone.
    assert "Window" not in plan


def test_previous_fetch_across_partitions(spark, scratch):
    from stationclimate.operators.revisions import previous_fetches

    lines = _network(spark, scratch)
    # Seven range partitions, kept apart, so the busy station spans several.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        prev = previous_fetches(lines)
        got = {r["source"]: r["previous_source"] for r in prev.collect()}
        parts = {r["p"] for r in prev.select(F.spark_partition_id().alias("p")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 1
    files = sorted({(r["source"].rsplit("/", 1)[1], r["fetched_at"], r["source"])
                    for r in lines.select("source", "fetched_at").distinct().collect()})
    want, last = {}, {}
    for station, _, source in files:
        want[source] = last.get(station)
        last[station] = source
    assert got == want
