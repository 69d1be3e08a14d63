"""Each station's latest fetch alone gives its current records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationclimate.operators import climate, current, parsing
from station_rows import file_rows, lines_frame

OLD = "Made-up station\n2000 1 1.0 1.0 1 1.0 1.0\n2000 2 2.0 2.0 2 2.0 2.0\n2000 3 3.0 3.0 3 3.0 3.0"
NEW = "Made-up station\r\n2000 1 9.0 1.0 1 1.0 1.0 Provisional\r\n2000 2 8.0 2.0 2 2.0 2.0\r\n2000 2 7.0 2.0 2 2.0 2.0\r"


def _lines(spark, copies=1):
    rows = (file_rows("raw/2024/01/01/000000/made.txt", OLD, dt.datetime(2024, 1, 1))
            + file_rows("raw/2025/01/01/000000/made.txt", NEW, dt.datetime(2025, 1, 1)) * copies
            + file_rows("raw/2025/01/01/000000/other.txt", OLD, dt.datetime(2025, 1, 1)))
    return lines_frame(spark, rows)


def test_latest_fetch_only(spark):
    recs = current.current_monthly_records(_lines(spark, copies=2)).collect()
    made = sorted((r["month"], r["tmax_c"], r["source"]) for r in recs if r["station"] == "made.txt")
    # Month 3 is only in the older fetch and never comes back; month 2 repeats
    # in the latest fetch and its later line wins.
    assert made == [(1, 9.0, "raw/2025/01/01/000000/made.txt"), (2, 7.0, "raw/2025/01/01/000000/made.txt")]
    assert len([r for r in recs if r["station"] == "other.txt"]) == 3


def test_tie_on_fetch_time_takes_greatest_source(spark):
    rows = (file_rows("raw/b/s.txt", OLD, dt.datetime(2025, 1, 1))
            + file_rows("raw/a/s.txt", NEW, dt.datetime(2025, 1, 1)))
    recs = current.current_monthly_records(lines_frame(spark, rows)).collect()
    assert {r["source"] for r in recs} == {"raw/b/s.txt"}


def test_deliveries_revisions_freshness(spark):
    lines = _lines(spark, copies=2)
    rep = current.repeated_deliveries(lines).collect()
    assert [(r["source"], r["n_copies"], r["n_lines"]) for r in rep] == [("raw/2025/01/01/000000/made.txt", 2, 4)]
    revs = current.month_revisions(parsing.parsed_records(lines)).collect()
    got = sorted((r["station"], r["month"], r["n_fetches"], r["n_versions"]) for r in revs)
    assert got == [("made.txt", 1, 2, 2), ("made.txt", 2, 2, 3)]
    fresh = {r["station"]: r for r in current.station_freshness(lines).collect()}
    assert fresh["made.txt"]["n_fetches"] == 2 and fresh["made.txt"]["last_month"] == 2
    assert fresh["made.txt"]["closed"] is False


def test_rejected_lines(spark):
    text = "\n".join(["Made-up", "2000 1 1.0 1.0 1 1.0", "2000 2 1.0 1.0 1 12d 1.0", "2000 3 --- --- --- --- ---#",
                      "2000 4 1.0 1.0 1 1.0 1.0", "Site closed"])
    lines = lines_frame(spark, file_rows("raw/x/r.txt", text, dt.datetime(2025, 1, 1)))
    got = sorted((r["line_no"], r["reason"]) for r in parsing.rejected_lines(lines).collect())
    assert got == [(2, "short_line"), (3, "bad_cell"), (4, "bad_cell")]
    assert current.station_freshness(lines).first()["closed"] is True


def test_copies_dropped_on_both_paths(spark):
    lines = _lines(spark, copies=2)
    want = {(r["source"], r["line_no"]) for r in lines.collect()}
    for frame in (lines, lines.persist()):
        scanned = parsing.scan_station_text(frame).collect()
        assert len(scanned) == len(want) and {(r["source"], r["line_no"]) for r in scanned} == want
        rows = parsing.parse_station_rows(frame, distinct=True).collect()
        assert len(rows) == len({(r["source"], r["line_no"]) for r in rows}) == 9
    assert [r["source"] for r in parsing.repeated_sources(lines).collect()] == ["raw/2025/01/01/000000/made.txt"]


def test_records_are_dealt_out_before_they_are_grouped(spark):
    plan = current.current_monthly_records(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    records = plan[:plan.index("FileScan") if "FileScan" in plan else len(plan)]
    first = records.index("Exchange hashpartitioning(source")
    join = records.index("LeftSemi")
    assert "max_by" in records[:first]
    assert "max_by" not in records[first:join]


def test_pooled_sunshine_reads_the_records_once(spark):
    records = parsing.parsed_records(_lines(spark)).withColumn("sun_hours", F.col("tmax_c"))
    pooled = climate.sunny_vs_cloudy(records, by_station=False)
    assert pooled._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
    # Readings by month: 1, 9, 1; 2, 8, 7, 2; 3, 3.
    assert {r["classification"]: r["n_months"] for r in pooled.collect()} == {climate.SUNNIER: 5, climate.CLOUDIER: 4}
