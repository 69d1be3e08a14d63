"""The incremental loader and the streaming ingest end at the current records, whatever the arrivals."""

from __future__ import annotations

import datetime as dt
import os

from stationclimate.operators import current
from stationclimate.plans.incremental import IncrementalStationLoad
from stationclimate.schema import STATION_TEXT
from stationclimate.streaming.ingest import ingested_records, start_station_ingest
from station_rows import file_rows, lines_frame

# Made-up fetches of two stations; later fetches revise provisional months.
FETCHES = [
    ("raw/2024/01/01/000000/p.txt", dt.datetime(2024, 1, 1), "P\n2000 1 1.0 1.0 1 1.0 1.0 Provisional"),
    ("raw/2024/06/01/000000/p.txt", dt.datetime(2024, 6, 1), "P\n2000 1 1.5 1.0 1 1.0 1.0\n2000 2 2.0 2.0 2 2.0 2.0"),
    ("raw/2025/01/01/000000/p.txt", dt.datetime(2025, 1, 1), "P\n2000 1 1.5 1.0 1 1.0 1.0\n2000 3 3.0 3.0 3 3.0 3.0"),
    ("raw/2024/03/01/000000/q.txt", dt.datetime(2024, 3, 1), "Q\n1999 12 0.0 -1.0 20 9.0 ---"),
    ("raw/2024/09/01/000000/q.txt", dt.datetime(2024, 9, 1), "Q\n1999 12 0.1 -1.0 20 9.0 ---\n2000 1 5.0 1.0 1 1.0 1.0"),
]


def _frame(spark, fetches):
    return lines_frame(spark, [r for src, ts, text in fetches for r in file_rows(src, text, ts)])


def _rows(df):
    return sorted(tuple(r) for r in df.select(*current.RECORD_COLUMNS).collect())


def test_any_batches_give_current_records(spark, scratch):
    want = _rows(current.current_monthly_records(_frame(spark, FETCHES)))
    orders = [FETCHES, FETCHES[::-1], [FETCHES[2], FETCHES[0], FETCHES[4], FETCHES[1], FETCHES[3]]]
    for k, order in enumerate(orders):
        loader = IncrementalStationLoad(spark, os.path.join(scratch, f"store{k}"))
        for batch in (order[:2], order[2:3], order[3:]):
            loader.run(_frame(spark, batch))
        # Offering everything again after the end changes nothing.
        assert loader.run(_frame(spark, FETCHES)) == loader.committed_version()
        assert _rows(loader.records()) == want


def test_file_in_two_parts_is_merged_whole(spark, scratch):
    repeated = ("raw/2025/02/01/000000/p.txt", dt.datetime(2025, 2, 1),
                "P\n2000 1 1.0 1.0 1 1.0 1.0\n2000 2 2.0 2.0 2 2.0 2.0\n2000 1 9.0 1.0 1 1.0 1.0\n2000 3 3.0 3.0 3 3.0 3.0")
    lines = _frame(spark, [*FETCHES, repeated])
    halves = [lines.where("line_no <= 3"), lines.where("line_no > 3")]
    for k, order in enumerate([halves, halves[::-1], [halves[0], lines]]):
        loader = IncrementalStationLoad(spark, os.path.join(scratch, f"store{k}"))
        for batch in order:
            loader.run(batch)
        assert _rows(loader.records()) == _rows(current.current_monthly_records(lines))


def test_latest_fetch_without_months_replaces_the_station(spark, scratch):
    empty = ("raw/2026/01/01/000000/p.txt", dt.datetime(2026, 1, 1), "P\nno data yet")
    for k, order in enumerate([[FETCHES, [empty]], [[empty], FETCHES]]):
        loader = IncrementalStationLoad(spark, os.path.join(scratch, f"store{k}"))
        for batch in order:
            loader.run(_frame(spark, batch))
        assert {r.station for r in loader.records().collect()} == {"q.txt"}


def test_runs_leave_no_cached_tables(spark, scratch):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    loader, before = IncrementalStationLoad(spark, scratch), len(cached())
    for fetch in FETCHES[:3]:
        loader.run(_frame(spark, [fetch]))
    assert len(cached()) <= before


def test_late_older_fetch_changes_nothing(spark, scratch):
    loader = IncrementalStationLoad(spark, scratch)
    loader.run(_frame(spark, [FETCHES[2]]))
    before = _rows(loader.records())
    loader.run(_frame(spark, [FETCHES[0], FETCHES[1]]))
    assert _rows(loader.records()) == before


def test_interrupted_run_is_redone(spark, scratch):
    loader = IncrementalStationLoad(spark, scratch)
    loader.run(_frame(spark, FETCHES[:2]))
    # A run that stopped before its commit leaves a version folder without a marker.
    broken = os.path.join(scratch, "v00000002", "records")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    assert loader.committed_version() == 1
    loader.run(_frame(spark, FETCHES))
    assert loader.committed_version() == 2
    assert _rows(loader.records()) == _rows(current.current_monthly_records(_frame(spark, FETCHES)))


def test_streaming_ingest(spark, scratch):
    drop = os.path.join(scratch, "drop")
    for k, batch in enumerate([FETCHES[4:], FETCHES[:1], FETCHES[1:4]]):
        spark.createDataFrame(_frame(spark, batch).collect(), STATION_TEXT).coalesce(1).write.mode("append").parquet(drop)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    query = start_station_ingest(spark, drop, store, ckpt, max_files_per_trigger=1, available_now=True)
    query.awaitTermination()
    assert _rows(ingested_records(spark, store)) == _rows(current.current_monthly_records(_frame(spark, FETCHES)))
    # A restart from the checkpoint finds nothing new and keeps the table.
    version = IncrementalStationLoad(spark, store).committed_version()
    start_station_ingest(spark, drop, store, ckpt, available_now=True).awaitTermination()
    assert IncrementalStationLoad(spark, store).committed_version() == version
