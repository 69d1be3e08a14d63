"""Keep the current records table up to date from newly fetched files only.

The store is a folder of numbered versions. Version ``n`` holds two tables
written together:

* ``records``: the current records, one row per (station, year, month),
  each station's rows coming from the one fetch that is its latest so far,
  with the number of the line each came from;
* ``processed``: the files (source, fetched_at) that run merged, each with a
  ``part`` that tells which of its lines were there; what was merged so far is
  the union over all committed versions, so the ledger is appended to, never
  rewritten.

A version counts only once its ``_COMMITTED`` marker exists, and the marker
is written last. A run reads the newest committed version, takes the files
that version has not processed, finds each station's latest fetch among all
files known by then, and writes version ``n + 1``: a station keeps its stored
rows unless a new fetch is greater by (fetched_at, source), in which case all
its rows are replaced. A run stopped before its marker leaves version ``n`` current and is
simply redone; merging a fetch twice gives the same table, so nothing is lost
or counted twice whatever the batches, their order or the restarts.

A fetched file may arrive in parts. Each part adds its months, and the greatest
line number wins a month that several parts have, so the order does not matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.functions.cells import station_of
from stationclimate.operators.current import RECORD_COLUMNS, last_lines, latest_of
from stationclimate.operators.joins import measure_small
from stationclimate.operators.parsing import parsed_records
from stationclimate.schema import RECORD_VALUES, STATION_TEXT
from stationclimate.sources.tables import path_exists

_MARKER = "_COMMITTED"
_RECORDS_SCHEMA = (
    "station string, year int, month int, source string, fetched_at timestamp, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_VALUES.fields) + ", line_no int"
)
_PROCESSED_SCHEMA = "source string, fetched_at timestamp, part long"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class IncrementalStationLoad:
    """A resumable merge of fetched station files into a stored current-records table."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    def _version_path(self, n: int) -> str:
        return f"{self.store}/v{n:08d}"

    def committed_versions(self) -> list[int]:
        """Every version with a commit marker, in order."""
        root, fs = _fs(self.spark, self.store)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                n = int(name[1:])
                if path_exists(self.spark, f"{self._version_path(n)}/{_MARKER}"):
                    found.append(n)
        return sorted(found)

    def committed_version(self) -> int:
        """The newest version with a commit marker; 0 when nothing was loaded yet."""
        versions = self.committed_versions()
        return versions[-1] if versions else 0

    def records(self, version: int | None = None) -> DataFrame:
        """The stored current records of a version (the newest committed by default)."""
        return self._numbered_records(self.committed_version() if version is None else version).select(*RECORD_COLUMNS)

    def _numbered_records(self, n: int) -> DataFrame:
        if n == 0:
            return self.spark.createDataFrame([], _RECORDS_SCHEMA)
        return self.spark.read.schema(_RECORDS_SCHEMA).parquet(f"{self._version_path(n)}/records")

    def processed(self, version: int | None = None) -> DataFrame:
        """The files, or parts of files, merged up to a version: source, fetched_at, part."""
        n = self.committed_version() if version is None else version
        paths = [f"{self._version_path(v)}/processed" for v in self.committed_versions() if v <= n]
        if not paths:
            return self.spark.createDataFrame([], _PROCESSED_SCHEMA)
        return self.spark.read.schema(_PROCESSED_SCHEMA).parquet(*paths)

    def run(self, lines: DataFrame) -> int:
        """Merge the files of ``lines`` not yet processed; return the committed version.

        ``lines`` has the station_text shape. Files already processed are
        skipped, so the same input can be offered again after a stop.
        """
        lines = lines.select(*STATION_TEXT.fieldNames())
        n = self.committed_version()
        done = self.processed(n)
        new_files = (
            file_parts(lines).join(done.select("source", "part"), ["source", "part"], "left_anti")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        if new_files.isEmpty():
            new_files.unpersist()
            return n
        known = done.unionByName(new_files).withColumn("station", station_of(F.col("source")))
        latest, small = measure_small(latest_of(known).select("source"))
        winners = F.broadcast(latest) if small else latest
        incoming = lines.join(new_files.select("source"), "source", "left_semi").join(winners, "source", "left_semi")
        stored = self._numbered_records(n).join(winners, "source", "left_semi")
        merged = last_lines(stored.unionByName(parsed_records(incoming).select(*stored.columns)), latest.count())

        target = self._version_path(n + 1)
        merged.write.mode("overwrite").parquet(f"{target}/records")
        new_files.write.mode("overwrite").parquet(f"{target}/processed")
        self._commit(target)
        latest.unpersist()
        new_files.unpersist()
        return n + 1

    def _commit(self, target: str) -> None:
        path, fs = _fs(self.spark, f"{target}/{_MARKER}")
        fs.create(path, True).close()


def file_parts(lines: DataFrame) -> DataFrame:
    """One row per file: source, fetched_at, and ``part``, a hash of the line numbers that are there."""
    part = F.sum(F.pmod(F.xxhash64("line_no"), F.lit(1 << 36)))
    return lines.groupBy("source").agg(F.max("fetched_at").alias("fetched_at"), F.coalesce(part, F.lit(0)).alias("part"))
