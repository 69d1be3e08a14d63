"""What each fetch changed against the station's previous fetch.

Each fetch's predecessor is the station's fetch just before it by
(fetched_at, source). A window over a station's fetches would put a busy
station in one task, so the lag is distributed instead: the fetch table (one
row per file) is range-partitioned by (station, fetched_at, source) and
persisted, the lag is taken within each partition, and the first row of a
partition takes the last row of the nearest non-empty earlier partition
(one row per partition, a bounded table). The months of each fetch are then
compared with its predecessor's by equi-joins on (source, year, month).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.operators.current import by_decade, fetches
from stationclimate.operators.parsing import DECODED_LINES_SQL, parsed_records
from stationclimate.schema import VALUE_COLUMNS
from stationclimate.session import written

_ORDER = ["station", "fetched_at", "source"]


def previous_fetches(lines: DataFrame) -> DataFrame:
    """One row per fetch: source, station, fetched_at and previous_source (NULL for the first)."""
    ranged = (
        fetches(lines)
        .repartitionByRange(*_ORDER)
        .withColumn("_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    inside = Window.partitionBy("_part", "station").orderBy("fetched_at", "source")
    with_lag = ranged.withColumn("_prev", F.lag("source").over(inside))
    # Last fetch of every non-empty partition, and for each partition the
    # nearest earlier one's: tables of at most one row per partition.
    last = ranged.groupBy("_part").agg(F.max(F.struct(*_ORDER)).alias("_last"))
    carried = last.select(
        "_part",
        F.lag("_last").over(Window.orderBy("_part")).alias("_before"),
    )
    joined = with_lag.join(F.broadcast(carried), "_part", "left")
    from_before = F.when(F.col("_before.station") == F.col("station"), F.col("_before.source"))
    return joined.select(
        "source", "station", "fetched_at",
        F.coalesce(F.col("_prev"), from_before).alias("previous_source"),
    )


def fetch_months(lines: DataFrame) -> DataFrame:
    """Per fetch and month, the values of its winning line (greatest line_no).

    Lines are dealt out by file first: nearly every month stands once in its
    file, and the lines of a file repeat much when they travel side by side.
    """
    winners = [F.max_by(c, "line_no").alias(c) for c in VALUE_COLUMNS]
    return (
        parsed_records(lines).repartition("source")
        .groupBy("source", "year", "month")
        .agg(*winners)
        .select("source", "year", "month", F.struct(*VALUE_COLUMNS).alias("v"))
    )


def revision_summary_by_fetch(lines: DataFrame) -> DataFrame:
    """Per fetch: months added, revised, unchanged and dropped against the previous fetch.

    The first fetch of a station has no predecessor: all its months count
    as added. Values compare with NULL equal to NULL.
    """
    pairs = previous_fetches(lines)
    months = fetch_months(lines)
    mine = months.join(pairs.select("source", "previous_source"), "source")
    theirs = (
        months.withColumnRenamed("source", "previous_source").withColumnRenamed("v", "pv")
        .join(pairs.select("source", "previous_source"), "previous_source")
        .drop("previous_source")
    )
    both = mine.drop("previous_source").join(theirs, ["source", "year", "month"], "full")
    counts = both.groupBy("source").agg(
        F.count_if(F.col("v").isNotNull() & F.col("pv").isNull()).alias("n_added"),
        F.count_if(F.col("v").isNotNull() & F.col("pv").isNotNull() & ~F.col("v").eqNullSafe(F.col("pv"))).alias(
            "n_revised"),
        F.count_if(F.col("v").isNotNull() & F.col("v").eqNullSafe(F.col("pv"))).alias("n_unchanged"),
        F.count_if(F.col("v").isNull() & F.col("pv").isNotNull()).alias("n_dropped"),
    )
    return pairs.join(counts, "source", "left").select(
        "source", "station", "fetched_at", "previous_source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_added", "n_revised", "n_unchanged", "n_dropped")],
    )


def record_history(lines: DataFrame) -> DataFrame:
    """Every version of each monthly record, with the time it was valid.

    A version is an unbroken run of the station's fetches that hold the month
    with equal values. It is valid from its first fetch (``source``,
    ``valid_from``) until the station's next fetch after the run, or still
    (``valid_to`` NULL). A value that returns after a change or an absence is a
    new version. The versions of a month are told apart by one sort per station
    and month. Records are dealt out by station and decade, so a busy station
    spreads over tasks, and the rows of a file travel side by side.
    """
    order = written(previous_fetches(lines), "fetch-order")
    following = order.where("previous_source is not null").select(
        F.col("previous_source").alias("source"), F.col("fetched_at").alias("next_at"))
    states = by_decade(fetch_months(lines).join(order.join(following, "source", "left"), "source"))
    fetched = Window.partitionBy("station", "decade", "year", "month").orderBy("fetched_at", "source")
    goes_on = F.lag("source").over(fetched).eqNullSafe(F.col("previous_source")) & F.lag("v").over(fetched).eqNullSafe(F.col("v"))
    first = F.when(F.coalesce(goes_on & F.col("previous_source").isNotNull(), F.lit(False)), 0).otherwise(1)
    runs = states.withColumn("first", first).withColumn("version", F.sum("first").over(fetched))
    at = F.struct("fetched_at", "source")
    return runs.groupBy("station", "decade", "year", "month", "version").agg(
        F.min(at).alias("start"), F.max_by(F.struct("next_at"), at).alias("end"), F.count("*").alias("n_fetches"),
        F.any_value("v").alias("v")).select(
        "station", "year", "month", "start.source", F.col("start.fetched_at").alias("valid_from"),
        F.col("end.next_at").alias("valid_to"), "n_fetches", "v.*")


# Reference SQL (DuckDB) over a view named station_text.

def _revision_sql() -> str:
    cols = ", ".join(VALUE_COLUMNS)
    return f"""
WITH f AS (
  SELECT source, regexp_extract(source, '[^/]*\\z') AS station, MAX(fetched_at) AS fetched_at
  FROM station_text GROUP BY source
), p AS (
  SELECT *, lag(source) OVER (PARTITION BY station ORDER BY fetched_at, source) AS previous_source FROM f
), d AS (
  SELECT source, year, month, struct_pack({cols}) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY source, year, month ORDER BY line_no DESC) AS rn
    FROM ({DECODED_LINES_SQL})) WHERE rn = 1
), mine AS (
  SELECT d.source, year, month, v FROM d
), theirs AS (
  SELECT p.source, d.year, d.month, d.v AS pv FROM p JOIN d ON d.source = p.previous_source
), b AS (
  SELECT COALESCE(mine.source, theirs.source) AS source, v, pv
  FROM mine FULL JOIN theirs ON mine.source = theirs.source AND mine.year = theirs.year AND mine.month = theirs.month
), c AS (
  SELECT source,
    COUNT(*) FILTER (WHERE v IS NOT NULL AND pv IS NULL) AS n_added,
    COUNT(*) FILTER (WHERE v IS NOT NULL AND pv IS NOT NULL AND v IS DISTINCT FROM pv) AS n_revised,
    COUNT(*) FILTER (WHERE v IS NOT NULL AND v IS NOT DISTINCT FROM pv) AS n_unchanged,
    COUNT(*) FILTER (WHERE v IS NULL AND pv IS NOT NULL) AS n_dropped
  FROM b GROUP BY source
)
SELECT p.source, station, fetched_at, previous_source,
  COALESCE(n_added, 0)::BIGINT AS n_added, COALESCE(n_revised, 0)::BIGINT AS n_revised,
  COALESCE(n_unchanged, 0)::BIGINT AS n_unchanged, COALESCE(n_dropped, 0)::BIGINT AS n_dropped
FROM p LEFT JOIN c USING (source)
"""


REVISION_SUMMARY_BY_FETCH_SQL = _revision_sql()

RECORD_HISTORY_SQL = rf"""
WITH f AS (
  SELECT source, regexp_extract(source, '[^/]*\z') AS station, MAX(fetched_at) AS fetched_at FROM station_text GROUP BY source
), p AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY fetched_at, source) AS place,
    lead(fetched_at) OVER (PARTITION BY station ORDER BY fetched_at, source) AS next_at FROM f
), d AS (
  SELECT p.*, year, month, struct_pack({", ".join(VALUE_COLUMNS)}) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY source, year, month ORDER BY line_no DESC) AS rn FROM ({DECODED_LINES_SQL})) m
  JOIN p ON p.source = m.source WHERE rn = 1
), r AS (
  SELECT *, place - row_number() OVER (PARTITION BY station, year, month, v ORDER BY place) AS run FROM d
)
SELECT station, year, month, arg_min(source, place) AS source, MIN(fetched_at) AS valid_from,
  arg_max(struct_pack(t := next_at), place).t AS valid_to, COUNT(*) AS n_fetches, {", ".join(f"v.{c} AS {c}" for c in VALUE_COLUMNS)}
FROM r GROUP BY station, year, month, v, run
"""
