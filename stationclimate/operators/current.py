"""Fetch bookkeeping and the current state of every station.

A station file is fetched over and over; each fetch holds the whole history up
to the month before it, and later fetches revise provisional months and
correct older ones. The current state of a station is the content of its
latest fetch alone.

Skew: one station may be fetched far more often than the others and hold a
large share of all lines. Nothing here groups lines by station. The latest
fetch is found by a partially aggregated max over (fetched_at, source), which
reduces every input partition to one row per station before the shuffle, and
lines are then matched to it by source, which spreads a busy station's fetches
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.functions.calendar import decade
from stationclimate.functions.cells import station_of
from stationclimate.operators.joins import measure_small, semi_join_checked
from stationclimate.operators.parsing import (
    DECODED_LINES_SQL,
    PARSED_LINES_SQL,
    parsed_records,
    provisional_lines,
)
from stationclimate.schema import VALUE_COLUMNS

RECORD_COLUMNS = ["station", "year", "month", "source", "fetched_at", *VALUE_COLUMNS]

# Station files whose records one task groups; a file has some hundred to two thousand months.
FILES_PER_TASK = 100


def fetches(lines: DataFrame) -> DataFrame:
    """One row per fetched file: source, station, fetched_at.

    The aggregate is partial, so each input partition sends one row per
    source it saw, however many lines the file has.
    """
    return lines.groupBy("source").agg(F.max("fetched_at").alias("fetched_at")).select(
        "source", station_of(F.col("source")).alias("station"), "fetched_at"
    )


def latest_fetches(lines: DataFrame) -> DataFrame:
    """Per station, the fetch with the greatest fetched_at, then the greatest source.

    Lines are first reduced to one row per fetch by a hash aggregate; the
    choice per station then runs on that small table.
    """
    return latest_of(fetches(lines))


def latest_of(files: DataFrame) -> DataFrame:
    """Per station, the row of ``files`` (source, station, fetched_at) that is its latest fetch."""
    latest = F.max(F.struct("fetched_at", "source")).alias("latest")
    return files.groupBy("station").agg(latest).select("station", "latest.source", "latest.fetched_at")


def latest_fetch_lines(lines: DataFrame) -> DataFrame:
    """The lines of each station's latest fetch (copies of a file included).

    The latest fetches (one row per station) are stored once and broadcast
    when their measured size allows, so lines are filtered where they are
    read and only the latest fetches' lines go on to a shuffle.
    """
    return semi_join_checked(lines, latest_fetches(lines).select("source"), "source")


def current_monthly_records(lines: DataFrame, parse_from: DataFrame | None = None) -> DataFrame:
    """The records of each station's latest fetch, one per (station, year, month).

    Older fetches never contribute, even for months the latest one lacks.
    Within the latest fetch the greatest line_no wins a repeated month.
    ``parse_from`` is the same lines laid out for parsing (for example spread
    over more tasks); the latest fetches are found from ``lines`` itself.
    """
    latest, small = measure_small(latest_fetches(lines).select("source"))
    given = lines if parse_from is None else parse_from
    chosen = parsed_records(given.join(F.broadcast(latest) if small else latest, "source", "left_semi"))
    return last_lines(chosen, latest.count()).select(*RECORD_COLUMNS)


def last_lines(records: DataFrame, n_files: int) -> DataFrame:
    """For every file and month, the record with the greatest ``line_no``, which is kept as a column.

    ``n_files`` tells how many files the records come from, and so over how many tasks to deal them.
    """
    # Nearly every month stands once in its file, so summing up before the
    # shuffle would hold all records of a task in memory and shrink nothing.
    # Records are dealt out by file first and grouped where they arrive. Each column
    # is its own max_by over line_no: primitive buffers keep the aggregate
    # hash-based, and a report that reads few measures decodes only those.
    # Copies of a line share its line_no and its values, so ties are harmless.
    winners = [F.max_by(c, "line_no").alias(c) for c in VALUE_COLUMNS]
    return (
        records.repartition(1 + n_files // FILES_PER_TASK, "source").groupBy("source", "year", "month")
        .agg(F.max("fetched_at").alias("fetched_at"), *winners, F.max("line_no").alias("line_no"))
        .select(station_of(F.col("source")).alias("station"), "year", "month", "source", "fetched_at",
                *VALUE_COLUMNS, "line_no")
    )


def provisional_months(lines: DataFrame) -> DataFrame:
    """Current months whose winning line in the latest fetch is marked Provisional.

    These are the months later fetches are expected to revise. A month
    counts when the line that gives its current record (the greatest
    line_no among its lines in the station's latest fetch) contains the
    Provisional marker; the lines are the data lines current records use.
    """
    flagged = provisional_lines(latest_fetch_lines(lines))
    return (
        flagged.groupBy("source", "year", "month")
        .agg(F.max("fetched_at").alias("fetched_at"), F.max_by("provisional", "line_no").alias("provisional"))
        .where("provisional")
        .select(station_of(F.col("source")).alias("station"), "year", "month", "source", "fetched_at")
    )


# The location line of a station file header: "Location: ..., Lat 12.345 Lon 6.789, 100 metres amsl".
LOCATION_LINE = r"^Location:.*Lat[ \t]+([+-]?[0-9.]+)[ \t]+Lon[ \t]+([+-]?[0-9.]+),[ \t]*([+-]?[0-9.]+)[ \t]+metres"

# Coordinates closer than this, in degrees, agree; elevations within 0.5 m.
COORD_TOLERANCE = 0.0005
ELEVATION_TOLERANCE = 0.5


def registry_header_check(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Each registered station's latest-fetch header against its registry row.

    The header name is the first line with blanks, tabs and CR trimmed; the
    coordinates and elevation come from the first 'Location:' line. One row
    per station file with both a fetch and a registry row: the header and
    registry values, and whether the names agree once trimmed (case and
    letters matter) and whether latitude, longitude and elevation agree
    (NULL on either side never agrees).
    """
    text = F.btrim(F.col("line"), F.lit(" \t\r"))
    is_location = text.rlike(LOCATION_LINE)
    header = (
        latest_fetch_lines(lines)
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("line_no") == 1, text)).alias("header_name"),
            F.min(F.when(is_location, F.struct("line_no", text.alias("t")))).alias("_loc"),
        )
        .select(
            station_of(F.col("source")).alias("station"), "header_name",
            *[F.regexp_extract("_loc.t", LOCATION_LINE, i).try_cast("double").alias(name)
              for i, name in enumerate(["header_latitude", "header_longitude", "header_elevation_m"], start=1)],
        )
    )

    def near(a: str, b: str, tol: float) -> F.Column:
        return F.coalesce(F.abs(F.col(a) - F.col(b)) <= tol, F.lit(False))

    reg = registry.select(F.col("file_name").alias("station"), F.col("name").alias("registry_name"),
                          "latitude", "longitude", "elevation_m")
    return header.join(reg, "station").select(
        "station", "header_name", "registry_name",
        "header_latitude", "latitude", "header_longitude", "longitude", "header_elevation_m", "elevation_m",
        F.coalesce(F.col("header_name") == F.btrim(F.col("registry_name"), F.lit(" \t")), F.lit(False)).alias("name_matches"),
        (near("header_latitude", "latitude", COORD_TOLERANCE)
         & near("header_longitude", "longitude", COORD_TOLERANCE)
         & near("header_elevation_m", "elevation_m", ELEVATION_TOLERANCE)).alias("location_matches"),
    )


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    """Fetched files whose lines appear more than once.

    A file may come again in whole or in part: n_copies is the most times any
    of its line numbers occurs, n_lines the number of distinct ones. Lines are
    counted by number, then reduced to a row per file.
    """
    per_line = lines.groupBy("source", "line_no").agg(F.max("fetched_at").alias("at"), F.count("*").alias("n"))
    return per_line.groupBy("source").agg(
        F.max("at").alias("fetched_at"), F.max("n").alias("n_copies"), F.count("*").alias("n_lines")).where("n_copies > 1")


def unregistered_station_files(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Fetched station files with no registry row (exact, case and blanks matter)."""
    per_station = fetches(lines).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    registered = registry.select(F.col("file_name").alias("station")).where(F.col("station").isNotNull())
    return per_station.join(registered, "station", "left_anti")


def station_freshness(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per station: fetch count, last fetch, latest current month, and whether it closed.

    ``closed`` is true when the last non-blank line of the latest fetch, with
    blanks, tabs and CR trimmed, reads 'Site closed'.
    """
    if records is None:
        records = current_monthly_records(lines)
    per_station = fetches(lines).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    reach = records.groupBy("station").agg(F.max(F.struct("year", "month")).alias("m")).select(
        "station", F.col("m.year").alias("last_year"), F.col("m.month").alias("last_month")
    )
    # The file ends closed when its last non-blank line is also its last
    # 'Site closed' line: two line numbers, both plain hash aggregates.
    text = F.btrim(F.col("line"), F.lit(" \t\r"))
    last_line = (
        latest_fetch_lines(lines)
        .groupBy("source")
        .agg(
            F.max(F.when(text != "", F.col("line_no"))).alias("_last"),
            F.max(F.when(text == "Site closed", F.col("line_no"))).alias("_closed"),
        )
        .select(station_of(F.col("source")).alias("station"),
                F.coalesce(F.col("_closed") == F.col("_last"), F.lit(False)).alias("closed"))
    )
    return (
        per_station.join(reach, "station", "left")
        .join(last_line, "station", "left")
        .select("station", "n_fetches", "last_fetched_at", "last_year", "last_month",
                F.coalesce("closed", F.lit(False)).alias("closed"))
    )


def by_decade(records: DataFrame) -> DataFrame:
    """The records dealt out by station and ``decade``, which is added; group by both to use it."""
    return records.withColumn("decade", decade(F.col("year"))).repartition("station", "decade")


def month_revisions(decoded: DataFrame) -> DataFrame:
    """Station months whose decoded values differ between lines of any fetch.

    The ten measure and flag columns form the version; NULL equals NULL.
    A station's records are dealt out by decade, so a busy station spreads over
    tasks and the rows of a file travel side by side, where compression leaves
    little of what they repeat. Distinct values are counted where they arrive.
    """
    version = F.struct(*VALUE_COLUMNS)
    # Files are counted by their first line of the month: a second distinct count would shuffle every record twice more.
    in_file = Window.partitionBy("station", "decade", "year", "month", "source").orderBy("line_no")
    return (
        by_decade(decoded).withColumn("place", F.row_number().over(in_file))
        .groupBy("station", "decade", "year", "month")
        .agg(
            F.count_if(F.col("place") == 1).alias("n_fetches"),
            F.count_distinct(version).alias("n_versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("n_versions") >= 2)
        .drop("decade")
    )


# Reference SQL (DuckDB) over a view named station_text (and station_registry).

_STATION_SQL = r"regexp_extract(source, '[^/]*\z')"

LATEST_FETCH_SQL = f"""
SELECT source FROM (
  SELECT source, row_number() OVER (PARTITION BY {_STATION_SQL} ORDER BY fetched_at DESC, source DESC) AS rn
  FROM (SELECT DISTINCT source, fetched_at FROM station_text)
) WHERE rn = 1
"""

CURRENT_MONTHLY_RECORDS_SQL = f"""
SELECT station, year, month, source, fetched_at, tmax_c, tmax_estimated, tmin_c, tmin_estimated,
  air_frost_days, air_frost_estimated, rain_mm, rain_estimated, sun_hours, sun_estimated
FROM (
  SELECT d.*, row_number() OVER (PARTITION BY station, year, month ORDER BY line_no DESC) AS rn
  FROM ({DECODED_LINES_SQL}) d WHERE source IN ({LATEST_FETCH_SQL})
) WHERE rn = 1
"""

REPEATED_DELIVERIES_SQL = """
WITH per_line AS (
  SELECT source, line_no, COUNT(*) AS copies, MAX(fetched_at) AS fetched_at FROM station_text GROUP BY 1, 2
)
SELECT source, MAX(fetched_at) AS fetched_at, MAX(copies) AS n_copies, COUNT(*) AS n_lines
FROM per_line GROUP BY source HAVING MAX(copies) > 1
"""

UNREGISTERED_STATION_FILES_SQL = f"""
SELECT {_STATION_SQL} AS station, COUNT(DISTINCT source) AS n_fetches, MAX(fetched_at) AS last_fetched_at
FROM station_text
WHERE {_STATION_SQL} NOT IN (SELECT file_name FROM station_registry WHERE file_name IS NOT NULL)
GROUP BY 1
"""

MONTH_REVISIONS_SQL = f"""
SELECT station, year, month, COUNT(DISTINCT source) AS n_fetches,
  COUNT(DISTINCT (tmax_c, tmax_estimated, tmin_c, tmin_estimated, air_frost_days, air_frost_estimated,
                  rain_mm, rain_estimated, sun_hours, sun_estimated)) AS n_versions,
  MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM ({DECODED_LINES_SQL}) GROUP BY 1, 2, 3
HAVING n_versions >= 2
"""

STATION_FRESHNESS_SQL = rf"""
WITH f AS (
  SELECT {_STATION_SQL} AS station, COUNT(DISTINCT source) AS n_fetches, MAX(fetched_at) AS last_fetched_at
  FROM station_text GROUP BY 1
), r AS (
  SELECT station, arg_max(year, year * 1000 + month) AS last_year, arg_max(month, year * 1000 + month) AS last_month
  FROM ({CURRENT_MONTHLY_RECORDS_SQL}) GROUP BY 1
), t AS (
  SELECT source, line_no, regexp_replace(regexp_replace(line, '^[ \t\r]+', ''), '[ \t\r]+\z', '') AS text
  FROM station_text WHERE source IN ({LATEST_FETCH_SQL})
), c AS (
  SELECT {_STATION_SQL} AS station, arg_max(text, line_no) = 'Site closed' AS closed
  FROM t WHERE text <> '' GROUP BY source
)
SELECT f.station, n_fetches, last_fetched_at, last_year, last_month, COALESCE(closed, false) AS closed
FROM f LEFT JOIN r USING (station) LEFT JOIN c USING (station)
"""

PROVISIONAL_MONTHS_SQL = (
    r"""
WITH d AS (
  SELECT source, fetched_at, line_no, year, month, contains(line, 'Provisional') AS provisional
  FROM (@PARSED) p JOIN (SELECT DISTINCT source, line_no, regexp_replace(line, '\r\z', '') AS line FROM station_text)
       USING (source, line_no)
  WHERE source IN (@LATEST)
), w AS (
  SELECT *, row_number() OVER (PARTITION BY source, year, month ORDER BY line_no DESC) AS rn FROM d
)
SELECT regexp_extract(source, '[^/]*\z') AS station, year, month, source, fetched_at
FROM w WHERE rn = 1 AND provisional
""".replace("@PARSED", PARSED_LINES_SQL).replace("@LATEST", LATEST_FETCH_SQL)
)

REGISTRY_HEADER_CHECK_SQL = (
    r"""
WITH t AS (
  SELECT source, line_no, regexp_replace(regexp_replace(line, '^[ \t\r]+', ''), '[ \t\r]+\z', '') AS text
  FROM station_text WHERE source IN (@LATEST)
), h AS (
  SELECT source,
    MAX(CASE WHEN line_no = 1 THEN text END) AS header_name,
    arg_min(CASE WHEN regexp_matches(text, '@LOC') THEN text END, CASE WHEN regexp_matches(text, '@LOC') THEN line_no END) AS loc
  FROM t GROUP BY source
), hs AS (
  SELECT regexp_extract(source, '[^/]*\z') AS station, header_name,
    TRY_CAST(regexp_extract(loc, '@LOC', 1) AS DOUBLE) AS header_latitude,
    TRY_CAST(regexp_extract(loc, '@LOC', 2) AS DOUBLE) AS header_longitude,
    TRY_CAST(regexp_extract(loc, '@LOC', 3) AS DOUBLE) AS header_elevation_m
  FROM h
)
SELECT hs.station, header_name, r.name AS registry_name, header_latitude, r.latitude, header_longitude, r.longitude,
  header_elevation_m, r.elevation_m,
  COALESCE(header_name = regexp_replace(regexp_replace(r.name, '^[ \t]+', ''), '[ \t]+\z', ''), false) AS name_matches,
  COALESCE(abs(header_latitude - r.latitude) <= 0.0005, false)
    AND COALESCE(abs(header_longitude - r.longitude) <= 0.0005, false)
    AND COALESCE(abs(header_elevation_m - r.elevation_m) <= 0.5, false) AS location_matches
FROM hs JOIN station_registry r ON r.file_name = hs.station
""".replace("@LATEST", LATEST_FETCH_SQL).replace("@LOC", LOCATION_LINE)
)
