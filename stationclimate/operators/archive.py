"""Queries over the four normalised tables: locations, date_time, weather_metrics, observations.

The wide view joins each observation to its month and its measurement row;
every archive analysis starts from it. The month table is a calendar and
small; the measurement join is fact to fact and is left to the planner,
which broadcasts a side only when its measured size is under the broadcast
threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.functions.calendar import decade
from stationclimate.functions.stats import exact_mean_1dp, sql_mean_1dp
from stationclimate.schema import FLAG_NAMES, VALUE_COLUMNS

RECENT_COLUMNS = ["name", "year", "month", "tmax_c", "tmin_c", "rain_mm", "sun_hours"]


def observations_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """Observations with year, month, season and the stored measures and 0/1 flags.

    Observations whose month or measurement row is missing drop out; those
    of a missing station stay.
    """
    obs = tables["observations"].select("observation_id", "location_id", "date_id", "metric_id")
    dates = tables["date_time"].select("date_id", "year", "month", "season")
    metrics = tables["weather_metrics"].select("metric_id", *VALUE_COLUMNS)
    return (
        obs.join(dates, "date_id")
        .join(metrics, "metric_id")
        .select("observation_id", "location_id", "year", "month", "season", *VALUE_COLUMNS)
    )


def station_observations(tables: dict[str, DataFrame], name: str | None = None) -> DataFrame:
    """The monthly record frame rebuilt from the tables, for one station or all.

    Flags come back as booleans (true when 1). Observations of a missing
    station drop out.
    """
    locations = tables["locations"].select("location_id", "name")
    if name is not None:
        locations = locations.where(F.col("name") == F.lit(name))
    wide = observations_wide(tables)
    flags = {f: F.coalesce(F.col(f) == 1, F.lit(False)) for f in FLAG_NAMES}
    return wide.join(locations, "location_id").select(
        "name", "year", "month",
        *[flags[c].alias(c) if c in flags else F.col(c) for c in VALUE_COLUMNS],
    )


def station_lookup(locations: DataFrame, hint: str) -> DataFrame:
    """The station with the smallest id whose name contains the hint, ignoring case.

    The hint is literal text; an empty hint matches every station. At most
    one row.
    """
    match = F.lower(F.col("name")).contains(F.lit(hint.lower()))
    return (
        locations.where(match)
        .orderBy("location_id")
        .limit(1)
        .select("name", "latitude", "longitude", "elevation_m")
    )


def station_list(locations: DataFrame) -> DataFrame:
    """Every station name as stored, shown when a lookup finds nothing."""
    return locations.select("name")


def recent_weather(tables: dict[str, DataFrame], hint: str, n: int = 6) -> DataFrame:
    """The n latest records of the station the hint finds, newest first.

    The matched station is one row, so it is broadcast into the wide view.
    """
    match = station_lookup(tables["locations"], hint).select("name")
    records = station_observations(tables).join(F.broadcast(match), "name", "left_semi")
    order = [F.desc("year"), F.desc("month")]
    top = records.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *RECENT_COLUMNS)


def latest_observations(tables: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """The n latest observations of the whole archive, as a check on a load.

    Ordered by year and month descending, then observation_id; the station
    name is NULL when its row is missing.
    """
    order = [F.desc("year"), F.desc("month"), F.asc("observation_id")]
    top = observations_wide(tables).orderBy(*order).limit(n)
    names = tables["locations"].select("location_id", "name")
    return (
        top.join(names, "location_id", "left")
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *RECENT_COLUMNS)
    )


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: observations stored, and the year range of the calendar table."""
    # One pass over both tables: observations count 1, calendar rows carry a year.
    obs = tables["observations"].select(F.lit(1).alias("_obs"), F.lit(None).cast("int").alias("year"))
    years = tables["date_time"].select(F.lit(0).alias("_obs"), "year")
    return obs.unionByName(years).agg(
        F.sum("_obs").cast("long").alias("n_observations"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def archive_decade_trends(tables: dict[str, DataFrame]) -> DataFrame:
    """Decade means over every observation of the archive, pooled over stations."""
    return (
        observations_wide(tables)
        .withColumn("decade", decade(F.col("year")))
        .groupBy("decade")
        .agg(
            exact_mean_1dp("tmax_c").alias("avg_tmax_c"),
            exact_mean_1dp("tmin_c").alias("avg_tmin_c"),
            exact_mean_1dp("rain_mm").alias("avg_rain_mm"),
        )
    )


__all__ = [
    "observations_wide", "station_observations", "station_lookup", "station_list",
    "recent_weather", "latest_observations", "load_summary", "archive_decade_trends",
]


# Reference SQL (DuckDB) over views named like the archive tables.

OBSERVATIONS_WIDE_SQL = """
SELECT o.observation_id, o.location_id, d.year, d.month, d.season,
       m.tmax_c, m.tmax_estimated, m.tmin_c, m.tmin_estimated, m.air_frost_days, m.air_frost_estimated,
       m.rain_mm, m.rain_estimated, m.sun_hours, m.sun_estimated
FROM legacy_observations o
JOIN legacy_date_time d ON d.date_id = o.date_id
JOIN legacy_metrics m ON m.metric_id = o.metric_id
"""

STATION_OBSERVATIONS_SQL = f"""
SELECT l.name, w.year, w.month,
  w.tmax_c, COALESCE(w.tmax_estimated = 1, false) AS tmax_estimated,
  w.tmin_c, COALESCE(w.tmin_estimated = 1, false) AS tmin_estimated,
  w.air_frost_days, COALESCE(w.air_frost_estimated = 1, false) AS air_frost_estimated,
  w.rain_mm, COALESCE(w.rain_estimated = 1, false) AS rain_estimated,
  w.sun_hours, COALESCE(w.sun_estimated = 1, false) AS sun_estimated
FROM ({OBSERVATIONS_WIDE_SQL}) w JOIN legacy_locations l ON l.location_id = w.location_id
"""

STATION_LOOKUP_SQL = """
SELECT name, latitude, longitude, elevation_m FROM legacy_locations
WHERE contains(lower(name), lower('')) ORDER BY location_id LIMIT 1
"""

STATION_LIST_SQL = "SELECT name FROM legacy_locations"

RECENT_WEATHER_SQL = f"""
WITH s AS ({STATION_LOOKUP_SQL})
SELECT CAST(row_number() OVER (ORDER BY year DESC, month DESC) AS INTEGER) AS rank,
       name, year, month, tmax_c, tmin_c, rain_mm, sun_hours
FROM ({STATION_OBSERVATIONS_SQL}) WHERE name IN (SELECT name FROM s)
ORDER BY year DESC, month DESC LIMIT 6
"""

LATEST_OBSERVATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year DESC, month DESC, observation_id) AS INTEGER) AS rank,
       l.name, year, month, tmax_c, tmin_c, rain_mm, sun_hours
FROM ({OBSERVATIONS_WIDE_SQL}) w LEFT JOIN legacy_locations l ON l.location_id = w.location_id
ORDER BY year DESC, month DESC, observation_id LIMIT 3
"""

LOAD_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM legacy_observations) AS n_observations,
       (SELECT MIN(year) FROM legacy_date_time) AS min_year,
       (SELECT MAX(year) FROM legacy_date_time) AS max_year
"""


def _legacy_decade_sql() -> str:
    return (
        f"SELECT CAST((year // 10) * 10 AS INTEGER) AS decade, {sql_mean_1dp('tmax_c')} AS avg_tmax_c, "
        f"{sql_mean_1dp('tmin_c')} AS avg_tmin_c, {sql_mean_1dp('rain_mm')} AS avg_rain_mm "
        f"FROM ({OBSERVATIONS_WIDE_SQL}) GROUP BY 1"
    )


LEGACY_DECADE_TRENDS_SQL = _legacy_decade_sql()
