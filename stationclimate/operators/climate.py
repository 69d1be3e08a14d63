"""Climate summaries over monthly records.

Every operator takes the monthly record frame (station, year, month, five
measures and five flags) and returns a DataFrame. ``by_station=True`` keeps
stations apart, which is the same as running the analysis once per station;
``False`` pools the whole network.

Aggregates are hash aggregates with a partial step before the shuffle, so a
group's size never reaches one task. Means come from exact decimal sums
(see stationclimate.functions.stats), so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.functions.calendar import decade, month_name, season
from stationclimate.functions.stats import (
    exact,
    exact_count,
    exact_mean,
    exact_mean_1dp,
    exact_sum,
    exact_total_1dp,
    mean_of,
    sql_count,
    sql_mean,
    sql_mean_1dp,
    sql_sum,
    sql_total_1dp,
)
from stationclimate.operators.current import CURRENT_MONTHLY_RECORDS_SQL
from stationclimate.schema import MEASURE_SHORT, MEASURES

SUNNIER = "Sunnier than average"
CLOUDIER = "Cloudier than average"

# Decades whose mean maximum is below this are drawn as cool, others warm.
DECADE_BAND_THRESHOLD = 14.5


def _keys(by_station: bool, *cols: str) -> list[str]:
    return (["station"] if by_station else []) + list(cols)


def derive_season(records: DataFrame) -> DataFrame:
    """Each record's meteorological season; December stays in its own year."""
    return records.select("station", "year", "month", season(F.col("month")).alias("season"))


def rainfall_trend(records: DataFrame, year: int, by_station: bool = True) -> DataFrame:
    """One year's rainfall in month order; months without a reading are kept."""
    return (
        records.where(F.col("year") == F.lit(year))
        .select(*_keys(by_station, "month"), "rain_mm")
        .orderBy(*_keys(by_station, "month"))
    )


def avg_temp_by_month(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Mean tmax and tmin per calendar month, to 1 decimal."""
    keys = _keys(by_station, "month")
    return (
        records.groupBy(*keys)
        .agg(exact_mean_1dp("tmax_c").alias("avg_tmax_c"), exact_mean_1dp("tmin_c").alias("avg_tmin_c"))
    )


def rainfall_by_season(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Total and mean monthly rainfall per season, to 1 decimal."""
    keys = _keys(by_station, "season")
    return (
        records.withColumn("season", season(F.col("month")))
        .groupBy(*keys)
        .agg(
            exact_total_1dp("rain_mm").alias("total_rain_mm_all_years"),
            exact_mean_1dp("rain_mm").alias("avg_rain_mm_per_month"),
        )
    )


def sunshine_norms(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Unrounded mean sunshine per calendar month over the months with a reading."""
    keys = _keys(by_station, "month")
    return (
        records.where(F.col("sun_hours").isNotNull())
        .groupBy(*keys)
        .agg(exact_mean("sun_hours").alias("avg_sun"))
    )


def _classification(x: F.Column, total: F.Column, n: F.Column) -> F.Column:
    # x >= total / n, compared exactly as x * n >= total.
    return F.when(exact(x) * n >= total, F.lit(SUNNIER)).otherwise(F.lit(CLOUDIER))


def classify_sunshine(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Each month with sunshine against its calendar-month norm, the month itself included.

    Per station the norm is a window over (station, month), whose size is
    bounded by the years on record. Pooled, the norm is an aggregate over a
    month of the whole network, joined back by broadcast: months come from a
    1-2 digit field, so that table never exceeds 100 rows.
    """
    sunny = records.where(F.col("sun_hours").isNotNull())
    if by_station:
        w = Window.partitionBy("station", "month")
        classified = sunny.withColumn(
            "classification",
            _classification(F.col("sun_hours"), F.sum(exact("sun_hours")).over(w), F.count(exact("sun_hours")).over(w)),
        )
    else:
        norms = sunny.groupBy("month").agg(
            exact_sum("sun_hours").alias("_total"), exact_count("sun_hours").alias("_n")
        )
        classified = sunny.join(F.broadcast(norms), "month").withColumn(
            "classification", _classification(F.col("sun_hours"), F.col("_total"), F.col("_n"))
        )
    return classified.select("station", "year", "month", "sun_hours", "classification")


def sunny_vs_cloudy(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Number of months in each sunshine class; an empty class has no row.

    Pooled, equal readings of a calendar month are counted first. The norms and
    the classes both come from these few counts, so records are read once.
    """
    if by_station:
        return classify_sunshine(records).groupBy("station", "classification").agg(F.count(F.lit(1)).alias("n_months"))
    readings = records.where(F.col("sun_hours").isNotNull()).groupBy("month", "sun_hours").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("month")
    total = F.sum(exact("sun_hours") * F.col("n")).over(month)
    n = F.sum(F.when(exact("sun_hours").isNotNull(), F.col("n"))).over(month)
    classified = readings.select("n", _classification(F.col("sun_hours"), total, n).alias("classification"))
    return classified.groupBy("classification").agg(F.sum("n").alias("n_months"))


def decade_trends(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Mean tmax, tmin and monthly rainfall per decade, to 1 decimal; partial decades kept."""
    keys = _keys(by_station, "decade")
    return (
        records.withColumn("decade", decade(F.col("year")))
        .groupBy(*keys)
        .agg(
            exact_mean_1dp("tmax_c").alias("avg_tmax_c"),
            exact_mean_1dp("tmin_c").alias("avg_tmin_c"),
            exact_mean_1dp("rain_mm").alias("avg_rain_mm"),
        )
    )


def monthly_rainfall_profile(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Unrounded mean rainfall per calendar month, labelled Jan ... Dec."""
    keys = _keys(by_station, "month")
    return (
        records.where(F.col("rain_mm").isNotNull())
        .groupBy(*keys)
        .agg(exact_mean("rain_mm").alias("avg_rain_mm"))
        .select(*keys, month_name(F.col("month")).alias("month_name"), "avg_rain_mm")
    )


def complete_station_years(records: DataFrame) -> DataFrame:
    # Station-years with exactly 12 records where both temperatures are present.
    return (
        records.where(F.col("tmax_c").isNotNull() & F.col("tmin_c").isNotNull())
        .groupBy("station", "year")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            exact_sum("tmax_c").alias("_tmax"),
            exact_sum("tmin_c").alias("_tmin"),
        )
        .where(F.col("_n") == 12)
    )


def annual_temperature_trend(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Annual mean tmax and tmin for years fully covered by both temperatures.

    Completeness is judged per station-year, also when pooling, so two stations
    that each cover a year fully are not rejected for having 24 rows.
    """
    full = complete_station_years(records)
    if by_station:
        return full.select(
            "station", "year",
            mean_of(F.col("_tmax"), F.col("_n")).alias("avg_tmax_c"),
            mean_of(F.col("_tmin"), F.col("_n")).alias("avg_tmin_c"),
        )
    return (
        full.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            mean_of(F.sum("_tmax"), F.sum("_n")).alias("avg_tmax_c"),
            mean_of(F.sum("_tmin"), F.sum("_n")).alias("avg_tmin_c"),
        )
    )


def decade_tmax_bands(
    records: DataFrame, threshold: float = DECADE_BAND_THRESHOLD, by_station: bool = True
) -> DataFrame:
    """Unrounded mean tmax per decade, labelled like 1850s, banded cool or warm.

    A mean of exactly the threshold is warm.
    """
    keys = _keys(by_station, "decade")
    means = (
        records.where(F.col("tmax_c").isNotNull())
        .withColumn("decade", decade(F.col("year")))
        .groupBy(*keys)
        .agg(exact_sum("tmax_c").alias("_s"), exact_count("tmax_c").alias("_n"))
    )
    # Compare exactly: mean < threshold  <=>  sum < threshold * n.
    below = F.col("_s") < F.lit(threshold).cast("decimal(18,6)") * F.col("_n")
    return means.select(
        *keys,
        F.concat(F.col("decade").cast("string"), F.lit("s")).alias("label"),
        mean_of(F.col("_s"), F.col("_n")).alias("avg_tmax_c"),
        F.when(below, "cool").otherwise("warm").alias("band"),
    )


def _delta_1dp(last: F.Column, first: F.Column) -> F.Column:
    # Difference of two 1-decimal means, exact, rounded half away from zero.
    diff = last.cast("decimal(20,1)") - first.cast("decimal(20,1)")
    return F.round(diff, 1).cast("double") + 0.0


def decade_warming(records: DataFrame, by_station: bool = True) -> DataFrame:
    """Change of the rounded decade means from the first decade to the last."""
    trends = decade_trends(records, by_station=by_station)
    keys = _keys(by_station)
    cols = F.struct("decade", "avg_tmax_c", "avg_tmin_c")
    grouped = trends.groupBy(*keys) if keys else trends.groupBy()
    return grouped.agg(F.min(cols).alias("f"), F.max(cols).alias("l")).select(
        *keys,
        F.col("f.decade").alias("first_decade"),
        F.col("l.decade").alias("last_decade"),
        _delta_1dp(F.col("l.avg_tmax_c"), F.col("f.avg_tmax_c")).alias("delta_tmax_c"),
        _delta_1dp(F.col("l.avg_tmin_c"), F.col("f.avg_tmin_c")).alias("delta_tmin_c"),
    )


def warming_leaderboard(records: DataFrame, n: int = 20) -> DataFrame:
    """The n stations whose decade-mean tmax rose most from first to last decade."""
    order = [F.desc("delta_tmax_c"), F.col("station")]
    top = (
        decade_warming(records)
        .where(F.col("delta_tmax_c").isNotNull() & (F.col("first_decade") != F.col("last_decade")))
        .orderBy(*order)
        .limit(n)
    )
    # The window sees at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "station", "first_decade", "last_decade", "delta_tmax_c",
    )


def sunshine_record_start(records: DataFrame, by_station: bool = True) -> DataFrame:
    """The first year with a sunshine reading (NULL when there is none)."""
    first = F.min(F.when(F.col("sun_hours").isNotNull(), F.col("year"))).alias("first_year")
    keys = _keys(by_station)
    return (records.groupBy(*keys) if keys else records.groupBy()).agg(first)


def data_quality_by_station(records: DataFrame) -> DataFrame:
    """Per station: record count, and missing and estimated counts per measure."""
    counters = []
    for short, (measure, flag) in zip(MEASURE_SHORT, MEASURES):
        counters += [
            F.count_if(F.col(measure).isNull()).alias(f"missing_{short}"),
            F.count_if(F.col(flag)).alias(f"estimated_{short}"),
        ]
    return records.groupBy("station").agg(F.count(F.lit(1)).alias("n_records"), *counters)


def stations_reporting_by_year(records: DataFrame) -> DataFrame:
    """Per year: stations reporting, records, and stations covering months 1 to 12."""
    per_station = records.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.when(F.col("month").between(1, 12), F.col("month"))).alias("_months"),
    )
    return (
        per_station.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.sum("_n").alias("n_records"),
            F.count_if(F.col("_months") == 12).alias("n_complete_stations"),
        )
    )


def _anomaly(x: str, total: F.Column, n: F.Column) -> F.Column:
    # x - total / n, exactly: (x * n - total) / n, one division.
    return ((exact(x) * n - total).cast("double") / F.nullif(n, F.lit(0))).alias(f"{x}_anomaly")


def station_month_anomalies(records: DataFrame) -> DataFrame:
    """Each record's tmax, tmin and rain against its station's calendar-month norm.

    The norm of a measure is the exact mean of its non-NULL values for the
    station and calendar month over all years (the record included); the
    anomaly is the value minus the norm, NULL when the value is NULL. The
    norms are a window over (station, month), a group bounded by the years
    on record.
    """
    w = Window.partitionBy("station", "month")
    cols = []
    for m in ("tmax_c", "tmin_c", "rain_mm"):
        total, n = F.sum(exact(m)).over(w), F.count(exact(m)).over(w)
        cols += [F.col(m), mean_of(total, n).alias(f"{m}_norm"), _anomaly(m, total, n)]
    return records.select("station", "year", "month", *cols)


def station_record_gaps(records: DataFrame) -> DataFrame:
    """Per station, the calendar months missing between its first and last record.

    Only months 1 to 12 count. A station whose records run from January 1990
    to December 1999 expects 120 months; each one without a record is a gap.
    """
    calendar = records.where(F.col("month").between(1, 12)).select(
        "station", (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
    spans = calendar.groupBy("station").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"),
        F.count_distinct("_m").alias("n_months_present"))
    expected = F.col("_last") - F.col("_first") + 1
    return spans.select(
        "station",
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("first_month"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_year"),
        (F.col("_last") % 12 + 1).cast("int").alias("last_month"),
        expected.cast("long").alias("n_months_expected"),
        F.col("n_months_present").cast("long").alias("n_months_present"),
        (expected - F.col("n_months_present")).cast("long").alias("n_months_missing"),
    )


def station_span(records: DataFrame) -> DataFrame:
    """Per station: record count and first and last year."""
    return records.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def station_catalog(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered stations with coordinates and the span of their current records."""
    span = station_span(records).withColumnRenamed("station", "file_name")
    return registry.join(span, "file_name", "left").select(
        "file_name", "name", "latitude", "longitude", "elevation_m",
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        "first_year", "last_year",
    )


def station_climate_summary(records: DataFrame) -> DataFrame:
    """One row per station: span, warming, wettest and driest month, sunshine start.

    The wettest month is the greatest rainfall, ties to the earliest year and
    month; the driest the least rainfall with the same tie rule. Both are
    struct minimums inside one aggregate, so no window is needed.
    """
    rain = F.col("rain_mm")
    has_rain = rain.isNotNull()
    per_station = records.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min(F.when(has_rain, F.struct((-rain).alias("k"), "year", "month", rain.alias("v")))).alias("wet"),
        F.min(F.when(has_rain, F.struct(rain.alias("k"), "year", "month", rain.alias("v")))).alias("dry"),
        F.min(F.when(F.col("sun_hours").isNotNull(), F.col("year"))).alias("sun_first_year"),
    )
    warming = decade_warming(records)
    return per_station.join(warming, "station", "left").select(
        "station", "n_records", "first_year", "last_year",
        "first_decade", "last_decade", "delta_tmax_c", "delta_tmin_c",
        F.col("wet.year").alias("wettest_year"), F.col("wet.month").alias("wettest_month"),
        F.col("wet.v").alias("wettest_rain_mm"),
        F.col("dry.year").alias("driest_year"), F.col("dry.month").alias("driest_month"),
        F.col("dry.v").alias("driest_rain_mm"),
        "sun_first_year",
    )


# Reference SQL (DuckDB) over a view named station_text (and station_registry).

_R = f"WITH records AS ({CURRENT_MONTHLY_RECORDS_SQL}) "
_SEASON_SQL = ("CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring' "
               "WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END")
_DECADE_SQL = "CAST((year // 10) * 10 AS INTEGER)"

DERIVE_SEASON_SQL = _R + f"SELECT station, year, month, {_SEASON_SQL} AS season FROM records"

RAINFALL_TREND_SQL = _R + "SELECT station, month, rain_mm FROM records WHERE year = 1990"

AVG_TEMP_BY_MONTH_SQL = _R + (
    f"SELECT station, month, {sql_mean_1dp('tmax_c')} AS avg_tmax_c, {sql_mean_1dp('tmin_c')} AS avg_tmin_c "
    "FROM records GROUP BY station, month"
)

NETWORK_AVG_TEMP_BY_MONTH_SQL = _R + (
    f"SELECT month, {sql_mean_1dp('tmax_c')} AS avg_tmax_c, {sql_mean_1dp('tmin_c')} AS avg_tmin_c "
    "FROM records GROUP BY month"
)

RAINFALL_BY_SEASON_SQL = _R + (
    f"SELECT station, {_SEASON_SQL} AS season, {sql_total_1dp('rain_mm')} AS total_rain_mm_all_years, "
    f"{sql_mean_1dp('rain_mm')} AS avg_rain_mm_per_month FROM records GROUP BY 1, 2"
)

NETWORK_RAINFALL_BY_SEASON_SQL = _R + (
    f"SELECT {_SEASON_SQL} AS season, {sql_total_1dp('rain_mm')} AS total_rain_mm_all_years, "
    f"{sql_mean_1dp('rain_mm')} AS avg_rain_mm_per_month FROM records GROUP BY 1"
)

SUNSHINE_NORMS_SQL = _R + (
    f"SELECT station, month, {sql_mean('sun_hours')} AS avg_sun FROM records "
    "WHERE sun_hours IS NOT NULL GROUP BY station, month"
)

CLASSIFY_SUNSHINE_SQL = _R + f"""
, norms AS (
  SELECT station, month, {sql_sum('sun_hours')} AS s, {sql_count('sun_hours')} AS n
  FROM records WHERE sun_hours IS NOT NULL GROUP BY station, month
)
SELECT r.station, r.year, r.month, r.sun_hours,
  CASE WHEN CAST(r.sun_hours AS DECIMAL(18,6)) * n >= s THEN 'Sunnier than average'
       ELSE 'Cloudier than average' END AS classification
FROM records r JOIN norms USING (station, month) WHERE r.sun_hours IS NOT NULL
"""

SUNNY_VS_CLOUDY_SQL = (
    f"SELECT station, classification, COUNT(*) AS n_months FROM ({CLASSIFY_SUNSHINE_SQL}) GROUP BY 1, 2"
)

NETWORK_SUNNY_VS_CLOUDY_SQL = _R + f"""
, norms AS (
  SELECT month, {sql_sum('sun_hours')} AS s, {sql_count('sun_hours')} AS n
  FROM records WHERE sun_hours IS NOT NULL GROUP BY month
)
SELECT CASE WHEN CAST(r.sun_hours AS DECIMAL(18,6)) * n >= s THEN 'Sunnier than average'
            ELSE 'Cloudier than average' END AS classification, COUNT(*) AS n_months
FROM records r JOIN norms USING (month) WHERE r.sun_hours IS NOT NULL GROUP BY 1
"""

DECADE_TRENDS_SQL = _R + (
    f"SELECT station, {_DECADE_SQL} AS decade, {sql_mean_1dp('tmax_c')} AS avg_tmax_c, "
    f"{sql_mean_1dp('tmin_c')} AS avg_tmin_c, {sql_mean_1dp('rain_mm')} AS avg_rain_mm "
    "FROM records GROUP BY 1, 2"
)

NETWORK_DECADE_TRENDS_SQL = _R + (
    f"SELECT {_DECADE_SQL} AS decade, {sql_mean_1dp('tmax_c')} AS avg_tmax_c, "
    f"{sql_mean_1dp('tmin_c')} AS avg_tmin_c, {sql_mean_1dp('rain_mm')} AS avg_rain_mm "
    "FROM records GROUP BY 1"
)

MONTHLY_RAINFALL_PROFILE_SQL = _R + (
    "SELECT station, month, CASE WHEN month BETWEEN 1 AND 12 THEN "
    "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] END AS month_name, "
    f"{sql_mean('rain_mm')} AS avg_rain_mm FROM records WHERE rain_mm IS NOT NULL GROUP BY station, month"
)

ANNUAL_TEMPERATURE_TREND_SQL = _R + (
    f"SELECT station, year, {sql_mean('tmax_c')} AS avg_tmax_c, {sql_mean('tmin_c')} AS avg_tmin_c "
    "FROM records WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL GROUP BY station, year HAVING COUNT(*) = 12"
)

NETWORK_ANNUAL_TEMPERATURE_TREND_SQL = _R + f"""
, full_years AS (
  SELECT station, year FROM records WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL
  GROUP BY station, year HAVING COUNT(*) = 12
)
SELECT year, COUNT(DISTINCT station) AS n_stations, {sql_mean('tmax_c')} AS avg_tmax_c,
       {sql_mean('tmin_c')} AS avg_tmin_c
FROM records JOIN full_years USING (station, year)
WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL GROUP BY year
"""

DECADE_TMAX_BANDS_SQL = _R + f"""
SELECT station, decade, CAST(decade AS VARCHAR) || 's' AS label, CAST(s AS DOUBLE) / n AS avg_tmax_c,
       CASE WHEN s < 14.5 * n THEN 'cool' ELSE 'warm' END AS band
FROM (SELECT station, {_DECADE_SQL} AS decade, {sql_sum('tmax_c')} AS s, {sql_count('tmax_c')} AS n
      FROM records WHERE tmax_c IS NOT NULL GROUP BY 1, 2)
"""

DECADE_WARMING_SQL = f"""
WITH t AS ({DECADE_TRENDS_SQL}),
ends AS (
  SELECT station, MIN(decade) AS first_decade, MAX(decade) AS last_decade FROM t GROUP BY station
)
SELECT e.station, first_decade, last_decade,
  CAST(ROUND(CAST(l.avg_tmax_c AS DECIMAL(20,1)) - CAST(f.avg_tmax_c AS DECIMAL(20,1)), 1) AS DOUBLE) + 0.0
    AS delta_tmax_c,
  CAST(ROUND(CAST(l.avg_tmin_c AS DECIMAL(20,1)) - CAST(f.avg_tmin_c AS DECIMAL(20,1)), 1) AS DOUBLE) + 0.0
    AS delta_tmin_c
FROM ends e JOIN t f ON f.station = e.station AND f.decade = e.first_decade
            JOIN t l ON l.station = e.station AND l.decade = e.last_decade
"""

WARMING_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY delta_tmax_c DESC, station) AS INTEGER) AS rank,
       station, first_decade, last_decade, delta_tmax_c
FROM ({DECADE_WARMING_SQL})
WHERE delta_tmax_c IS NOT NULL AND first_decade <> last_decade
ORDER BY delta_tmax_c DESC, station LIMIT 20
"""

SUNSHINE_RECORD_START_SQL = _R + (
    "SELECT station, MIN(CASE WHEN sun_hours IS NOT NULL THEN year END) AS first_year "
    "FROM records GROUP BY station"
)

DATA_QUALITY_BY_STATION_SQL = _R + """
SELECT station, COUNT(*) AS n_records,
  COUNT(*) FILTER (WHERE tmax_c IS NULL) AS missing_tmax, COUNT(*) FILTER (WHERE tmax_estimated) AS estimated_tmax,
  COUNT(*) FILTER (WHERE tmin_c IS NULL) AS missing_tmin, COUNT(*) FILTER (WHERE tmin_estimated) AS estimated_tmin,
  COUNT(*) FILTER (WHERE air_frost_days IS NULL) AS missing_air_frost,
  COUNT(*) FILTER (WHERE air_frost_estimated) AS estimated_air_frost,
  COUNT(*) FILTER (WHERE rain_mm IS NULL) AS missing_rain, COUNT(*) FILTER (WHERE rain_estimated) AS estimated_rain,
  COUNT(*) FILTER (WHERE sun_hours IS NULL) AS missing_sun, COUNT(*) FILTER (WHERE sun_estimated) AS estimated_sun
FROM records GROUP BY station
"""

STATIONS_REPORTING_BY_YEAR_SQL = _R + """
, sy AS (
  SELECT station, year, COUNT(*) AS n,
         COUNT(DISTINCT CASE WHEN month BETWEEN 1 AND 12 THEN month END) AS months
  FROM records GROUP BY station, year
)
SELECT year, COUNT(*) AS n_stations, SUM(n)::BIGINT AS n_records,
       COUNT(*) FILTER (WHERE months = 12) AS n_complete_stations
FROM sy GROUP BY year
"""

STATION_CATALOG_SQL = _R + """
, span AS (SELECT station, COUNT(*) AS n, MIN(year) AS first_year, MAX(year) AS last_year
           FROM records GROUP BY station)
SELECT file_name, name, latitude, longitude, elevation_m, COALESCE(n, 0)::BIGINT AS n_records,
       first_year, last_year
FROM station_registry LEFT JOIN span ON span.station = station_registry.file_name
"""

STATION_CLIMATE_SUMMARY_SQL = f"""
WITH records AS ({CURRENT_MONTHLY_RECORDS_SQL}),
span AS (
  SELECT station, COUNT(*) AS n_records, MIN(year) AS first_year, MAX(year) AS last_year,
         MIN(CASE WHEN sun_hours IS NOT NULL THEN year END) AS sun_first_year
  FROM records GROUP BY station
), wet AS (
  SELECT station, year AS wettest_year, month AS wettest_month, rain_mm AS wettest_rain_mm FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY rain_mm DESC, year, month) AS rn
    FROM records WHERE rain_mm IS NOT NULL) WHERE rn = 1
), dry AS (
  SELECT station, year AS driest_year, month AS driest_month, rain_mm AS driest_rain_mm FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY rain_mm, year, month) AS rn
    FROM records WHERE rain_mm IS NOT NULL) WHERE rn = 1
), warm AS ({DECADE_WARMING_SQL})
SELECT span.station, n_records, first_year, last_year, first_decade, last_decade, delta_tmax_c, delta_tmin_c,
       wettest_year, wettest_month, wettest_rain_mm, driest_year, driest_month, driest_rain_mm, sun_first_year
FROM span LEFT JOIN warm USING (station) LEFT JOIN wet USING (station) LEFT JOIN dry USING (station)
"""

STATION_MONTH_ANOMALIES_SQL = _R + f"""
, norms AS (
  SELECT station, month,
         {sql_sum('tmax_c')} AS st, {sql_count('tmax_c')} AS nt,
         {sql_sum('tmin_c')} AS sn, {sql_count('tmin_c')} AS nn,
         {sql_sum('rain_mm')} AS sr, {sql_count('rain_mm')} AS nr
  FROM records GROUP BY station, month
)
SELECT r.station, r.year, r.month,
  r.tmax_c, CAST(st AS DOUBLE) / NULLIF(nt, 0) AS tmax_c_norm,
  CAST(CAST(r.tmax_c AS DECIMAL(18,6)) * nt - st AS DOUBLE) / NULLIF(nt, 0) AS tmax_c_anomaly,
  r.tmin_c, CAST(sn AS DOUBLE) / NULLIF(nn, 0) AS tmin_c_norm,
  CAST(CAST(r.tmin_c AS DECIMAL(18,6)) * nn - sn AS DOUBLE) / NULLIF(nn, 0) AS tmin_c_anomaly,
  r.rain_mm, CAST(sr AS DOUBLE) / NULLIF(nr, 0) AS rain_mm_norm,
  CAST(CAST(r.rain_mm AS DECIMAL(18,6)) * nr - sr AS DOUBLE) / NULLIF(nr, 0) AS rain_mm_anomaly
FROM records r JOIN norms USING (station, month)
"""

STATION_RECORD_GAPS_SQL = _R + """
, m AS (SELECT station, year * 12 + month - 1 AS k FROM records WHERE month BETWEEN 1 AND 12),
s AS (SELECT station, MIN(k) AS f, MAX(k) AS l, COUNT(DISTINCT k) AS present FROM m GROUP BY station)
SELECT station, CAST(f // 12 AS INTEGER) AS first_year, CAST(f % 12 + 1 AS INTEGER) AS first_month,
       CAST(l // 12 AS INTEGER) AS last_year, CAST(l % 12 + 1 AS INTEGER) AS last_month,
       CAST(l - f + 1 AS BIGINT) AS n_months_expected, CAST(present AS BIGINT) AS n_months_present,
       CAST(l - f + 1 - present AS BIGINT) AS n_months_missing
FROM s
"""
