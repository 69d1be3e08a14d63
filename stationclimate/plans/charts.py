"""The chart job: the three plotted series as tables.

Drawing is left to the reader of the tables; the job computes and stores the
points: the monthly rainfall profile, the annual temperature trend (complete
years only) and the decade maximum-temperature bands.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.operators import climate

SERIES = ("monthly_rainfall_profile", "annual_temperature_trend", "decade_tmax_bands")

# One long table holds all three series, one row per plotted point.
LONG_COLUMNS = ["series", "station", "x", "label", "value", "value2", "band"]


def chart_series(records: DataFrame, by_station: bool = True) -> dict[str, DataFrame]:
    """The three series, keyed by name."""
    return {
        "monthly_rainfall_profile": climate.monthly_rainfall_profile(records, by_station=by_station),
        "annual_temperature_trend": climate.annual_temperature_trend(records, by_station=by_station),
        "decade_tmax_bands": climate.decade_tmax_bands(records, by_station=by_station),
    }


def long_form(series: dict[str, DataFrame]) -> DataFrame:
    """All series stacked: series, station, x, label, value, value2, band."""
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    parts = [
        series["monthly_rainfall_profile"].select(
            F.lit("monthly_rainfall_profile").alias("series"), "station", F.col("month").alias("x"),
            F.col("month_name").alias("label"), F.col("avg_rain_mm").alias("value"),
            none_d.alias("value2"), none_s.alias("band")),
        series["annual_temperature_trend"].select(
            F.lit("annual_temperature_trend").alias("series"), "station", F.col("year").alias("x"),
            none_s.alias("label"), F.col("avg_tmax_c").alias("value"), F.col("avg_tmin_c").alias("value2"),
            none_s.alias("band")),
        series["decade_tmax_bands"].select(
            F.lit("decade_tmax_bands").alias("series"), "station", F.col("decade").alias("x"),
            "label", F.col("avg_tmax_c").alias("value"), none_d.alias("value2"), "band"),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_chart_series(records: DataFrame, out_root: str) -> dict[str, str]:
    """Compute the records once (persisted) and write each series as Parquet."""
    stored = records.persist(StorageLevel.MEMORY_AND_DISK)
    paths = {}
    for name, df in chart_series(stored).items():
        path = f"{out_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
