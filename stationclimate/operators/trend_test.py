"""A test of annual temperatures for a trend that does not lean on single years.

Every pair of a station's complete years is compared: the rank test counts
rises and falls, and the median of all slopes estimates the warming.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.operators.climate import complete_station_years

LEAST_YEARS = 10

# Beyond this value a trend is taken as real (5% chance of error).
SIGNIFICANT_Z = 1.96


def _trend(years: np.ndarray, totals: np.ndarray) -> tuple[int, float, float]:
    """Rises less falls, their standardised value, and the median slope per decade.

    ``totals`` are the sums of twelve readings in millionths of a degree.
    """
    n = len(years)
    earlier, later = np.triu_indices(n, 1)
    rise = totals[later] - totals[earlier]
    s = int(np.sign(rise).sum())
    equal = np.unique(totals, return_counts=True)[1]
    variance = (n * (n - 1) * (2 * n + 5) - int((equal * (equal - 1) * (2 * equal + 5)).sum())) / 18
    z = (s - np.sign(s)) / variance ** 0.5 if s else 0.0
    return s, float(z), float(np.median(rise / (12e6 * (years[later] - years[earlier])))) * 10


def temperature_trend_test(records: DataFrame, least_years: int = LEAST_YEARS) -> DataFrame:
    """Per station with enough complete years: ``s``, ``z``, ``warming_per_decade`` and ``trend``.

    Years are compared by the exact sums of their readings. A station's years,
    at most as many as the calendar has, sit in one row.
    """

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_trend(np.array([y["year"] for y in years]), np.array([y["total"] for y in years])) for years in frame["years"]]
            yield pd.DataFrame({"station": frame["station"], "n_years": frame["years"].map(len)}).assign(
                **dict(zip(("s", "z", "warming_per_decade"), zip(*found))) if found else {"s": 0, "z": 0.0, "warming_per_decade": 0.0})

    total = (F.col("_tmax") * 1_000_000).cast("long").alias("total")
    series = complete_station_years(records).groupBy("station").agg(
        F.array_sort(F.collect_list(F.struct("year", total))).alias("years")).where(F.size("years") >= least_years)
    tested = series.mapInPandas(test, "station string, n_years long, s long, z double, warming_per_decade double")
    trend = F.when(F.col("z") > SIGNIFICANT_Z, "warming").when(F.col("z") < -SIGNIFICANT_Z, "cooling").otherwise("none")
    return tested.withColumn("trend", trend)
