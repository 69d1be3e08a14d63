"""Droughts: how unusual the rain of three months is for its station and time of year.

The rain of each month and the two before it is compared with all such totals
of its station that end in the same calendar month. A gamma distribution is
fitted to the positive ones; a total's place in it, as a standard normal value,
is the standardised precipitation index.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stationclimate.functions.distributions import gamma_cdf, normal_quantile
from stationclimate.functions.stats import exact, mean_of

LEAST_TOTALS = 30
SPI_LIMIT = 3.09


@F.pandas_udf(DoubleType())
def _index(total: pd.Series, mean: pd.Series, log_gap: pd.Series, dry: pd.Series) -> pd.Series:
    """The index of each total; ``log_gap`` is the log of the mean less the mean log."""
    share, wet = dry.to_numpy(float, copy=True), (total > 0).to_numpy()
    shape = ((1 + (1 + 4 * log_gap / 3) ** 0.5) / (4 * log_gap)).to_numpy()[wet]
    share[wet] += (1 - share[wet]) * gamma_cdf(total[wet] * shape / mean[wet], shape)
    return pd.Series(normal_quantile(share, SPI_LIMIT))


def _number() -> F.Column:
    return F.col("year") * 12 + F.col("month") - 1


def drought_index(records: DataFrame) -> DataFrame:
    """``rain_3m_mm`` and ``spi`` of every record whose month and the two before it have rain.

    ``spi`` is NULL for fewer than 30 totals of a calendar month, or without two
    different positive ones.
    """
    last = Window.partitionBy("station").orderBy(_number()).rangeBetween(-2, 0)
    totals = records.where(F.col("month").between(1, 12)).select(
        "station", "year", "month", F.sum(exact("rain_mm")).over(last).alias("exact_total"),
        F.count(exact("rain_mm")).over(last).alias("n")).where("n = 3").drop("n").withColumn(
        "rain_3m_mm", F.col("exact_total").cast("double"))
    years = Window.partitionBy("station", "month")
    wet = F.when(F.col("exact_total") > 0, F.col("exact_total"))
    mean = mean_of(F.sum(wet).over(years), F.count(wet).over(years))
    fitted = totals.select(
        "*", mean.alias("mean"), (F.log(mean) - F.avg(F.log(wet.cast("double"))).over(years)).alias("log_gap"),
        (F.count_if(F.col("exact_total") <= 0).over(years) / F.count("*").over(years)).alias("dry"),
        ((F.count("*").over(years) >= LEAST_TOTALS) & (F.min(wet).over(years) < F.max(wet).over(years))).alias("known"))
    known = fitted.where("known").withColumn("spi", _index("rain_3m_mm", "mean", "log_gap", "dry"))
    unknown = fitted.where("not coalesce(known, false)").withColumn("spi", F.lit(None).cast("double"))
    return known.unionByName(unknown).select("station", "year", "month", "rain_3m_mm", "spi")


def drought_events(index: DataFrame) -> DataFrame:
    """Every drought: a longest run of months below 0 with at least one of -1 or lower.

    Takes the rows of the index. ``severity`` is the sum of its values over the
    run with its sign reversed.
    """
    # Within a run of consecutive months, month number and row number grow alike.
    months = Window.partitionBy("station").orderBy("number")
    dry = index.where("spi < 0").select("station", _number().alias("number"), "spi")
    runs = dry.withColumn("run", F.col("number") - F.row_number().over(months)).groupBy("station", "run").agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count("*").alias("n_months"),
        F.min("spi").alias("lowest_spi"),
        (-F.aggregate(F.array_sort(F.collect_list("spi")), F.lit(0.0), lambda a, b: a + b)).alias("severity"))
    ends = [e for side, at in (("start", "first"), ("end", "last"))
            for e in (F.floor(F.col(at) / 12).cast("int").alias(f"{side}_year"), (F.col(at) % 12 + 1).cast("int").alias(f"{side}_month"))]
    return runs.where("lowest_spi <= -1").select("station", *ends, "n_months", "lowest_spi", "severity")
