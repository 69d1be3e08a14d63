"""Run the standard analyses as plain Spark SQL over the four stored tables.

The statements live in analysis.sql beside this module. They run through
``spark.sql`` on the views that ``open_station_tables`` registers, so Catalyst
plans them like any DataFrame query, with partial aggregation before every
shuffle. What all of them read is joined and stored once, when they are prepared.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.session import written

_PART = re.compile(r"^-- (name|store|prepare)(?:: (\w+))?\s*$", re.MULTILINE)


def _parts() -> list[tuple[str, str | None, str]]:
    """The statements of analysis.sql in file order, each with its kind and name."""
    text = resources.files("stationclimate.plans").joinpath("analysis.sql").read_text(encoding="utf-8")
    parts = _PART.split(text)[1:]
    return [(kind, name, body.strip().rstrip(";")) for kind, name, body in zip(parts[::3], parts[1::3], parts[2::3])]


def run_analysis_sql(spark: SparkSession) -> dict[str, DataFrame]:
    """Each analysis as a DataFrame; the four table views must be registered."""
    results = {}
    for kind, name, sql in _parts():
        df = spark.sql(sql)
        if kind == "store":
            written(df, name).createOrReplaceTempView(name)
        elif kind == "name":
            results[name] = df
    return results


def stacked(results: dict[str, DataFrame]) -> DataFrame:
    """All results in one table: analysis name and each result row as JSON."""
    parts = [df.select(F.lit(name).alias("analysis"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in results.items()]
    return reduce(DataFrame.unionByName, parts)
