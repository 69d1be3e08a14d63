"""The repair job: rebuild the four tables so that every declared rule holds.

Rows are removed in a fixed order, each step judging only what the last one
left: repeated station names, repeated months, observations without a station,
month or measurement row, then repeated observations of a station and month.
Of repeated rows the one with the smallest id stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.schema import NORMALISED_TABLES
from stationclimate.session import written


def _mark_repeats(df: DataFrame, keys: list[str], row_id: str, reason: str) -> DataFrame:
    """Add ``reason`` to rows whose keys a row with a smaller id has as well."""
    shared = df.groupBy(*keys).agg(F.min(row_id).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return df.join(shared, keys, "left").withColumn(
        "reason", F.when(F.col(row_id) > F.col("_first"), reason)).select(*df.columns, "reason")


def repair_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The rows of each table that stay, and those removed with their ``reason``."""
    marked = {
        "locations": _mark_repeats(tables["locations"], ["name"], "location_id", "name_repeated"),
        "date_time": _mark_repeats(tables["date_time"], ["year", "month"], "date_id", "month_repeated"),
    }
    marked = {name: written(df, f"marked-{name}") for name, df in marked.items()}
    observations = tables["observations"]
    parents = {"location_id": marked["locations"].where("reason is null"), "date_id": marked["date_time"].where("reason is null"),
               "metric_id": tables["weather_metrics"]}
    linked = observations
    for key, parent in parents.items():
        linked = linked.join(parent.select(key).distinct().withColumn(f"_{key}", F.lit(True)), key, "left")
    missing = F.coalesce(*[F.when(F.col(f"_{key}").isNull(), f"{key.removesuffix('_id')}_missing") for key in parents])
    linked = written(linked.select(*observations.columns, missing.alias("missing")), "linked-observations")
    whole = _mark_repeats(linked.where("missing is null").drop("missing"), ["location_id", "date_id"], "observation_id", "observation_repeated")
    marked["observations"] = written(
        whole.unionByName(linked.where("missing is not null").withColumnRenamed("missing", "reason")), "marked-observations")
    kept = {name: df.where("reason is null").drop("reason") for name, df in marked.items()}
    return kept | {"weather_metrics": tables["weather_metrics"]}, {name: df.where("reason is not null") for name, df in marked.items()}


def repair_archive(tables: dict[str, DataFrame], out_root: str, names: dict[str, str] | None = None) -> DataFrame:
    """Write the repaired tables and, under ``quarantine``, the removed rows; return table, id and reason of the latter.

    ``names`` gives the table names to report. The given tables stay as they are.
    """
    kept, removed = repair_tables(tables)
    for name, df in kept.items():
        df.select(*NORMALISED_TABLES[name].fieldNames()).write.parquet(f"{out_root}/{name}")
    listed = []
    for name, df in removed.items():
        path = f"{out_root}/quarantine/{name}"
        df.write.parquet(path)
        listed.append(df.sparkSession.read.schema(df.schema).parquet(path).select(
            F.lit((names or {}).get(name, name)).alias("table_name"), F.col(NORMALISED_TABLES[name].fieldNames()[0]).alias("id"), "reason"))
    return reduce(DataFrame.unionByName, listed)
