"""One monthly history of all stations from three stores: station files, CSV exports and the archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationclimate.operators.archive import observations_wide
from stationclimate.schema import FLAG_NAMES, VALUE_COLUMNS

# The stores, the one that counts most last.
STORES = ["archive", "exports", "files"]


def _station_key(name: str) -> Column:
    """The station's name in lower case without blanks and underscores."""
    return F.translate(F.lower(name), " \t_", "")


def combined_station_history(records: DataFrame, exports: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One whole record per station and month, from the first of files, exports and archive that has it.

    A record counts even if its measures are NULL; stores are never mixed within
    one. Where a store has several, the greatest file name, line or observation
    id wins. ``store`` names the store used and ``n_stores`` counts those that
    hold the month. Takes current records, typed CSV records and the four tables.
    """
    archive = observations_wide(tables).join(tables["locations"].select("location_id", "name"), "location_id").withColumns(
        {flag: F.coalesce(F.col(flag) == 1, F.lit(False)) for flag in FLAG_NAMES})
    stored = {
        "files": (records, F.regexp_replace(_station_key("station"), r"data\.txt\z", ""), F.col("station"), F.lit(0)),
        "exports": (exports, _station_key("station"), F.col("csv_file"), F.col("line_no")),
        "archive": (archive, _station_key("name"), F.lit(""), F.col("observation_id")),
    }
    rows = [df.select(
        key.alias("station_key"), "year", "month", F.struct(*VALUE_COLUMNS).alias("v"),
        F.struct(F.lit(STORES.index(store)).alias("store"), text.alias("text"), number.cast("long").alias("number")).alias("rank"))
        for store, (df, key, text, number) in stored.items()]
    best = reduce(DataFrame.unionByName, rows).groupBy("station_key", "year", "month").agg(
        F.max_by("v", "rank").alias("v"), F.max("rank").alias("rank"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, rank.store)"))).cast("long").alias("n_stores"))
    names = F.array(*map(F.lit, STORES))
    return best.select("station_key", "year", "month", F.get(names, F.col("rank.store")).alias("store"), "n_stores", "v.*")
