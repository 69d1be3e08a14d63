"""Record months: the n hottest, frostiest, wettest and driest.

Per station the ranking is ``row_number`` over a window partitioned by
station, filtered to rank <= n; Spark turns that filter into a group limit
that also runs before the shuffle, so each task forwards at most n rows per
station. Pooled, ``orderBy().limit(n)`` becomes a take-ordered that keeps n
rows per partition. Ties go to the earlier year and month, then the station
by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.operators.current import CURRENT_MONTHLY_RECORDS_SQL


def _order(measure: str, descending: bool, with_station: bool) -> list[F.Column]:
    first = F.desc(measure) if descending else F.asc(measure)
    order = [first, F.asc("year"), F.asc("month")]
    return order + ([F.asc("station")] if with_station else [])


def top_months(records: DataFrame, measure: str, n: int, descending: bool = True,
               by_station: bool = True) -> DataFrame:
    """The n records with the greatest (or least) ``measure``; NULL readings excluded.

    Per station: station, year, month, measure, rank. Pooled: rank, station,
    year, month, measure.
    """
    kept = records.where(F.col(measure).isNotNull()).select("station", "year", "month", measure)
    if by_station:
        w = Window.partitionBy("station").orderBy(*_order(measure, descending, False))
        return (
            kept.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("station", "year", "month", measure, "rank")
        )
    order = _order(measure, descending, True)
    top = kept.orderBy(*order).limit(n)
    # The window sees at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "station", "year", "month", measure)


def hottest_months(records: DataFrame, n: int = 10, by_station: bool = True) -> DataFrame:
    """Months with the highest mean daily maximum temperature."""
    return top_months(records, "tmax_c", n, True, by_station)


def coldest_months(records: DataFrame, n: int = 10, by_station: bool = True) -> DataFrame:
    """Months with the most air-frost days (not the lowest minimum temperature)."""
    return top_months(records, "air_frost_days", n, True, by_station)


def wettest_months(records: DataFrame, n: int = 5, by_station: bool = True) -> DataFrame:
    """Single months with the most rainfall."""
    return top_months(records, "rain_mm", n, True, by_station)


def driest_months(records: DataFrame, n: int = 5, by_station: bool = True) -> DataFrame:
    """Single months with the least rainfall; months without a reading excluded."""
    return top_months(records, "rain_mm", n, False, by_station)


# Reference SQL (DuckDB) over a view named station_text.

def _top_sql(measure: str, n: int, descending: bool, by_station: bool) -> str:
    direction = "DESC" if descending else "ASC"
    records = f"(SELECT * FROM ({CURRENT_MONTHLY_RECORDS_SQL}) WHERE {measure} IS NOT NULL)"
    if by_station:
        return (
            f"SELECT station, year, month, {measure}, rank FROM ("
            f"SELECT *, CAST(row_number() OVER (PARTITION BY station ORDER BY {measure} {direction}, year, month)"
            f" AS INTEGER) AS rank FROM {records}) WHERE rank <= {n}"
        )
    order = f"{measure} {direction}, year, month, station"
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, station, year, month, {measure} "
        f"FROM {records} ORDER BY {order} LIMIT {n}"
    )


HOTTEST_MONTHS_SQL = _top_sql("tmax_c", 10, True, True)
COLDEST_MONTHS_SQL = _top_sql("air_frost_days", 10, True, True)
WETTEST_MONTHS_SQL = _top_sql("rain_mm", 5, True, True)
DRIEST_MONTHS_SQL = _top_sql("rain_mm", 5, False, True)
NETWORK_HOTTEST_MONTHS_SQL = _top_sql("tmax_c", 10, True, False)
NETWORK_COLDEST_MONTHS_SQL = _top_sql("air_frost_days", 10, True, False)
NETWORK_WETTEST_MONTHS_SQL = _top_sql("rain_mm", 5, True, False)
NETWORK_DRIEST_MONTHS_SQL = _top_sql("rain_mm", 5, False, False)
