"""Round trips: records rendered as station text parse back to the same records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationclimate import reports
from stationclimate.operators import current
from stationclimate.schema import MEASURES, VALUE_COLUMNS


def _cell(measure: str, flag: str, sunshine: bool) -> F.Column:
    text = F.concat(F.col(measure).cast("string"), F.when(F.col(flag), F.lit("*")).otherwise(F.lit("")))
    if sunshine:
        # Mark every other reading as coming from the sensor; the parser drops the '#'.
        text = F.concat(text, F.when(F.col("month") % 2 == 0, F.lit("#")).otherwise(F.lit("")))
    return F.coalesce(text, F.lit("---"))


def test_records_render_and_parse_back(spark, sf001):
    recs = reports.records(spark, sf001).where(F.col("month").between(1, 12))
    cells = [_cell(m, f, m == "sun_hours") for m, f in MEASURES]
    line = F.concat_ws("  ", F.lpad(F.col("year").cast("string"), 7, " "), F.col("month").cast("string"), *cells)
    order = Window.partitionBy("station").orderBy("year", "month")
    rendered = recs.select(
        F.concat(F.lit("raw/2030/01/01/000000/"), F.col("station")).alias("source"),
        F.lit(dt.datetime(2030, 1, 1)).cast("timestamp").alias("fetched_at"),
        (F.row_number().over(order) + 1).cast("int").alias("line_no"),
        line.alias("line"),
    )
    back = current.current_monthly_records(rendered)
    cols = ["station", "year", "month", *VALUE_COLUMNS]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in recs.select(*cols).collect())
