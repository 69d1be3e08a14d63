"""Small tables are broadcast only when their measured size is under the limit."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationclimate.operators.joins import measured_bytes, semi_join_checked


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 20000, 1, 4).select(F.format_string("s%05d", "id").alias("source"))
        small = spark.range(0, 50, 1, 2).select(F.format_string("s%05d", F.col("id") * 7).alias("source"))
        assert measured_bytes(small) == 50 * (6 + 24)
        under = semi_join_checked(big, small, "source")
        assert "BroadcastHashJoin" in _plan(under) and under.count() == 50
        over = semi_join_checked(big, small, "source", limit=100)
        plan = _plan(over)
        assert "BroadcastHashJoin" not in plan and over.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
