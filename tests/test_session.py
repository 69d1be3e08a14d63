"""Scratch folders come from the session's checkpoint setting; large-run settings apply."""

from __future__ import annotations

from stationclimate import session


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert a != b and a.startswith(root + "/stationclimate/job-")


def test_large_run_settings(spark):
    before = {k: spark.conf.get(k, None) for k in session.LARGE_RUN_CONF}
    try:
        session.apply_large_run_conf(spark, {"spark.sql.shuffle.partitions": "16"})
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
