"""Where jobs keep the data they write for themselves.

Jobs that cut lineage or store intermediate tables write under the shared
folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; only when it is unset (a local session, a test) does the
library name a folder of its own, under the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_FOLDER = "stationclimate-checkpoints"

# Write options for jobs that make a file per station or per fetch. On a local disk Hadoop
# keeps a checksum file beside each file and may start a process to set the permissions of
# either, which takes longer than writing a small file. The raw file system does neither.
# Other storage is not affected.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the SparkContext if it was not yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    elif current:
        root = current.rsplit("/", 1)[0]
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/{_OWN_FOLDER}"
    if current is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/stationclimate/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """The rows written to a fresh run folder and read back, so that later steps don't repeat the work."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Settings for runs over many executors. Adaptive execution re-plans at every
# shuffle: it coalesces small partitions, splits skewed join partitions, and
# turns a join into a broadcast when a side measures small. Shuffle
# partitions aim at about 128 MB each; file splits at 256 MB.
LARGE_RUN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
}


def apply_large_run_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the runtime SQL settings above on a session (values given win)."""
    for key, value in {**LARGE_RUN_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
