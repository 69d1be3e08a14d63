"""Raw station text files read straight from storage.

Each file is read whole (``wholetext``), one row per file, and split into
numbered lines; a station file is one fetch of one station, so a row stays
the size of one file however many files there are. The source of a line is
the file's path relative to the folder it was read from, or the ``source``
folder level when files are laid out as ``source=<path>/`` (the layout Spark
writes when partitioning by source). The fetch time is taken from a
``YYYY/MM/DD/HHMMSS`` folder in the path (UTC), else from the file's
modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.sources.tables import has_level

_FETCH_FOLDER = r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6})/"


def read_station_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as (source, fetched_at, line_no, line).

    Lines are split on LF; a trailing CR stays on its line, as in the file.
    Invalid UTF-8 is kept as read. A final empty piece after the last LF is
    not a line.
    """
    reader = spark.read if has_level(spark, root, "source") else spark.read.option("recursiveFileLookup", True)
    files = (
        reader.text(root, wholetext=True)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
        )
    )
    if "source" in files.columns:
        source = F.col("source")
    else:
        prefix = _qualified(spark, root) + "/"
        source = F.when(F.col("_path").startswith(prefix), F.substring(F.col("_path"), len(prefix) + 1, 1 << 30))
    stamp = F.regexp_extract(source, _FETCH_FOLDER, 1)
    # Fetch folders are stamped in UTC, whatever the session's time zone.
    fetched_at = F.coalesce(
        F.when(stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy/MM/dd/HHmmssX"))),
        F.col("_mtime"),
    )
    pieces = F.split(F.col("value"), "\n")
    n = F.size(pieces)
    body = F.when(F.get(pieces, n - 1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    return files.select(source.alias("source"), fetched_at.alias("fetched_at"),
                        F.posexplode(body).alias("_pos", "line")).select(
        "source", "fetched_at", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def _qualified(spark: SparkSession, root: str) -> str:
    """The fully qualified form of a folder, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")
