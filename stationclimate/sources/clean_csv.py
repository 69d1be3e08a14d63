"""Clean CSV exports: one UTF-8 file per station (or per source file) with a header.

Columns are station, year, month, then each measure followed by its
estimated flag. A missing value is an empty field and flags are spelled
True or False, the dialect older tools wrote and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.functions.cells import parse_flag, parse_number
from stationclimate.schema import CLEAN_CSV, MEASURE_NAMES, VALUE_COLUMNS
from stationclimate.session import MANY_FILES
from stationclimate.sources.tables import has_level

CSV_COLUMNS = [f.name for f in CLEAN_CSV.fields]

# The folder level each export file sits under; its value names the file's key.
FILE_KEY = "file_key"


def clean_csv_text(records: DataFrame, key: str | None = None) -> DataFrame:
    """Records rendered as CSV cell text: numbers as written, flags True/False.

    With ``key``, that column is kept as FILE_KEY to split the files by.
    """
    cells = [F.col("station"), F.col("year").cast("string").alias("year"),
             F.col("month").cast("string").alias("month")]
    for c in VALUE_COLUMNS:
        if c in MEASURE_NAMES:
            cells.append(F.col(c).cast("string").alias(c))
        else:
            cells.append(F.when(F.col(c), "True").otherwise("False").alias(c))
    if key is not None:
        cells.append(F.col(key).alias(FILE_KEY))
    return records.select(*cells)


def write_clean_csv(records: DataFrame, path: str, key: str = "station") -> None:
    """Overwrite ``path`` with one CSV file per distinct ``key`` (station or source).

    Rows are hash-partitioned on the key, so every key's rows sit in one task
    and become one file, under ``<path>/file_key=<key>/``. A key holds one
    station's records, which are bounded by its months on record.
    """
    (
        clean_csv_text(records, key)
        .repartition(FILE_KEY)
        .sortWithinPartitions(FILE_KEY, F.col("year").cast("int"), F.col("month").cast("int"))
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .options(**MANY_FILES)
        .partitionBy(FILE_KEY)
        .csv(path)
    )


class HeaderMissing(ValueError):
    """Raised when a CSV file has no header that names year and month."""


def _columns_needed(spark: SparkSession, path: str) -> int:
    """At least as many columns as the widest file has; fails when a file has no header."""
    names = lambda name: F.col("value").rlike(f'(^|,)"?{name}"?(,|\r?$)')
    lines = spark.read.text(path).withColumn("file", F.col("_metadata.file_path"))
    files = lines.groupBy("file").agg(
        F.max(F.size(F.split("value", ","))).alias("width"), F.bool_or(names("year") & names("month")).alias("has_header"))
    found = files.agg(F.max("width").alias("width"), F.min(F.when(~F.col("has_header"), F.col("file"))).alias("bare")).first()
    if found["bare"]:
        raise HeaderMissing(f"no header with year and month in {found['bare']}")
    return found["width"] or 1


def read_clean_csv(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The cells of clean CSV files as text, matched to columns by each file's own header.

    Files may order their columns differently and have any number of them; a
    column that a file lacks is NULL. Odd flag spellings such as 1 or maybe
    survive to be normalised. ``extra`` names more columns to read. Adds
    csv_file: the key of the file where the folder was written by key, else the
    path each row came from. A file without a header raises HeaderMissing.
    """
    places = [f"c{i}" for i in range(_columns_needed(spark, path))]
    keyed = has_level(spark, path, FILE_KEY)
    columns = places + [FILE_KEY] * keyed
    raw = spark.read.option("encoding", "UTF-8").schema(", ".join(f"{c} string" for c in columns)).csv(path)
    cells = raw.select(F.col("_metadata.file_path").alias("_file"), F.array(*places).alias("_cells"),
                       F.col(FILE_KEY if keyed else "_metadata.file_path").alias("csv_file"))
    is_header = F.array_contains("_cells", "year") & F.array_contains("_cells", "month")
    headers = cells.where(is_header).groupBy("_file").agg(F.first("_cells").alias("_header"))
    place = lambda name: (F.array_position("_header", name) - 1).cast("int")
    return cells.where(~F.coalesce(is_header, F.lit(False))).join(headers, "_file").select(
        "csv_file", *[F.get("_cells", place(c)).alias(c) for c in (*CSV_COLUMNS, *extra)])


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cells of a folder that write_clean_csv wrote, as text.

    All its files have the same columns, so each is read once, not first for its
    header. Spark still compares every header and fails where one differs.
    """
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    files = spark.read.options(header=True, enforceSchema=False, encoding="UTF-8").schema(schema)
    return files.csv(path).select(*CSV_COLUMNS)


def typed_clean_csv(cells: DataFrame) -> DataFrame:
    """Text cells of a clean CSV as typed records (doubles, booleans, int year and month)."""
    out = [F.col("station"), F.trim("year").try_cast("int").alias("year"),
           F.trim("month").try_cast("int").alias("month")]
    for c in VALUE_COLUMNS:
        out.append((parse_number(F.col(c)) if c in MEASURE_NAMES else parse_flag(F.col(c))).alias(c))
    return cells.select(*out)
