"""Typed monthly records from clean CSV exports whose cells are still text.

The input has one row per CSV line: csv_file, line_no, year, month and the
ten measure and flag cells as written. Exports delivered twice repeat every
(csv_file, line_no); those copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.functions.cells import parse_flag, parse_number
from stationclimate.schema import FLAG_NAMES, MEASURE_NAMES, VALUE_COLUMNS

# Flag text that is not one of these two counts as an anomaly.
CANONICAL_FLAGS = ("True", "False")


def distinct_lines(cells: DataFrame) -> DataFrame:
    """One row per (csv_file, line_no)."""
    return cells.dropDuplicates(["csv_file", "line_no"])


def station_of_export(csv_file: F.Column) -> F.Column:
    """The station an export names: its file name without the _clean.csv suffix."""
    return F.regexp_replace(F.substring_index(csv_file, "/", -1), r"_clean\.csv\z", "")


def normalise_flags(cells: DataFrame) -> DataFrame:
    """Each _estimated cell as 0/1: 1 for true or 1 in any case, 0 for anything else."""
    return distinct_lines(cells).select(
        "csv_file", "line_no", *[parse_flag(F.col(f)).cast("int").alias(f) for f in FLAG_NAMES]
    )


def nan_to_null(cells: DataFrame) -> DataFrame:
    """Each measure cell as a double; NULL for empty, NaN in any case, or not a number."""
    return distinct_lines(cells).select(
        "csv_file", "line_no", *[parse_number(F.col(m)).alias(m) for m in MEASURE_NAMES]
    )


def import_clean_csv(cells: DataFrame) -> DataFrame:
    """Typed records: station from the file name, int year and month, doubles and booleans."""
    typed = []
    for c in VALUE_COLUMNS:
        typed.append((parse_number(F.col(c)) if c in MEASURE_NAMES else parse_flag(F.col(c))).alias(c))
    return distinct_lines(cells).select(
        "csv_file",
        "line_no",
        station_of_export(F.col("csv_file")).alias("station"),
        F.trim("year").try_cast("int").alias("year"),
        F.trim("month").try_cast("int").alias("month"),
        *typed,
    )


def csv_flag_anomalies(cells: DataFrame) -> DataFrame:
    """Per export file: rows, flag cells other than exactly True/False, and nan measures."""
    odd = sum(
        (F.when(F.col(f).isin(*CANONICAL_FLAGS), 0).otherwise(1) for f in FLAG_NAMES),
        F.lit(0),
    )
    nan = sum(
        (F.when(F.lower(F.col(m)) == "nan", 1).otherwise(0) for m in MEASURE_NAMES),
        F.lit(0),
    )
    return (
        distinct_lines(cells)
        .groupBy("csv_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(odd).cast("long").alias("odd_flags"),
            F.sum(nan).cast("long").alias("nan_measures"),
        )
    )


# Reference SQL (DuckDB) over a view named monthly_csv.

_NUMBER_SQL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _num_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{_NUMBER_SQL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _flag_sql(c: str) -> str:
    return f"COALESCE(lower({c}) IN ('true', '1'), false)"


_LINES_SQL = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY csv_file, line_no) AS rn "
              "FROM monthly_csv) WHERE rn = 1)")

NORMALISE_FLAGS_SQL = (
    "SELECT csv_file, line_no, "
    + ", ".join(f"CAST({_flag_sql(f)} AS INTEGER) AS {f}" for f in FLAG_NAMES)
    + f" FROM {_LINES_SQL}"
)

NAN_TO_NULL_SQL = (
    "SELECT csv_file, line_no, "
    + ", ".join(f"{_num_sql(m)} AS {m}" for m in MEASURE_NAMES)
    + f" FROM {_LINES_SQL}"
)

IMPORT_CLEAN_CSV_SQL = (
    "SELECT csv_file, line_no, "
    r"regexp_replace(regexp_extract(csv_file, '[^/]*\z'), '_clean\.csv\z', '') AS station, "
    "TRY_CAST(trim(year) AS INTEGER) AS year, TRY_CAST(trim(month) AS INTEGER) AS month, "
    + ", ".join(f"{_num_sql(c)} AS {c}" if c in MEASURE_NAMES else f"{_flag_sql(c)} AS {c}" for c in VALUE_COLUMNS)
    + f" FROM {_LINES_SQL}"
)

CSV_FLAG_ANOMALIES_SQL = (
    "SELECT csv_file, COUNT(*) AS n_rows, CAST(SUM("
    + " + ".join(f"CASE WHEN {f} IN ('True', 'False') THEN 0 ELSE 1 END" for f in FLAG_NAMES)
    + ") AS BIGINT) AS odd_flags, CAST(SUM("
    + " + ".join(f"CASE WHEN lower({m}) = 'nan' THEN 1 ELSE 0 END" for m in MEASURE_NAMES)
    + f") AS BIGINT) AS nan_measures FROM {_LINES_SQL} GROUP BY csv_file"
)
