"""Station text lines to monthly records.

The whole parser is one narrow stage: two anchored regular expressions
recognise data lines, one split makes the tokens, and each token is decoded
by plain string functions and a cast. Nothing leaves the JVM and no row is shuffled until a
caller asks for distinct lines or groups records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.functions.cells import (
    BLANKS,
    DATA_LINE,
    FIVE_CELLS,
    MISSING,
    PROVISIONAL,
    decode_cell,
    station_of,
    strip_trailing_cr,
)
from stationclimate.operators.joins import measure_small
from stationclimate.schema import MEASURES, RAW_CELLS, VALUE_COLUMNS

# A data line needs this many tokens after the month.
_MIN_CELLS = 5


def repeated_sources(lines: DataFrame) -> DataFrame:
    """Sources with a line that stands in more than one row.

    Counts every line by its number, whatever the numbering, and shuffles
    sources and numbers only.
    """
    return lines.groupBy("source", "line_no").count().where("count > 1").select("source").distinct()


def drop_copies(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` (derived row by row from ``lines``) with the copies of repeated files removed.

    Copies are identical rows, so a distinct removes them, but a distinct
    over everything shuffles every line. Only files delivered more than once
    have copies: when the list of such files is small enough to broadcast,
    rows of the other files pass straight through and only the repeated
    files' rows are shuffled; otherwise everything goes through one distinct.
    """
    repeated, small = measure_small(repeated_sources(lines))
    if not small:
        return rows.distinct()
    side = F.broadcast(repeated)
    once = rows.join(side, "source", "left_anti")
    twice = rows.join(side, "source", "left_semi").distinct()
    return once.unionByName(twice)


def scan_station_text(lines: DataFrame) -> DataFrame:
    """Fetched lines, one row per distinct (source, line_no), trailing CR removed.

    A file delivered twice repeats every (source, line_no); the copies are
    identical rows and one of each is kept (see drop_copies).
    """
    rows = lines.select("source", "fetched_at", "line_no", strip_trailing_cr(F.col("line")).alias("line"))
    return drop_copies(rows, lines)


def _split_line(line: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(clean line, line without 'Provisional', its tokens split on blanks and tabs)."""
    clean = strip_trailing_cr(line)
    replaced = F.replace(clean, F.lit(PROVISIONAL), F.lit(""))
    tokens = F.split(F.btrim(replaced, F.lit(BLANKS)), "[ \t]+")
    return clean, replaced, tokens


def parse_station_rows(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Recognise monthly data lines and split them into year, month and five raw cells.

    Keeps lines that are a 4-digit year, a 1-2 digit month and at least five
    more tokens once 'Provisional' is removed; tokens past the fifth are
    ignored and months are not range-checked. With ``distinct`` the copies of
    a twice-delivered file collapse to one row per (source, line_no); the
    filter runs first, so only data lines are shuffled.

    The filter is two anchored patterns that fail fast on other lines; the
    line is then split once, and year, month and cells are its first seven
    tokens (the year and month part holds no 'Provisional', so removing it
    from the whole line equals removing it from the rest).
    """
    clean, replaced, tokens = _split_line(F.col("line"))
    rows = (
        lines.where(clean.rlike(DATA_LINE) & replaced.rlike(FIVE_CELLS))
        .select("source", "fetched_at", "line_no", tokens.alias("_tokens"))
        .select(
            "source",
            "fetched_at",
            "line_no",
            F.get(F.col("_tokens"), 0).cast("int").alias("year"),
            F.get(F.col("_tokens"), 1).cast("int").alias("month"),
            *[F.get(F.col("_tokens"), i + 2).alias(name) for i, name in enumerate(RAW_CELLS)],
        )
    )
    if distinct:
        # Copies of a line are identical rows, so they parse to identical rows.
        rows = drop_copies(rows, lines)
    return rows


def provisional_lines(lines: DataFrame) -> DataFrame:
    """The data lines (as parse_station_rows keeps them) with a Provisional flag.

    Columns: source, fetched_at, line_no, year, month, provisional. The
    marker sits after the month, so a line carries it exactly when removing
    it changes the line.
    """
    clean, replaced, tokens = _split_line(F.col("line"))
    return (
        lines.where(clean.rlike(DATA_LINE) & replaced.rlike(FIVE_CELLS))
        .select("source", "fetched_at", "line_no", tokens.alias("_tokens"), (clean != replaced).alias("provisional"))
        .select(
            "source", "fetched_at", "line_no",
            F.get(F.col("_tokens"), 0).cast("int").alias("year"),
            F.get(F.col("_tokens"), 1).cast("int").alias("month"),
            "provisional",
        )
    )


def decode_measures(rows: DataFrame) -> DataFrame:
    """Decode the five raw cells into measures with estimated flags and name the station.

    Keeps source, fetched_at and line_no, adds station (the file name after the
    last slash of source), year, month and the ten measure and flag columns.
    """
    decoded = []
    for raw, (measure, flag) in zip(RAW_CELLS, MEASURES):
        value, estimated = decode_cell(F.col(raw), sunshine=(raw == "sun_raw"))
        decoded += [value.alias(measure), estimated.alias(flag)]
    return rows.select(
        "source",
        "fetched_at",
        "line_no",
        station_of(F.col("source")).alias("station"),
        "year",
        "month",
        *decoded,
    )


def parsed_records(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """parse_station_rows followed by decode_measures."""
    return decode_measures(parse_station_rows(lines, distinct=distinct))


DECODED_COLUMNS = ["source", "line_no", "station", "year", "month", *VALUE_COLUMNS]


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that look like monthly data but are dropped or carry an unreadable cell.

    A candidate starts with a 4-digit year and a 1-2 digit month followed by
    blanks or tabs. ``short_line``: fewer than five tokens after the month
    once 'Provisional' is removed. ``bad_cell``: one of the first five tokens
    decodes to NULL although it is not exactly '---'. One row per distinct
    (source, line_no) of the given lines, which are meant to be the latest
    fetches' (see current.latest_fetch_lines).

    The five cells are checked by one higher-order function over the token
    array, so the line is split once even where the check is evaluated.
    """
    clean, replaced, tokens = _split_line(F.col("line"))

    def unreadable(cell: F.Column, i: F.Column) -> F.Column:
        text = F.when(i == _MIN_CELLS - 1, F.rtrim(cell, F.lit("#"))).otherwise(cell)
        value, _ = decode_cell(text)
        return value.isNull() & (cell != F.lit(MISSING))

    bad = F.array_contains(F.transform(F.slice(tokens, 3, _MIN_CELLS), unreadable), True)
    reason = F.when(~replaced.rlike(FIVE_CELLS), "short_line").when(bad, "bad_cell")
    flagged = (
        lines.where(clean.rlike(DATA_LINE))
        .select("source", "line_no", clean.alias("line"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    # Only the latest fetches' lines come here, so one distinct is small.
    return flagged.distinct()


def parse_summary(records: DataFrame) -> DataFrame:
    """Per source: records parsed (repeated months counted each time) and year span."""
    return records.groupBy("source", "station").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


# Reference SQL (DuckDB) over a view named station_text. Tests run it to
# check the Spark operators; it states the same rules in plain SQL.

DATA_LINE_SQL = r"(?s)^[ \t]*([0-9]{4})[ \t]+([0-9]{1,2})[ \t]+(.*)\z"
NUMBER_CELL_SQL = r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\*?\z"


def _cell_value_sql(cell: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({cell}, '{NUMBER_CELL_SQL}', 1), '') AS DOUBLE)"


def _cell_flag_sql(cell: str) -> str:
    return f"COALESCE({_cell_value_sql(cell)} IS NOT NULL AND ends_with({cell}, '*'), false)"


SCAN_STATION_TEXT_SQL = r"""
SELECT source, fetched_at, line_no, regexp_replace(line, '\r\z', '') AS line
FROM (SELECT DISTINCT source, fetched_at, line_no, line FROM station_text)
"""

# All data lines with at least five cells, copies of a file included.
PARSED_LINES_SQL = (
    r"""
WITH clean AS (
  SELECT source, fetched_at, line_no, regexp_replace(line, '\r\z', '') AS line FROM station_text
), split AS (
  SELECT source, fetched_at, line_no,
         CAST(regexp_extract(line, '@DL', 1) AS INTEGER) AS year,
         CAST(regexp_extract(line, '@DL', 2) AS INTEGER) AS month,
         regexp_extract_all(replace(regexp_extract(line, '@DL', 3), 'Provisional', ''), '[^ \t]+') AS tok
  FROM clean WHERE regexp_matches(line, '@DL')
)
SELECT source, fetched_at, line_no, year, month,
       tok[1] AS tmax_raw, tok[2] AS tmin_raw, tok[3] AS af_raw, tok[4] AS rain_raw, tok[5] AS sun_raw
FROM split WHERE len(tok) >= 5
""".replace("@DL", DATA_LINE_SQL)
)

DECODED_LINES_SQL = f"""
WITH raw AS ({PARSED_LINES_SQL}),
cells AS (SELECT *, regexp_replace(sun_raw, '#+\\z', '') AS sun_cell FROM raw)
SELECT source, fetched_at, line_no, regexp_extract(source, '[^/]*\\z') AS station, year, month,
  {_cell_value_sql('tmax_raw')} AS tmax_c, {_cell_flag_sql('tmax_raw')} AS tmax_estimated,
  {_cell_value_sql('tmin_raw')} AS tmin_c, {_cell_flag_sql('tmin_raw')} AS tmin_estimated,
  {_cell_value_sql('af_raw')} AS air_frost_days, {_cell_flag_sql('af_raw')} AS air_frost_estimated,
  {_cell_value_sql('rain_raw')} AS rain_mm, {_cell_flag_sql('rain_raw')} AS rain_estimated,
  {_cell_value_sql('sun_cell')} AS sun_hours, {_cell_flag_sql('sun_cell')} AS sun_estimated
FROM cells
"""

PARSE_STATION_ROWS_SQL = f"""
SELECT DISTINCT source, line_no, year, month, tmax_raw, tmin_raw, af_raw, rain_raw, sun_raw
FROM ({PARSED_LINES_SQL})
"""

DECODE_MEASURES_SQL = f"""
SELECT DISTINCT source, line_no, station, year, month, tmax_c, tmax_estimated, tmin_c, tmin_estimated,
  air_frost_days, air_frost_estimated, rain_mm, rain_estimated, sun_hours, sun_estimated
FROM ({DECODED_LINES_SQL})
"""

PARSE_SUMMARY_SQL = f"""
SELECT source, station, COUNT(*) AS n_records, MIN(year) AS first_year, MAX(year) AS last_year
FROM ({DECODE_MEASURES_SQL}) GROUP BY source, station
"""

REJECTED_LINES_SQL = (
    r"""
WITH latest AS (
  SELECT source FROM (
    SELECT source, row_number() OVER (PARTITION BY regexp_extract(source, '[^/]*\z')
                                      ORDER BY fetched_at DESC, source DESC) AS rn
    FROM (SELECT DISTINCT source, fetched_at FROM station_text)
  ) WHERE rn = 1
), clean AS (
  SELECT DISTINCT source, line_no, regexp_replace(line, '\r\z', '') AS line
  FROM station_text WHERE source IN (SELECT source FROM latest)
), cand AS (
  SELECT source, line_no, line,
    regexp_extract_all(replace(regexp_extract(line, '@DL', 3), 'Provisional', ''), '[^ \t]+') AS tok
  FROM clean WHERE regexp_matches(line, '@DL')
), cells AS (
  SELECT *, tok[1] AS c1, tok[2] AS c2, tok[3] AS c3, tok[4] AS c4, tok[5] AS c5,
         regexp_replace(tok[5], '#+\z', '') AS c5v FROM cand
)
SELECT source, line_no, line,
  CASE WHEN len(tok) < 5 THEN 'short_line' ELSE 'bad_cell' END AS reason
FROM cells
WHERE len(tok) < 5
   OR (NOT regexp_matches(c1, '@NUM') AND c1 <> '---')
   OR (NOT regexp_matches(c2, '@NUM') AND c2 <> '---')
   OR (NOT regexp_matches(c3, '@NUM') AND c3 <> '---')
   OR (NOT regexp_matches(c4, '@NUM') AND c4 <> '---')
   OR (NOT regexp_matches(c5v, '@NUM') AND c5 <> '---')
""".replace("@DL", DATA_LINE_SQL).replace("@NUM", NUMBER_CELL_SQL)
)
