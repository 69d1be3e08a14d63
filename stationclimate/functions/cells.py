"""Column expressions that read the text of station files.

All of these stay inside Spark's generated code: regular expressions, string
functions and casts, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point and
# digits, or a point and digits, then an optional exponent. Group 1 is the
# number; one trailing '*' (estimated) may follow. Hex floats, 'inf', 'nan',
# type suffixes such as '12d' and a doubled '**' do not match.
PLAIN_NUMBER_CELL = r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\*?\z"
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# A monthly data line: optional blanks or tabs, a 4-digit year, blanks or
# tabs, a 1-2 digit month, blanks or tabs, then the rest of the line (which
# may be anything, so the pattern stops after the first blank or tab).
DATA_LINE = r"^[ \t]*[0-9]{4}[ \t]+[0-9]{1,2}[ \t]"

# The same start followed by at least five cells: checked on the line once
# 'Provisional' is removed (the year and month part never contains it).
FIVE_CELLS = r"^[ \t]*[0-9]{4}[ \t]+[0-9]{1,2}(?:[ \t]+[^ \t]+){5}"

# Blanks and tabs, the only cell separators.
BLANKS = " \t"

# The characters a plain decimal number is written with.
NUMBER_CHARS = "0123456789eE.+-"

# The marker of a month whose values may still be revised.
PROVISIONAL = "Provisional"

# The cell text of a missing reading.
MISSING = "---"


def _drop_last(text: Column) -> Column:
    """The text without its last character."""
    return F.substring(text, F.lit(1), F.length(text) - 1)


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, keeping every other character."""
    return F.when(line.endswith("\r"), _drop_last(line)).otherwise(line)


def station_of(source: Column) -> Column:
    """The station file name: the part of a path after its last slash."""
    return F.substring_index(source, "/", -1)


def decode_cell(cell: Column, sunshine: bool = False) -> tuple[Column, Column]:
    """Turn one raw cell into (value, estimated).

    Sunshine cells lose all trailing '#' (the sensor marker) first. A cell that
    is a plain number, optionally followed by one '*', gives that number, and
    the flag is set exactly when the '*' is there. Anything else, '---'
    included, gives (NULL, false).

    Written without regular expressions: the body (the cell less one trailing
    '*') must consist of digits, signs, points and exponent letters only, and
    must then cast to a double. Within that alphabet the cast accepts exactly
    the plain decimal numbers of PLAIN_NUMBER_CELL. The many '---' cells are
    told apart first, because a cast that fails is slow.
    """
    text = F.rtrim(cell, F.lit("#")) if sunshine else cell
    starred = text.endswith("*")
    body = F.when(starred, _drop_last(text)).otherwise(text)
    plain = (text != MISSING) & (F.length(F.translate(body, NUMBER_CHARS, "")) == 0)
    value = F.when(plain, body.try_cast("double"))
    estimated = F.coalesce(starred & value.isNotNull(), F.lit(False))
    return value, estimated


def parse_number(text: Column) -> Column:
    """A measure written as text: the number, or NULL for empty, NaN or junk."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """A free-form estimated flag: true for exactly 'true' or '1', in any case."""
    return F.coalesce(F.lower(text).isin("true", "1"), F.lit(False))
