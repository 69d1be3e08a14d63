"""Decoding of single cells and recognition of data lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationclimate.functions.cells import decode_cell, parse_flag, parse_number
from stationclimate.operators.parsing import parse_station_rows
from station_rows import file_rows, lines_frame

CELLS = [
    ("12.3", False, 12.3, False),
    ("12.3*", False, 12.3, True),
    ("-0.4*", False, -0.4, True),
    ("7", False, 7.0, False),
    (".5", False, 0.5, False),
    ("1e2", False, 100.0, False),
    ("---", False, None, False),
    ("---*", False, None, False),
    ("*", False, None, False),
    ("12.3**", False, None, False),
    ("12d", False, None, False),
    ("0x1p3", False, None, False),
    ("inf", False, None, False),
    ("70.0#", True, 70.0, False),
    ("70.0##", True, 70.0, False),
    ("70.0*#", True, 70.0, True),
    ("70.0#*", True, None, False),
    ("70.0#", False, None, False),
]


@pytest.mark.parametrize("cell,sunshine,value,estimated", CELLS)
def test_decode_cell(spark, cell, sunshine, value, estimated):
    df = spark.createDataFrame([(cell,)], "c string")
    v, e = decode_cell(F.col("c"), sunshine=sunshine)
    row = df.select(v.alias("v"), e.alias("e")).first()
    assert (row["v"], row["e"]) == (value, estimated)


def test_flags_and_numbers(spark):
    texts = ["True", "true", "1", "TRUE", "False", "", None, "maybe", "yes", "T", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_flag(F.col("t"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]
    nums = ["12.3", "nan", "NaN", "", None, "14.0", "junk", " 7 "]
    df = spark.createDataFrame([(t,) for t in nums], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [12.3, None, None, None, None, 14.0, None, 7.0]


def test_data_lines(spark):
    text = "\n".join([
        "header 1930 1 is not data",
        "   1930  1   4.0  1.0  2  3.0  5.0",
        "1930\t2\t4.0\t1.0\t2\t3.0\t5.0\r",
        "  1930 13 Provisional 4.0 1.0 2 3.0 5.0 more",
        "1930  0  4.0 1.0 2 3.0",
        "19301 1 4.0 1.0 2 3.0 5.0",
        "1930 123 4.0 1.0 2 3.0 5.0",
        "1930 3",
        "Site closed",
    ])
    lines = lines_frame(spark, file_rows("raw/x/a.txt", text, None))
    got = {(r["line_no"], r["year"], r["month"], r["tmax_raw"], r["sun_raw"])
           for r in parse_station_rows(lines).collect()}
    assert got == {(2, 1930, 1, "4.0", "5.0"), (3, 1930, 2, "4.0", "5.0"), (4, 1930, 13, "4.0", "5.0")}
