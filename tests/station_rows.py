"""Small station files for tests. All station names, places and readings are made up."""

from __future__ import annotations

import datetime as dt

from stationclimate.schema import STATION_TEXT

# A made-up station file with estimated, missing, '#'-marked, provisional,
# short and trailing-token lines.
TESTVILLE = """Testville
Location: invented, Lat 50.000 Lon -1.000, 10 metres amsl
   yyyy  mm   tmax    tmin      af    rain     sun
              degC    degC    days      mm   hours
   1928  12    6.0    -1.5      14    40.0     ---
   1929   1    4.0*   -2.5*     20*   10.5*   50.0*
   1929   7   24.0    13.0       0     ---   200.0#
   1930   1    8.0     1.0       6    80.5    70.0*#
   1930   4    ---     4.0       2     0.5   120.0#*
   1930   7   24.0    12.0       0    30.0   200.0   Provisional
   1930  10   15.0     7.0       0   120.0    90.0   extra tokens
   1930  11    9.0     3.0       4    60.0
   1930  12    7.0     1.0       9    55.0   Provisional
Site closed"""

TESTVILLE_SOURCE = "raw/2025/01/01/000000/testvilledata.txt"


def file_rows(source: str, text: str, fetched_at: dt.datetime) -> list[tuple]:
    return [(source, fetched_at, i + 1, line) for i, line in enumerate(text.split("\n"))]


def lines_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, STATION_TEXT)


def station_lines(spark):
    return lines_frame(spark, file_rows(TESTVILLE_SOURCE, TESTVILLE, dt.datetime(2025, 1, 1)))
