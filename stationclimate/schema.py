"""Column names and declared schemas of the station tables.

Every read declares its schema, so a table with a missing or retyped column
fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five measures of a monthly record, each paired with its estimated flag,
# in the order the station files and the clean CSV list them.
MEASURES = [
    ("tmax_c", "tmax_estimated"),
    ("tmin_c", "tmin_estimated"),
    ("air_frost_days", "air_frost_estimated"),
    ("rain_mm", "rain_estimated"),
    ("sun_hours", "sun_estimated"),
]
MEASURE_NAMES = [m for m, _ in MEASURES]
FLAG_NAMES = [f for _, f in MEASURES]
# Measure and flag columns interleaved: tmax_c, tmax_estimated, tmin_c, ...
VALUE_COLUMNS = [c for pair in MEASURES for c in pair]

# Raw cells of a data line, in file order, and the measure each one feeds.
RAW_CELLS = ["tmax_raw", "tmin_raw", "af_raw", "rain_raw", "sun_raw"]

# Short names used by per-measure quality counters.
MEASURE_SHORT = ["tmax", "tmin", "air_frost", "rain", "sun"]


def _fields(*pairs):
    return StructType([StructField(n, t, True) for n, t in pairs])


STATION_TEXT = _fields(
    ("source", StringType()),
    ("fetched_at", TimestampType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

STATION_REGISTRY = _fields(
    ("file_name", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation_m", DoubleType()),
)

MONTHLY_CSV = _fields(
    ("csv_file", StringType()),
    ("line_no", IntegerType()),
    ("year", StringType()),
    ("month", StringType()),
    *[(c, StringType()) for c in VALUE_COLUMNS],
)

LOCATIONS = _fields(
    ("location_id", LongType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation_m", DoubleType()),
)

DATE_TIME = _fields(
    ("date_id", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("season", StringType()),
)

WEATHER_METRICS = _fields(
    ("metric_id", LongType()),
    *[
        (c, DoubleType() if c in MEASURE_NAMES else IntegerType())
        for c in VALUE_COLUMNS
    ],
)

OBSERVATIONS = _fields(
    ("observation_id", LongType()),
    ("location_id", LongType()),
    ("date_id", LongType()),
    ("metric_id", LongType()),
)

# The monthly record frame with boolean flags, as parsed from station files
# and as written to clean CSV.
RECORD_VALUES = _fields(
    *[
        (c, DoubleType() if c in MEASURE_NAMES else BooleanType())
        for c in VALUE_COLUMNS
    ]
)

CLEAN_CSV = _fields(
    ("station", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    *[(f.name, f.dataType) for f in RECORD_VALUES.fields],
)

# Stored tables of the normalised model, keyed by the file or folder name
# they live under.
NORMALISED_TABLES = {
    "locations": LOCATIONS,
    "date_time": DATE_TIME,
    "weather_metrics": WEATHER_METRICS,
    "observations": OBSERVATIONS,
}

# The archive export holds the same four shapes under its own table names.
LEGACY_NAMES = {
    "locations": "legacy_locations",
    "date_time": "legacy_date_time",
    "weather_metrics": "legacy_metrics",
    "observations": "legacy_observations",
}
LEGACY_TABLES = {LEGACY_NAMES[k]: v for k, v in NORMALISED_TABLES.items()}

INPUT_TABLES = {
    "station_text": STATION_TEXT,
    "station_registry": STATION_REGISTRY,
    "monthly_csv": MONTHLY_CSV,
    **LEGACY_TABLES,
}
