"""Native column expressions shared by the operators."""

from stationclimate.functions.calendar import date_key, decade, month_name, season
from stationclimate.functions.cells import (
    decode_cell,
    parse_flag,
    parse_number,
    station_of,
    strip_trailing_cr,
)
from stationclimate.functions.stats import (
    exact,
    exact_count,
    exact_mean,
    exact_mean_1dp,
    exact_sum,
    exact_total_1dp,
    mean_1dp,
    mean_of,
    round_1dp,
)

__all__ = [
    "date_key", "decade", "month_name", "season",
    "decode_cell", "parse_flag", "parse_number", "station_of", "strip_trailing_cr",
    "exact", "exact_count", "exact_mean", "exact_mean_1dp", "exact_sum",
    "exact_total_1dp", "mean_1dp", "mean_of", "round_1dp",
]
