"""Calendar labels derived from year and month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by calendar month; every other month is Autumn.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)

# Short month names for months 1 to 12.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def season(month: Column) -> Column:
    """Winter for 12, 1, 2; Spring 3-5; Summer 6-8; Autumn otherwise (0 and 13 too)."""
    return (
        F.when(month.isin(*WINTER_MONTHS), "Winter")
        .when(month.isin(*SPRING_MONTHS), "Spring")
        .when(month.isin(*SUMMER_MONTHS), "Summer")
        .otherwise("Autumn")
    )


def decade(year: Column) -> Column:
    """The year with its last digit set to 0, by integer division."""
    return (F.floor(year / 10) * 10).cast("int")


def month_name(month: Column) -> Column:
    """Jan ... Dec for months 1 to 12, NULL for any other month."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month.between(1, 12), F.get(names, month - 1))


def date_key(year: Column, month: Column) -> Column:
    """year * 100 + month: one bigint per (year, month) for 4-digit years."""
    return year.cast("long") * 100 + month.cast("long")
