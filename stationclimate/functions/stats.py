"""Order-independent sums and means of one-decimal readings.

A float sum depends on the order rows arrive in, so two engines (or two runs
with different partitioning) can disagree on the last digit, and a mean that
lands on a rounding tie can flip its first decimal. Readings are therefore
summed as decimals and divided once: the result is the same whatever the
partitioning, and ties round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings carry at most six decimals and stay below 10^20.
EXACT = "decimal(26,6)"


def exact(c: Column | str) -> Column:
    """A reading as an exact decimal (NULL when missing or out of range)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    return F.sum(exact(c))


def exact_count(c: Column | str) -> Column:
    return F.count(exact(c))


def mean_of(total: Column, n: Column) -> Column:
    """Unrounded mean from an exact sum and a count; NULL when n is 0."""
    return total.cast("double") / F.nullif(n, F.lit(0))


def mean_1dp(total: Column, n: Column) -> Column:
    """Mean rounded to 1 decimal, half away from zero, from the exact sum."""
    return F.round((total * 10).cast("double") / F.nullif(n, F.lit(0)), 0) / 10 + 0.0


def round_1dp(total: Column) -> Column:
    """An exact total rounded to 1 decimal, half away from zero."""
    return F.round((total * 10).cast("double"), 0) / 10 + 0.0


def exact_mean(c: Column | str) -> Column:
    """Aggregate: unrounded mean of non-NULL readings."""
    return mean_of(exact_sum(c), exact_count(c))


def exact_mean_1dp(c: Column | str) -> Column:
    """Aggregate: mean of non-NULL readings rounded to 1 decimal."""
    return mean_1dp(exact_sum(c), exact_count(c))


def exact_total_1dp(c: Column | str) -> Column:
    """Aggregate: sum of non-NULL readings rounded to 1 decimal; NULL if none."""
    return round_1dp(exact_sum(c))


# The same exact forms as DuckDB SQL text, for reference queries in tests.

def sql_sum(x: str) -> str:
    return f"SUM(TRY_CAST({x} AS DECIMAL(18,6)))"


def sql_count(x: str) -> str:
    return f"COUNT(TRY_CAST({x} AS DECIMAL(18,6)))"


def sql_mean(x: str) -> str:
    return f"(CAST({sql_sum(x)} AS DOUBLE) / NULLIF({sql_count(x)}, 0))"


def sql_mean_1dp(x: str) -> str:
    return f"(ROUND(CAST({sql_sum(x)} * 10 AS DOUBLE) / NULLIF({sql_count(x)}, 0)) / 10 + 0.0)"


def sql_total_1dp(x: str) -> str:
    return f"(ROUND(CAST({sql_sum(x)} * 10 AS DOUBLE)) / 10 + 0.0)"
