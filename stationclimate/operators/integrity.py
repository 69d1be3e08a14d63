"""Integrity rules of the four normalised tables, counted rather than enforced.

The rules are counted in a few passes and reported as one table with a row
per (table_name, rule), zero when the rule holds. Nothing is changed. Key
checks group by the key (partial aggregation first, so a repeated key costs
one row per partition); foreign-key checks join the distinct parent ids,
which the planner broadcasts when they measure small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """One-row ``counts`` (a column per rule) as (table_name, rule, n_violations) rows."""
    pairs = ", ".join(f"'{rule}', CAST(COALESCE({rule}, 0) AS BIGINT)" for rule in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, n_violations)").select(
        F.lit(table).alias("table_name"), "rule", "n_violations")


def _any_null(cols: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_and_not_null(df: DataFrame, key: str, required: list[str], not_null_rule: str) -> DataFrame:
    """One pass: rows whose key is NULL or shared (primary_key), rows with a NULL required value."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"), F.count_if(_any_null(required)).alias("nn"))
    bad = F.when(F.col(key).isNull() | (F.col("c") > 1), F.col("c")).otherwise(0)
    return per_key.agg(F.sum(bad).alias("primary_key"), F.sum("nn").alias(not_null_rule))


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    bad = F.when(F.col(key).isNull() | (F.col("c") > 1), F.col("c")).otherwise(0)
    return per_key.agg(F.sum(bad).alias("primary_key"))


def unique_violations(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
    """Rows whose non-NULL key equals another row's."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).alias(rule))


def foreign_key_violations(child: DataFrame, refs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One pass over the child: per reference, rows whose non-NULL value matches no parent key.

    Each parent contributes its distinct keys, joined on with a left join;
    a row whose reference is set but found no parent breaks that rule.
    """
    joined = child.select(*refs)
    for ref, (parent, key) in refs.items():
        ids = parent.select(F.col(key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
        joined = joined.join(ids.withColumn(f"_{ref}_found", F.lit(True)), ref, "left")
    return joined.agg(*[
        F.count_if(F.col(ref).isNotNull() & F.col(f"_{ref}_found").isNull()).alias(rule)
        for ref, rule in zip(refs, _FK_RULES)
    ])


_FK_RULES = ["location_fk", "date_fk", "metric_fk"]


def check_constraints(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """Violations of every declared key, not-null, unique and foreign-key rule.

    ``tables`` maps locations, date_time, weather_metrics and observations to
    DataFrames; ``names`` optionally gives the table names to report them under.
    Eight passes in all: per table one grouped pass for its key and not-null
    rules, one per unique rule, and one over observations for the three
    foreign keys.
    """
    loc, dt = tables["locations"], tables["date_time"]
    wm, obs = tables["weather_metrics"], tables["observations"]
    n = {k: k for k in tables} | (names or {})
    parts = [
        _rows(n["locations"], key_and_not_null(loc, "location_id", ["name"], "name_not_null"),
              ["primary_key", "name_not_null"]),
        _rows(n["locations"], unique_violations(loc, ["name"], "name_unique"), ["name_unique"]),
        _rows(n["date_time"], key_and_not_null(dt, "date_id", ["year", "month", "season"], "not_null"),
              ["primary_key", "not_null"]),
        _rows(n["date_time"], unique_violations(dt, ["year", "month"], "year_month_unique"), ["year_month_unique"]),
        _rows(n["weather_metrics"], primary_key_violations(wm, "metric_id"), ["primary_key"]),
        _rows(n["observations"],
              key_and_not_null(obs, "observation_id", ["location_id", "date_id", "metric_id"], "not_null"),
              ["primary_key", "not_null"]),
        _rows(n["observations"], unique_violations(obs, ["location_id", "date_id"], "location_date_unique"),
              ["location_date_unique"]),
        _rows(n["observations"], foreign_key_violations(obs, {
            "location_id": (loc, "location_id"), "date_id": (dt, "date_id"), "metric_id": (wm, "metric_id")}),
            _FK_RULES),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) over views named like the archive tables.

def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT COALESCE(SUM(CASE WHEN {key} IS NULL OR c > 1 THEN c ELSE 0 END), 0) FROM "
            f"(SELECT {key}, COUNT(*) AS c FROM {table} GROUP BY {key})")


def _unique_sql(table: str, keys: str) -> str:
    present = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return (f"SELECT COALESCE(SUM(CASE WHEN c > 1 THEN c ELSE 0 END), 0) FROM "
            f"(SELECT {keys}, COUNT(*) AS c FROM {table} WHERE {present} GROUP BY {keys})")


def _fk_sql(ref: str, parent: str, key: str) -> str:
    return (f"SELECT COUNT(*) FROM legacy_observations WHERE {ref} IS NOT NULL "
            f"AND {ref} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")


_RULES_SQL = [
    ("legacy_locations", "primary_key", _pk_sql("legacy_locations", "location_id")),
    ("legacy_locations", "name_not_null", "SELECT COUNT(*) FROM legacy_locations WHERE name IS NULL"),
    ("legacy_locations", "name_unique", _unique_sql("legacy_locations", "name")),
    ("legacy_date_time", "primary_key", _pk_sql("legacy_date_time", "date_id")),
    ("legacy_date_time", "not_null",
     "SELECT COUNT(*) FROM legacy_date_time WHERE year IS NULL OR month IS NULL OR season IS NULL"),
    ("legacy_date_time", "year_month_unique", _unique_sql("legacy_date_time", "year, month")),
    ("legacy_metrics", "primary_key", _pk_sql("legacy_metrics", "metric_id")),
    ("legacy_observations", "primary_key", _pk_sql("legacy_observations", "observation_id")),
    ("legacy_observations", "not_null",
     "SELECT COUNT(*) FROM legacy_observations WHERE location_id IS NULL OR date_id IS NULL OR metric_id IS NULL"),
    ("legacy_observations", "location_date_unique", _unique_sql("legacy_observations", "location_id, date_id")),
    ("legacy_observations", "location_fk", _fk_sql("location_id", "legacy_locations", "location_id")),
    ("legacy_observations", "date_fk", _fk_sql("date_id", "legacy_date_time", "date_id")),
    ("legacy_observations", "metric_fk", _fk_sql("metric_id", "legacy_metrics", "metric_id")),
]

CHECK_CONSTRAINTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST(({q}) AS BIGINT) AS n_violations"
    for t, r, q in _RULES_SQL
)
