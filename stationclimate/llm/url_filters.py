"""URL filters: allow and block rules for a host with its subdomains and a path prefix.

Every URL is expanded into its host suffixes combined with its path prefixes,
of the lengths that rules have. The expressions meet the rules on a short hash
prefix, and the full digest confirms a meeting. The longest rule that fits
decides; a URL that none fits gets the default verdict.

Host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
A-Z in lower case; path: from there up to ``?``, ``#`` or the end. A null URL,
or one without ``://``, has neither and fits no rule. Rows that repeat an id
are judged together: the longest rule of all their URLs wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationclimate.llm.text import ascii_lower

HASH_CHARS = 8
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def rule_table(spark, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules (host, path, verdict) with the digests that URLs are matched by."""
    table = spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")
    rule = F.concat(ascii_lower(F.col("rule_host")), "rule_path")
    return table.select(rule.alias("rule"), "rule_verdict", F.char_length("rule_path").alias("path_chars"),
                        F.sha2(rule, 256).alias("rule_digest"))


def expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every host suffix joined to the path's prefix of each length."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n)) for n in lengths]),
                        lambda p: p.isNotNull())
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict`` of every page."""
    lengths = sorted(r[0] for r in rules.select("path_chars").distinct().collect())
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    url = F.when(F.col("url").contains("://"), F.col("url"))
    split = pages.select("page_id", ascii_lower(F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))).alias("host"),
                         F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")).alias("path"))
    expanded = split.select("*", F.explode_outer(expressions(F.col("host"), F.col("path"), lengths)).alias("expression"))
    digest = expanded.withColumn("digest", F.sha2("expression", 256))
    short = lambda c: F.substring(c, 1, HASH_CHARS)
    met = digest.join(rules.withColumn("short", short("rule_digest")), short("digest") == F.col("short"), "left")
    fits = F.when(F.col("digest") == F.col("rule_digest"),
                  F.struct(F.char_length("rule").alias("n"), "rule", F.col("rule_verdict").alias("verdict")))
    best = met.groupBy("page_id").agg(F.max(F.struct("host", "path")).alias("at"), F.max(fits).alias("best"))
    return best.select("page_id", "at.host", "at.path", "best.rule",
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
