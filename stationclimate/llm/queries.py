"""Each operator applied to its whole table of a data folder.

Every function takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.llm import (
    decontaminate,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    phrases,
    quality_rules,
    sharding,
    simhash,
    token_store,
    url_filters,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard, of 64."""
    return sharding.place(_table(spark, folder, "documents"), [f"shard-{i:03d}" for i in range(64)])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents")).select("doc_id", "quality.*")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return url_filters.judge_urls(_table(spark, folder, "pages"), url_filters.rule_table(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, as it is or with other values."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


# Weights of the domains in the mixture.
DOMAIN_WEIGHTS = {"clean": 0.98, "low": 0.01, "toxic": 0.01}
UNWANTED_DOMAINS = frozenset({"low", "toxic"})


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the domains to reach their weights."""
    labelled = mixing.label_domains(_table(spark, folder, "labels"))
    return mixing.mix(_table(spark, folder, "documents"), labelled, DOMAIN_WEIGHTS, UNWANTED_DOMAINS)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the files."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_store.tokenised(_table(spark, folder, "documents"), vocabulary, end_id=2)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    marked = exact_dedup.mark_copies(_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    found = phrases.drop_parts(phrases.collocations(_table(spark, folder, "documents")))
    return phrases.strongest(found).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
