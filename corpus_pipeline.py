"""From raw documents to token files, in five stages.

Low-quality documents go first, then near-duplicates, then documents that hold
benchmark items; what is left is mixed to target weights and written as token
ids. Every stage takes the documents its predecessor kept and writes its
result, so a stage can be repeated from the last one's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationclimate.llm import decontaminate, mixing, quality_rules, simhash, token_store
from stationclimate.llm.queries import DOMAIN_WEIGHTS, UNWANTED_DOMAINS
from stationclimate.llm.text import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge_documents(docs).where("quality.kept").drop("quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mixture uses; none is repeated."""
    labelled = mixing.label_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    used = mixing.mix(docs, labelled, DOMAIN_WEIGHTS, UNWANTED_DOMAINS).where("copies >= 1")
    return docs.join(used.select("doc_id"), "doc_id", "left_semi")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's ids stand in the token files."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_store.tokenised(docs, vocabulary, end_id=2)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("mixing to target weights", mix_domains),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
