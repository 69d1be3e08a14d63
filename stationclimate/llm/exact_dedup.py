"""Exact dedup: one row stays of all rows with the same text.

Texts are compared by their SHA-256 digests. A few texts may make up much of
a corpus, so digests are settled in two ways. Every task keeps a Misra-Gries
summary of the digests it reads; the best of the merged summaries are counted
exactly, and the row that stays for each of them is broadcast, so their copies
are removed where they are read. At most ``counters`` digests are broadcast,
and they include every digest of over ``2 / counters`` of all rows. All other
digests are shuffled.

Null text counts as empty. The row with the largest ``doc_id`` stays. A row
without an id stays only if all its copies lack one, and of rows that share
the largest id one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.llm.text import stored

COUNTERS = 1000


def _row() -> list[Column]:
    """A number that tells a row from those that share its id, and the digest of its text."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return [F.monotonically_increasing_id().alias("row"), digest.alias("digest")]


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them all that make up over ``2 / counters`` of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            found = batch.column("digest").value_counts()
            for digest, n in zip(found.field(0).to_pylist(), found.field(1).to_pylist()):
                held[digest] = held.get(digest, 0) + n
            if len(held) > counters:
                least = int(np.partition(np.fromiter(held.values(), np.int64), -counters - 1)[-counters - 1])
                held = {digest: n - least for digest, n in held.items() if n > least}
        yield pa.record_batch({"digest": pa.array(held.keys(), pa.binary()), "n": pa.array(held.values(), pa.int64())})

    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, n long")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(counters).select("digest")


def frequent_winners(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Exact ``group_size`` of the frequent digests, and the id and number of the row that stays."""
    frequent = F.broadcast(frequent_digests(rows, counters))
    return stored(_winners(rows.join(frequent, "digest", "left_semi")), "frequent-texts")


def _winners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("stays"))


def mark_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``doc_id``, ``digest``, ``group_size``, ``keep_id`` and ``kept`` for every row."""
    rows = stored(docs.select("doc_id", *_row()), "text-digests")
    marked = rows.join(F.broadcast(frequent_winners(rows, counters)), "digest", "left")
    copies = Window.partitionBy("digest")
    others = marked.where("stays is null").select(
        "digest", "doc_id", "row", F.count("*").over(copies).alias("group_size"),
        F.max(F.struct("doc_id", "row")).over(copies).alias("stays"))
    return marked.where("stays is not null").unionByName(others).select(
        "doc_id", "digest", "group_size", F.col("stays.doc_id").alias("keep_id"),
        (F.col("row") == F.col("stays.row")).alias("kept"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows that stay, with all their columns.

    Copies of frequent texts are removed before anything is shuffled.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), "doc_id", *_row()), "numbered-texts")
    first = rows.join(F.broadcast(frequent_winners(rows.drop("doc"), counters)), "digest", "left").where(
        "stays is null or stays.row = row")
    stay = _winners(first.select("digest", "doc_id", "row")).select("stays.row")
    return first.join(stay, "row", "left_semi").select("doc.*")
