"""Line dedup: remove long lines that many documents repeat.

A line's key is the line without blanks at both ends and with A-Z in lower
case. Keys found in at least ``min_docs`` documents lose all their lines,
except in the document with the largest id among them. Every text is split
once into hashed keys, which are written out; the documents of each key are
counted from those; and a text is put together again from the positions that
remain, so line texts themselves are never shuffled.

Null text counts as one empty line. Documents without an id are left as they
are. Rows that repeat an id are one document for the counts, and each row is
cleaned by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.llm.text import BLANKS, ascii_lower, let, stored


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each long line: its document, its position and a 96-bit hash of its key."""

    def hashed(line):
        key = ascii_lower(F.trim(line, F.lit(BLANKS)))
        return F.when(F.char_length(line) >= min_chars, let(key, lambda k: F.when(
            F.char_length(k) >= min_chars, F.struct(F.xxhash64(k).alias("h"), F.hash(k).alias("g")))))

    lines = docs.where("text is not null and doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.posexplode(F.transform(F.split("text", "\n"), hashed)).alias("line", "key"))
    return lines.where("key is not null").select("doc_id", "text_key", "line", "key.h", "key.g")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with ``kept_text``, ``n_lines`` and ``n_dropped``, which replace columns of these names."""
    docs = docs.drop("kept_text", "n_lines", "n_dropped")
    keys = stored(line_keys(docs, min_chars), "lines")
    counts = (keys.select("h", "g", "doc_id").distinct().groupBy("h", "g")
              .agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_docs))
    dropped = (keys.join(counts, ["h", "g"]).where("doc_id < last")
               .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("_dropped"))
               .withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}))
    text, lost = F.coalesce(docs["text"], F.lit("")), dropped["_dropped"]

    def kept(lines):
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    joined = docs.join(dropped, (docs["doc_id"] == dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_key"]), "left")
    return joined.select(
        *[docs[c] for c in docs.columns],
        F.when(lost.isNull(), text).otherwise(let(F.split(text, "\n"), kept)).alias("kept_text"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.greatest(F.size(F.coalesce(lost, F.array().cast("array<int>"))), F.lit(0)).cast("long").alias("n_dropped"))
