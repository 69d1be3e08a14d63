"""Chat formatting: turn reply trees into conversations for training.

Messages name the message they answer. Every message that nobody answers ends
a branch, and a branch runs from its root to that leaf. Branches are found by
self-joins that double their reach: each pass appends, to the ancestors that a
message knows, those that the farthest of them knows, so a thread of a thousand
turns takes ten passes. Branches of a tree are ranked by the sum of their
messages' scores, and each chosen branch becomes one text.

Every turn is written as ``<|turn|>role``, a line break, the text, ``<|end|>``
and a line break. Control strings inside roles and texts get a backslash after
their first character, which reading takes away again. ``spans`` marks the
assistant texts, the part to learn, as offsets into the text.

Null roles and texts are empty. A message that answers a missing message is a
root. Ids must be unique within a tree; a loop of answers has no root and no
leaf and yields nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.llm.text import stored

TURN, END = "<|turn|>", "<|end|>"
CONTROL = r"(<|\[)(\\*)(\|turn\|>|\|end\|>|s>|/s>|INST\]|/INST\])"
FORMATTED = "tree long, branch long, formatted string, spans array<struct<start: long, stop: long>>"


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``), each answering the turn before it.

    Rows without a turn come first; ties are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"), "role", "text")
    return numbered.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """``tree``, ``branch`` (its leaf), ``message`` and ``steps`` up from the leaf, for all branches."""
    parents = messages.select("tree", F.col("message").alias("parent"))
    links = messages.join(parents, ["tree", "parent"]).select("tree", "message", "parent")
    leaves = messages.join(links.select("tree", F.col("parent").alias("message")), ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("branch"), "message", F.lit(0).alias("steps"))
    jump = stored(links.select("tree", "message", F.col("parent").alias("up")), "jumps")
    reach = 1
    while not jump.isEmpty():
        higher = paths.join(jump, ["tree", "message"]).select(
            "tree", "branch", F.col("up").alias("message"), (F.col("steps") + reach).alias("steps"))
        paths = stored(paths.union(higher), "branches")
        onward = jump.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        jump = stored(jump.join(onward, ["tree", "up"]).select("tree", "message", F.col("next").alias("up")), "jumps")
        reach *= 2
        if reach > 1 << 30:
            raise ValueError("the answers of a tree form a loop")
    return paths


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1$2\\$3")


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The formatted text and learning spans of each tree's ``best`` branches (all if None)."""
    turns = branches(messages).join(messages, ["tree", "message"])
    if best is not None:
        scores = turns.groupBy("tree", "branch").agg(F.sum("score").alias("total"))
        ranked = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "branch"))
        turns = turns.join(scores.withColumn("rank", ranked).where(F.col("rank") <= best), ["tree", "branch"], "left_semi")
    role = F.replace(F.regexp_replace(_escaped(F.col("role")), r"(\\+)n", r"$1\\n"), F.lit("\n"), F.lit(r"\n"))
    head, body = F.concat(F.lit(TURN), role, F.lit("\n")), _escaped(F.col("text"))
    pieces = F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("at"), head.alias("head"), body.alias("body"),
                                                  F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"))))
    gathered = turns.groupBy("tree", "branch").agg(pieces.alias("pieces"))
    return gathered.mapInPandas(_joined, FORMATTED)


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, spans = [], []
        for pieces in batch["pieces"]:
            at, parts, marks = 0, [], []
            for piece in pieces:
                start = at + len(piece["head"])
                if piece["learn"]:
                    marks.append({"start": start, "stop": start + len(piece["body"])})
                parts += [piece["head"], piece["body"], END, "\n"]
                at = start + len(piece["body"]) + len(END) + 1
            texts.append("".join(parts))
            spans.append(marks)
        yield pd.DataFrame({"tree": batch["tree"], "branch": batch["branch"], "formatted": texts, "spans": spans})


def unescaped(text: str) -> str:
    return re.sub(CONTROL, lambda m: m[1] + m[2][1:] + m[3], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = [turn[len(TURN):].split("\n", 1) for turn in formatted.split(END + "\n")[:-1]]
    return [(unescaped(re.sub(r"\\(\\*)n", lambda m: m[1] + "n" if m[1] else "\n", role)), unescaped(text))
            for role, text in turns]


def digests(formatted: DataFrame) -> DataFrame:
    """Turn counts and digests read back from formatted conversations."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree, text, spans in zip(batch["tree"], batch["formatted"], batch["spans"]):
                turns = read_turns(text)
                learned = "".join(unescaped(text[s["start"]:s["stop"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((tree, len(turns), sha256(whole.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
