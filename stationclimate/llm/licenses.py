"""License scans: find license notices and phrases in texts by an exact containment join.

Texts are cut into overlapping blocks of words, and templates are sets of
words. A block holds a template if it has at least ``need`` of its words. All
words of templates are ordered by how many documents of the corpus hold them,
rarest first. Two sets that share ``need`` words must share one among the first
``size - need + 1`` of the template, so blocks meet templates on those rare
words only (prefix filter); blocks with too few words of any template (length
filter) or too few left after the meeting word (positional filter) fall out,
and the rest are counted exactly.

A phrase is a template that must be held in full, with its words standing one
after the other; a notice may miss a fifth of its words. A null text is empty.
Rows that repeat an id add up as parts of one document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationclimate.llm.text import ascii_lower, let

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = [
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
]
# Opening sentences of well-known notices, as words.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license as published by the free software foundation"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
             "license at"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAKS), "")


def word_order(docs: DataFrame, templates: list[Template]) -> list[str]:
    """The words of the templates, by the number of documents that hold them, rarest first."""
    known = sorted({w for t in templates for w in t.words})
    held = F.array_intersect(words_of(docs["text"]), F.array(*map(F.lit, known)))
    counts = {r[0]: r[1] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def _prefixes(templates: list[Template], order: list[str], threshold: float) -> list[tuple]:
    """One row for each template and word of its prefix."""
    rows = []
    for template in templates:
        ordered = sorted(set(template.words), key=order.index)
        need = len(ordered) if template.phrase else math.ceil(threshold * len(ordered))
        rows += [(word, at + 1, template.label, template.phrase, template.words, ordered, need)
                 for at, word in enumerate(ordered[:len(ordered) - need + 1])]
    return rows


def scan_licenses(docs: DataFrame, templates: list[Template] = PHRASES + NOTICES, threshold: float = 0.8) -> DataFrame:
    """Words, phrase places, labels and greatest containment of every document."""
    order = word_order(docs, templates)
    rows = _prefixes(templates, order, threshold)
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(
        rows, "word string, place int, label string, phrase boolean, words array<string>, ordered array<string>, need int"))
    rare = F.array(*[F.lit(w) for w in sorted({r[0] for r in rows})])
    least, stride = min(r[-1] for r in rows), max(len(t.words) for t in templates)

    def blocks(words: Column) -> Column:
        """Blocks of twice the longest template that hold a rare word; each owns its first half."""
        starts = F.filter(F.sequence(F.lit(0), F.size(words), F.lit(stride)), lambda i: F.arrays_overlap(
            F.slice(words, i + 1, 2 * stride), rare))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.when(F.arrays_overlap(words, rare), F.transform(
            starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, 2 * stride).alias("block")))).alias("blocks"))

    cut = docs.select("doc_id", let(words_of(docs["text"]), blocks).alias("cut"))
    held = cut.select("doc_id", "cut.n_words", F.explode_outer("cut.blocks").alias("b")).select(
        "doc_id", "n_words", "b.*", F.array_intersect(F.array(*map(F.lit, order)), "b.block").alias("held"))
    meeting = F.when(F.size("held") >= least, F.array_intersect("held", rare))
    met = held.withColumn("met", F.explode_outer(meeting)).join(prefixes, F.col("met") == F.col("word"), "left")
    left = F.least(F.size("ordered") - F.col("place"), F.size("held") - F.array_position("held", F.col("met")))
    shared = F.when(left + 1 >= F.col("need"), F.size(F.array_intersect("held", "ordered")))
    found = met.withColumn("containment", F.when(shared >= F.col("need"), shared / F.size("ordered")))
    starts = F.filter(F.sequence(F.lit(0), F.least(F.size("block"), F.lit(stride)) - 1), lambda i: F.slice(
        "block", i + 1, F.size("words")) == F.col("words"))
    places = F.when(F.col("phrase") & F.col("containment").isNotNull(), F.transform(starts, lambda i: i + F.col("start")))
    held_label = F.when(F.col("containment").isNotNull() & (~F.col("phrase") | (F.size("places") > 0)), F.col("label"))
    text = lambda labels: F.array_join(F.sort_array(labels), ",")
    return found.withColumn("places", places).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(F.size("places") > 0, F.size("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        text(F.collect_set(F.when(F.col("phrase"), held_label))).alias("base_labels"),
        text(F.collect_set(held_label)).alias("labels"),
        F.coalesce(F.max(F.when(held_label.isNotNull(), F.col("containment"))), F.lit(0.0)).alias("score"))
