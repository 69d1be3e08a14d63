"""Conversation prefix trie: which openings conversations share.

A node of depth d stands for one sequence of d turns (role and text) and has as
members all conversations that begin with it; the root has them all.
Conversations are grouped by successive blocks of several turns first. Where
all conversations that share a prefix go on with one and the same block, its
turns have the same members, so they are read off one of them. Only blocks
where they diverge are taken apart and grouped turn by turn.

A prefix is known by a 128-bit hash, the exclusive or of its turns' hashes with
their depths, so no text is shuffled. A conversation's turns are ordered and
hashed in one task, as a sorted stream of hashes that spills.
Joins on a prefix that very many conversations share rely on adaptive execution
to split it.

Turns are ordered by ``turn``, null first; null role or text counts as empty.
Turns that share a number are ordered by hash. Rows without a ``conv_id``
belong to no conversation. No conversations, no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.llm.text import stored


def _hashes(*parts: Column | str) -> Column:
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, the size of its text, and the hash of the prefix before and with it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("n_bytes"), _hashes(role, text).alias("own"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "own")
    placed = hashed.withColumn("depth", F.row_number().over(order)).withColumn("own", _hashes("depth", "own.a", "own.b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    here = F.struct(*[F.bit_xor(f"own.{c}").over(so_far).alias(c) for c in "ab"])
    before = F.struct(*[F.col(f"here.{c}").bitwiseXOR(F.col(f"own.{c}")).alias(c) for c in "ab"])
    return placed.withColumn("here", here).select("conv_id", "depth", "n_bytes", before.alias("before"), "here")


def _prefix_nodes(paths: DataFrame, block: int) -> DataFrame:
    """One row per distinct prefix: depth, hashes, members, the smallest one, and the size of the last text."""
    turn = F.struct("depth", "before", "here", "n_bytes")
    blocks = paths.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    groups = stored(blocks.groupBy(
        "block", F.col("turns")[0]["before"].alias("start"), F.element_at("turns", -1)["here"].alias("end")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns")), "blocks")
    alone = groups.groupBy("block", "start").agg(F.count("*").alias("n"), F.max("end").alias("end")).where("n = 1")
    agree = groups.join(alone, ["block", "end"], "left_semi").select("conv_id", "n_convs", F.inline("turns"))
    diverge = groups.join(alone, ["block", "end"], "left_anti").select("conv_id", "n_convs", F.inline("turns"))
    keys = ["depth", "before", "here", "n_bytes"]
    return agree.unionByName(diverge.groupBy(*keys).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for every conversation the node where it ends.

    A node is known by ``conv_id``, its smallest member, and ``depth``. It has
    its parent's ``parent_conv_id``, ``n_convs`` members, ``n_children``,
    ``n_leaves`` below or at it, and ``saved_bytes``: the text that caching each
    shared turn of its subtree once would save. Ends have ``conv_id``, ``depth``
    and ``member``. ``conversations`` may name (``conv_id``) some without turns.
    """
    paths = stored(prefixes(turns), "prefixes")
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "here")).alias("last")).select(
        "conv_id", "last.depth", "last.here")
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", F.lit(0).alias("depth"), nothing.alias("here")))
    ends = stored(ends, "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        "*", F.lit(0).alias("depth"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("before"),
        nothing.alias("here"), F.lit(0).cast("long").alias("n_bytes"))
    found = stored(_prefix_nodes(paths, block).unionByName(root), "prefix-nodes")
    parents = found.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("here").alias("before"))
    nodes = stored(found.join(parents, ["depth", "before"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")), "nodes")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    places = ends.withColumnRenamed("conv_id", "member").join(found.select("conv_id", "depth", "here"), ["depth", "here"])
    return _with_subtrees(stored(counted, "counted-nodes")), places.select("conv_id", "depth", "member")


def _with_subtrees(nodes: DataFrame) -> DataFrame:
    """The nodes with ``n_leaves`` and ``saved_bytes`` summed over their subtrees.

    The nodes that have one smallest member form a branch, which hangs from
    a node of another branch. Totals of whole branches are summed up that tree
    first, in steps whose reach doubles; then each node adds up what its branch
    and the branches that hang from it hold from its depth on.
    """
    branches = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "parent_conv_id")).alias("top"), F.count_if(F.col("n_children") == 0).alias("leaves"),
        F.sum("saved").alias("saved")).select(
        "conv_id", F.col("top.parent_conv_id").alias("up"), F.col("top.parent_conv_id").alias("hangs_from"),
        (F.col("top.depth") - 1).alias("depth"), "leaves", "saved")
    branches = stored(branches, "branches")
    while not branches.where("up is not null").isEmpty():
        gained = branches.where("up is not null").groupBy(F.col("up").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = branches.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        branches = stored(branches.join(gained, "conv_id", "left").join(higher, "up", "left").select(
            "conv_id", F.col("next").alias("up"), "hangs_from", "depth",
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "branches")
    hanging = branches.where("hangs_from is not null").groupBy(F.col("hangs_from").alias("conv_id"), "depth").agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(0) + F.coalesce("more_leaves", F.lit(0))
    saved = F.col("saved") + F.coalesce("more_saved", F.lit(0))
    return nodes.join(hanging, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.sum(leaves).over(below).alias("n_leaves"), F.sum(saved).over(below).alias("saved_bytes"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined in runs of 1,024 possible ones first; a node's runs then pass
    through the hash one after the other, so no list of them is held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node != (conv_id, depth):
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = (conv_id, depth), sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield rows(done)
        yield rows([(*node, sha.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        ids, depths, digests = zip(*done) if done else ([], [], [])
        return pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "depth": pa.array(depths, pa.int32()),
                                "ends_sha256": pa.array(digests, pa.string())})

    ids = F.transform(F.array_sort(F.collect_list("member")), lambda i: i.cast("string"))
    runs = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / 1024).alias("run")).agg(F.array_join(ids, ",").alias("ids"))
    ordered = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth int, ends_sha256 string")
