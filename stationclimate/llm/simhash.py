"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it set. Equal fingerprints are merged first, so a group of copies costs
one row. If two fingerprints differ in at most ``distance`` bits and the bits
are cut into ``distance + 2`` blocks, at least two blocks agree; fingerprints
meet in one bucket for each pair of blocks. Within a bucket, a table of
Hamming distances to reference fingerprints discards every pair that differs
by more than ``distance`` in any column (the triangle inequality), and the
survivors are compared bit by bit. A bucket yields a spanning forest of its
links, not its pairs, and large buckets are dealt out as pairs of chunks.

Null or empty text has fingerprint zero and is linked like any other. Repeated
rows share a component; a null id takes part but names no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stationclimate.llm.components import connected_components
from stationclimate.llm.text import stored

SEED = 42
CHUNK = 20_000
REFERENCES = np.random.default_rng(SEED).integers(0, 2**64, 12, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle + 1))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED) for i in starts),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return docs.select("doc_id", of(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def bucket_keys(fingerprint: Column, distance: int) -> Column:
    """One key for each pair of blocks; near fingerprints share at least one."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    block = lambda i: F.shiftrightunsigned(fingerprint, int(edges[i])).bitwiseAND((1 << int(edges[i + 1] - edges[i])) - 1)
    return F.array(*[F.xxhash64(F.lit(k), block(i), block(j))
                     for k, (i, j) in enumerate(combinations(range(distance + 2), 2))])


def link_bucket(ids: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a bucket wherever a chain of near pairs does."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    links, left = [], np.arange(len(ids))
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            at = queue.pop()
            near = (np.abs(table[left] - table[at]) <= distance).all(axis=1)
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= distance
            links += [(int(ids[root]), int(ids[x])) for x in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def _link_batches(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links of rows sorted by bucket; a bucket may go on in the next batch."""
    rest: list[pd.DataFrame] = []

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids, prints = rows["doc_id"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        keys = rows[["bucket", "chunk", "other"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        bounds = np.concatenate([[0], cuts, [len(rows)]])
        found = [x for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1
                 for x in link_bucket(ids[a:b], prints[a:b], distance)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    for batch in batches:
        if not len(batch):
            continue
        last = (batch[["bucket", "chunk", "other"]] == batch[["bucket", "chunk", "other"]].iloc[-1]).all(axis=1)
        if not last.all():
            start = int(last.to_numpy().argmax())
            yield links(pd.concat([*rest, batch.iloc[:start]]))
            rest = [batch.iloc[start:]]
        else:
            if rest and (rest[0][["bucket", "chunk", "other"]].iloc[-1] != batch[["bucket", "chunk", "other"]].iloc[-1]).any():
                yield links(pd.concat(rest))
                rest = []
            rest.append(batch)
    if rest:
        yield links(pd.concat(rest))


def near_links(prints: DataFrame, distance: int = 3, chunk: int = CHUNK) -> DataFrame:
    """Links (``a``, ``b``) between the ids of distinct fingerprints, enough to connect all near ones."""
    keyed = prints.select("doc_id", "fingerprint", F.explode(bucket_keys(F.col("fingerprint"), distance)).alias("bucket"))
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / chunk)
    mine = F.pmod(F.xxhash64("fingerprint", F.lit(1)), parts)
    met = (keyed.join(sizes, "bucket")
           .withColumn("mine", mine).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
           .select("bucket", F.least("mine", "with").alias("chunk"), F.greatest("mine", "with").alias("other"),
                   "doc_id", "fingerprint"))
    return (met.repartition("bucket", "chunk", "other").sortWithinPartitions("bucket", "chunk", "other")
            .mapInPandas(lambda batches: _link_batches(batches, distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links reach, of every row."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    components = connected_components(near_links(distinct.where("doc_id is not null"), distance))
    named = distinct.join(components, distinct["doc_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
