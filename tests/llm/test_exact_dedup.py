"""Exact dedup against a plain grouping by text."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from stationclimate.llm.exact_dedup import drop_copies, frequent_digests, mark_copies

SCHEMA = "doc_id long, text string, row string, digest int, stays int"


@pytest.fixture(scope="module")
def rows():
    texts = ["often"] * 300 + ["", None, "a", "A", "a ", "x" * 100_000, "x" * 100_000] + [f"text {i % 70}" for i in range(150)]
    return [(i * 7 % 1009, t, "own", None, 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_equals_plain_grouping(spark, rows, counters):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = {i: (max(ids), len(ids), i == max(ids), sha256(text.encode()).digest()) for text, ids in groups.items() for i in ids}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in mark_copies(docs, counters).collect()}
    assert found == want
    kept = drop_copies(docs, counters)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    docs = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    for counters in (1, 9):
        assert sorted(map(str, (r.doc_id for r in mark_copies(docs, counters).where("kept").collect()))) == ["3", "None"]
        assert drop_copies(docs, counters).count() == 2
    assert mark_copies(docs.where("false")).count() == drop_copies(docs.where("false")).count() == 0


def test_frequent_digests_are_found(spark):
    names = [b"often"] * 400 + [str(i).encode() for i in range(600)]
    frame = spark.createDataFrame([(n,) for n in names], "digest binary").repartition(5)
    assert b"often" in {bytes(r.digest) for r in frequent_digests(frame, 6).collect()}
