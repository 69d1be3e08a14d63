"""The prefix trie against a plain version that walks every prefix. All conversations are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from stationclimate.llm.prefix_trie import build_trie, end_digests


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """(smallest member, depth) -> parent, members, children, leaves, saved bytes and digest of the ends."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        children[p[:-1]] += bool(p)
    for p, cs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children or not children[p]
            saved[p[:d]] += (len(cs) - 1) * len(p[-1][1].encode()) if p else 0
    return {(cs[0], len(p)): (members[p[:-1]][0] if p else None, len(cs), children[p], leaves[p], saved[p],
                              sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, cs in members.items()}


def found_trie(turns, conversations=None, **options) -> dict:
    nodes, ends = build_trie(turns, conversations, **options)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(ends).collect()}
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
                                   digests.get((r.conv_id, r.depth), sha256(b"").hexdigest())) for r in nodes.collect()}


@pytest.mark.parametrize("block", [1, 4])
def test_equals_plain_trie(spark, block):
    rng = random.Random(3)
    made = {c: [(rng.choice("ua"), rng.choice(["", "é", "go on"])) for _ in range(rng.randint(0, 6))] for c in range(60)}
    long = [("u", f"turn {i}") for i in range(40)]
    made |= {100 + i: long[:i] for i in range(0, 41, 2)} | {200 + i: long for i in range(1500)} | {5000: long[:9] + [("a", "other")] + long[10:]}
    rows = [(c, t, role or None, text or None, "x", 1, 2) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string, here int, n_convs int")
    ids = spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long")
    assert found_trie(frame, ids, block=block) == plain_trie(made)


def test_odd_turns(spark):
    rows = [(1, 5, "a", "last"), (1, None, "u", "first"), (2, 0, "u", "first"), (None, 0, "u", "lost"), (2, 9, "a", "last"),
            (3, 1, "u", "same"), (3, 1, "u", "same")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one = [("u", "first"), ("a", "last")]
    assert found_trie(frame) == plain_trie({1: one, 2: one, 3: [("u", "same")] * 2})
    assert found_trie(frame.where("false")) == {}
