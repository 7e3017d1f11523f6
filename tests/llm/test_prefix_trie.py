"""The prefix trie against a plain walk over all prefixes; the turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tidyledger.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(convs):
    members, saved, leaves = defaultdict(list), Counter(), Counter()
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    for path, own in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += children[path] == 0
    rows = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        counts = len(own), children[path], leaves[path], saved[path]
        rows.append((min(own), len(path), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 4])
def test_equals_plain_trie(spark, block):
    rng = random.Random(block)
    convs = {c: [("user", rng.choice("aäb"))] * rng.randrange(3) + [("bot", rng.choice("xy")) for _ in range(rng.randrange(7))] for c in range(80)}
    convs |= {c: [("user", "hello")] * 9 for c in range(100, 700)}  # many equal ones, whose ids take several pieces
    convs[90] = convs[1] * 40
    rows = [(c, i, *turn) for c, turns in convs.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS), ids, block)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(convs)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, 1, "user", None), (1, None, None, "first"), (2, 0, "", "first"), (2, 5, "user", ""), (None, 0, "user", "lost")]
    rows += [(3, 0, "user", "a"), (3, 0, "user", "b"), (4, 0, "user", "b"), (4, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, "more") for r in rows], TURNS + ", depth string")
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children) for r in prefix_trie(turns).collect()}
    assert got == {(1, 0): (None, 4, 2), (1, 1): (1, 2, 1), (1, 2): (1, 2, 0), (3, 1): (1, 2, 1), (3, 2): (3, 2, 0)}
    assert prefix_trie(turns.limit(0)).collect() == []
    only = prefix_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in only] == [(1, 0, 4, 1, 0)]
