"""The conversation trie against one kept in dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from patronage.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def brute_force(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = {}
    for node in sorted(nodes, key=len, reverse=True):
        kids = [below[k] for k in children.get(node, ())]
        own = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(k[0] for k in kids) or 1, own + sum(k[1] for k in kids))
    rows = []
    for node, members in nodes.items():
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(node))))
        up = min(nodes[node[:-1]]) if node else None
        rows.append((min(members), len(node), up, len(members), len(children.get(node, ())), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def conversations():
    """Copies, openings shared by many, one text after different openings, and empty conversations."""
    rng = random.Random(5)
    said = ["", "ok", "thanks", "wörter", "a longer text"]
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(said))
    found = {i: [("user", "hello")] * (i % 3) + [turn() for _ in range(rng.randrange(5))] for i in range(200)}
    found |= {i: [("user", "copied"), ("assistant", "ok")] for i in range(70_000, 70_040)}
    found |= {-3: [], 900: [("user", "same")] * 60}
    return found


@pytest.mark.parametrize("shard, packed", [(512, 4096), (3, 10), (1, 1)])
def test_nodes_equal_brute_force(spark, shard, packed):
    rows = conversations()
    found = prefix_trie.prefix_trie(spark.createDataFrame(list(rows.items()), SCHEMA), shard, packed)
    assert sorted(map(tuple, found.select(COLUMNS).collect()), key=str) == brute_force(rows)


def test_odd_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prefix_trie.prefix_trie(spark.createDataFrame([(4, None), (2, [])], SCHEMA)).select(COLUMNS).collect()
    assert list(map(tuple, only)) == brute_force({4: [], 2: []})
    # a null role or text counts as empty; other columns are of no concern
    nulls = spark.createDataFrame([(1, [(None, None)]), (2, [("", "")])], SCHEMA).selectExpr("*", "1 as n", "'x' as key")
    assert sorted(map(tuple, prefix_trie.prefix_trie(nulls).select(COLUMNS).collect()), key=str) == brute_force({1: [("", "")], 2: [("", "")]})


def test_turns_are_sorted_null_first(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, "first"), (1, 1, "a", None), (None, 1, "x", "lost"), (1, 1, "a", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (got,) = prefix_trie.gather_turns(frame).collect()
    assert [tuple(t) for t in got["turns"]] == [("", "first"), ("a", ""), ("a", ""), ("b", "2")]


def test_double_array_leads_to_the_children_it_was_given():
    rng = np.random.default_rng(2)
    trie, level, want = prefix_trie.DoubleArray(300), np.zeros(1, np.int64), {}
    for _ in range(4):
        pairs = [(int(s), int(t)) for s in np.sort(level) for t in np.sort(rng.choice(300, rng.integers(0, 6), replace=False))]
        if not pairs:
            break
        parents, ids = np.array(pairs).T
        trie.add(parents, ids)
        level = trie.step(parents, ids)
        want |= dict(zip(pairs, level.tolist()))
    assert len(set(want.values())) == len(want) and min(want.values()) > 0
    nodes = [0, *want.values()]
    for t in range(300):
        assert trie.step(np.array(nodes), np.full(len(nodes), t)).tolist() == [want.get((s, t), -1) for s in nodes]
