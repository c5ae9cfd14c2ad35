"""The prefix tree of conversations against plain loops, on turns made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from seastate.llm import conversation_tree

TURNS = "conv_id long, turn long, role string, text string, path string"


def _conversations():
    """Many conversations that start alike, with null and empty texts, equal ones,
    a repeated row, long ones and turns without a number."""
    rng = random.Random(6)
    turns = []
    for conversation in range(300):
        n = 60 if conversation % 97 == 0 else rng.randrange(1, 7)
        for turn in range(n):
            text = rng.choice(["ok", "é?", "", None]) if turn < 3 else f"{rng.randrange(3)}"
            turns.append((conversation, turn or None, rng.choice(["user", None]) if turn % 2 else "user", text, "x"))
    turns += [(conversation, turn, "user", "the same", "x") for conversation in range(300, 500) for turn in range(2)]
    return [*turns, (7, 99, "user", "twice", "x"), (7, 99, "user", "twice", "x"), (None, 1, "user", "no id", "x")]


def _tree(turns, everyone):
    said = {conversation: [] for conversation in everyone}
    for conversation, turn, role, text, _ in turns:
        if conversation is not None:
            said.setdefault(conversation, []).append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(own, key=lambda t: t[0])) for c, own in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conversation, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conversation)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if paths[i] == node)
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [1, 7, 1 << 16])
def test_prefix_tree(spark, shard):
    """In small shards most nodes lie on borders."""
    turns = _conversations()
    everyone = spark.createDataFrame([(5000,), (5001,), (3,), (None,)], "conv_id long")
    got = conversation_tree.prefix_tree(spark.createDataFrame(turns, TURNS).repartition(3), everyone, shard).collect()
    assert sorted(map(tuple, got), key=str) == _tree(turns, [5000, 5001])


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_tree.prefix_tree(none).count() == 0
    (root,) = conversation_tree.prefix_tree(none, spark.createDataFrame([(4,)], "conv_id int")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.n_children, root.saved_tokens) == (4, 0, 1, 1, 0, 0)


def test_middle_ones_go_first():
    assert sorted(conversation_tree.median_order(100)) == list(range(100))
    tree = conversation_tree.TernaryTree()
    for i in conversation_tree.median_order(1023):
        tree.insert([i])
    height, level = 0, [tree.equal[0]]
    while level := [link for node in level for link in (tree.low[node], tree.high[node]) if link >= 0]:
        height += 1
    assert height == 9
