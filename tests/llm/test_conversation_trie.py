"""The trie of conversations against a plain one built in memory from made-up chats."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from logspan.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 double"  # two columns whose names clash with working columns


def _brute_force(chats):
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words
    ends = lambda node: ",".join(str(c) for c in sorted(c for c in members[node] if len(chats[c]) == len(node)))
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, convs in members.items()
    )


@pytest.mark.parametrize(("band", "block"), [(16, 4096), (2, 3), (3, 1)])
def test_trie(spark, monkeypatch, band, block):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "TURNS_PER_BLOCK", block)
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 7)
    draw = random.Random(band)
    chats = {-3: [], 400: [("u", "long one")] * 45}
    for conv in range(60):
        chats[conv] = [(draw.choice(["u", "a"]), draw.choice(["a b", "", "c\x0bd e"])) for _ in range(draw.choice([0, 1, 2, 5, 9]))]
    for conv in range(60, 90):  # copies
        chats[conv] = chats[7]
    rows = [(c, t if t else None, role or None, text or None, "x", 0.5) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no chat", None, None)], SCHEMA)
    got = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    assert sorted(map(tuple, got.collect())) == _brute_force(chats)


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(none).collect() == []
    (root,) = trie.conversation_trie(none, spark.createDataFrame([(4,), (5,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (4, 0, None, 2, 0, 1, 0)
    tied = spark.createDataFrame([(1, 5, "u", "x", None, None)] * 3 + [(2, 5, "u", "x", None, None)] * 2, SCHEMA)
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in trie.conversation_trie(tied).collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]
