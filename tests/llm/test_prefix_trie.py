"""Shared beginnings of conversations, against a plain version that compares all of them."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfspark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, top string"


def plain(conversations):
    """The nodes of ``conversations``, a dict of turn lists."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, members in nodes.items():
        below = [other for other in nodes if other[: len(node)] == node]
        childless = [one for one in below if not any(len(o) == len(one) + 1 and o[:-1] == one for o in below)]
        saved = sum((len(nodes[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(node))))
        found.append(
            (
                min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                sum(len(o) == len(node) + 1 for o in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(found, key=str)


def rows(conversations):
    return [
        (conv_id, turn, role, text, "kept", "kept")
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]


@pytest.mark.parametrize("small", [0, 3, 200])
def test_random_conversations(spark, monkeypatch, small):
    monkeypatch.setattr(prefix_trie, "SMALL", small)
    rng = random.Random(5)
    said = [("user", "a b"), ("user", "a  b\tc"), ("assistant", "a b"), ("", "")]
    made = {i * 7 % 101 + 2**60: [rng.choice(said[: 1 + depth % 4]) for depth in range(rng.randrange(1, 7))] for i in range(100)}
    named = {200: [], 201: []}
    turns = spark.createDataFrame(rows(made), SCHEMA).repartition(5)
    others = spark.createDataFrame([(i,) for i in [*named, 7 + 2**60, None]], "conv_id long")
    found = prefix_trie.prefix_nodes(turns, others)
    assert sorted(map(tuple, found.collect()), key=str) == plain(made | named)


def test_odd_rows(spark):
    given = [
        (1, None, "user", "b", "", ""), (1, 0, None, None, "", ""), (1, 0, "z", "x", "", ""), (1, 0, "z", "x", "", ""),
        (2, 5, "user", "b", "", ""), (None, 0, "user", "lost", "", ""), (3, 1, "user", "w " * 50_000, "", ""),
    ]
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame(given, SCHEMA))
    made = {1: [("user", "b"), ("", ""), ("z", "x"), ("z", "x")], 2: [("user", "b")], 3: [("user", "w " * 50_000)]}
    assert sorted(map(tuple, nodes.collect()), key=str) == plain(made)
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
