"""The trie against a plain one built in Python."""

import hashlib
import random

import pytest

from lakeshore.llm import conversation_trie as trie
from lakeshore.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(conversations):
    """All nodes of {conv_id: [(role, text), ...]} by (smallest member, depth)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for path, convs in members.items():
        below = {p: c for p, c in members.items() if p[: len(path)] == path}
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(c) - 1) * len(p[-1][1]) for p, c in below.items() if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return nodes


def _nodes(df):
    rows = df.collect()
    nodes = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(nodes) == len(rows)
    return nodes


@pytest.fixture(scope="module")
def conversations():
    # Invented conversations with few distinct turns, some longer than several blocks, and many copies.
    rng = random.Random(3)
    made = {}
    for conv in range(0, 600, 3):
        base = made[rng.choice(list(made))] if made and rng.random() < 0.7 else []
        made[conv] = base[: rng.randrange(30)] + [(rng.choice("ab"), rng.choice(["", "é\U0001f600", "yes"])) for _ in range(rng.choice([0, 0, 1, 3, 20]))]
    return made


def test_equals_a_plain_trie(spark, conversations, monkeypatch):
    monkeypatch.setattr(trie, "RANGE_TURNS", 2)
    monkeypatch.setattr(trie, "RANGE_IDS", 50)
    rows = [(conv, i, role or None, text or None) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "2 AS depth", "3 AS block")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _nodes(conversation_trie(turns, ids)) == _plain(conversations)


def test_odd_rows(spark):
    # A conversation with unnumbered and repeated turns, and a row that belongs to none.
    rows = [(7, None, None, None), (7, 1, "a", "x"), (7, 1, "a", "x"), (None, 1, "a", "x"), (9, 5, "", "")]
    want = {7: [("", ""), ("a", "x"), ("a", "x")], 9: [("", "")]}
    assert _nodes(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == _plain(want)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
