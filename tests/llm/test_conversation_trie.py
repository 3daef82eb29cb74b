"""The conversation trie against plain dictionaries of all beginnings. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from riskscreen.llm import conversation_trie as C

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, size int"


def _expected(conversations):
    members, ends = {}, {}
    for c, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(c)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [other for other in below if not any(m[:-1] == other for m in members if m)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        rows.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("batch_turns", [20, 1 << 20])
def test_against_all_beginnings(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(C, "BATCH_TURNS", batch_turns)
    monkeypatch.setattr(C, "_IDS", 8)
    rng = random.Random(3)
    texts, conversations = ["", "a", "héllo", "\U0001f600 two", "b" * 50], {-7: [], 900: []}
    for c in range(120):
        base = conversations[rng.choice(list(conversations))]
        added = [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 0, 1, 2, 5, 17]))]
        conversations[c * 3] = (base[: rng.randint(0, len(base))] if rng.random() < 0.8 else []) + added
    rows = [(c, k or None, role or None, text or None, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, -7, None]], "conv_id bigint")
    found = [tuple(r) for r in C.conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "a", "", 1)], SCHEMA), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert C.conversation_trie(turns, turns.select("conv_id")).count() == 0


def test_handle():
    for above in range(40):
        for extent in range(above + 1, 41):
            assert C.handle(above, extent) == max(range(above + 1, extent + 1), key=lambda n: n & -n)
