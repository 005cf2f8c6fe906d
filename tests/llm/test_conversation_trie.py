"""The prefix trie against one built from plain tuples. The turns are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from meterflow.llm import conversation_trie as tries


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for c, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
        ends.setdefault(tuple(said), []).append(c)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p, who in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(who) - 1) * len(p[-1][1]) if p else 0
    return {
        (who[0], len(p), members[p[:-1]][0] if p else None, len(who), len(children.get(p, [])), leaves[p], saved[p],
         sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest())
        for p, who in members.items()
    }


def assert_trie(spark, conversations):
    rows = [(c, i, r, t, "x") for c, said in conversations.items() for i, (r, t) in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in tries.conversation_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


@pytest.mark.parametrize("block", [3, 10_000])
def test_trie_with_shared_first_turns_and_a_long_conversation(spark, monkeypatch, block):
    monkeypatch.setattr(tries, "BLOCK", block)
    random = np.random.default_rng(2)
    conversations = {
        c: [("user" if i % 2 == 0 else "bot", "abc"[: int(random.integers(0, 3))]) for i in range(int(random.integers(0, 5)))]
        for c in range(30, 70)
    }
    conversations[7] = [("user", "ab"), *[("user", f"w{i}") for i in range(20)]]
    conversations[8] = conversations[7][:15]
    assert_trie(spark, conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 3, "user", "first"), (2, 4, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth): r for r in tries.conversation_trie(turns).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2)]
    assert found[1, 2].n_convs == 2 and found[1, 0].saved_chars == 5
    assert tries.conversation_trie(turns.where("conv_id > 5")).count() == 0


def test_totals_of_a_forest():
    random = np.random.default_rng(4)
    parents = [-1, -1] + [int(random.integers(-1, i)) for i in range(2, 300)] + list(range(299, 600))
    values = random.integers(0, 9, len(parents)).tolist()
    expected = list(values)
    for v in range(len(parents) - 1, 0, -1):
        if parents[v] >= 0:
            expected[parents[v]] += expected[v]
    assert tries.forest_totals(parents, [values]) == [expected]
