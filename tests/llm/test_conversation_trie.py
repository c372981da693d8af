"""Prefix tries against a dictionary of all prefixes; the chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns() -> list[tuple]:
    draw, rows = random.Random(2), []
    for conv in range(200):
        for turn in range(draw.choice([1, 2, 3, 3, 6])):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], f"text {draw.randrange(1 + turn * turn)}", "x"))
    rows += [(300, t, "user", f"long {t}", "x") for t in range(500)] + [(301, t, "user", f"long {t}", "x") for t in range(400)]
    rows += [(400 + k, 0, "user", "text 0", "x") for k in range(300)]
    return rows + [(-7, None, None, None, "x"), (-7, 1, "user", "é" * 2000, "x"), (-7, 1, "user", "é" * 2000, "x"),
                   (800, 0, "b", "same turn", "x"), (800, 0, "a", "same turn", "x"), (None, 0, "user", "lost", "x")]


def expected(rows: list[tuple], turnless: list[int]) -> Counter:
    conversations = {c: [] for c in turnless}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            conversations.setdefault(conv, []).append((role or "", text or ""))
    members, children = defaultdict(list), Counter()
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return Counter(
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in own if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items())


@pytest.mark.parametrize("trie_turns", [trie.TRIE_TURNS, 40])
def test_nodes_equal_all_prefixes(spark, trie_turns):
    rows, turnless = made_up_turns(), [900, 901]
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(c,) for c in [*turnless, 300]], "conv_id long")
    got = Counter(tuple(r) for r in trie.prefix_trie(turns, every, trie_turns).collect())
    assert got == expected(rows, turnless)


def test_no_conversations_have_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_arrays_lead_only_to_children_that_were_added():
    draw = np.random.default_rng(4)
    paths = sorted({tuple(draw.integers(0, 50, draw.integers(1, 5)).tolist()) for _ in range(2000)})
    length = np.array([len(p) for p in paths])
    made = trie.build(np.concatenate(paths), np.cumsum(length) - length, length)
    reached = {(): 0}
    for path in paths:
        for depth in range(1, len(path) + 1):
            reached[path[:depth]] = int(made.step(np.array([reached[path[:depth - 1]]]), np.array([path[depth - 1]]))[0])
    assert min(reached.values()) == 0 and len(set(reached.values())) == len(reached) == (made.check >= 0).sum()
    for path, node in reached.items():
        found = made.step(np.full(50, node), np.arange(50))
        assert {t for t in range(50) if found[t] > 0} == {p[-1] for p in reached if p and p[:-1] == path}
