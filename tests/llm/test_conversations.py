from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from chainmart.llm.conversations import ROOT, ZFastTrie, conversation_tree, fattest

SCHEMA = "conv_id long, turn long, role string, text string, Path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        out.append(
            (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
             sum(len(x) == len(node) + 1 for x in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
        )  # one row per beginning
    return sorted(out)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns that share beginnings."""
    rng = random.Random(7)
    out = {}
    for i in range(150):
        base = list(rng.choice(list(out.values()))) if out and rng.random() < 0.8 else []
        base = base[: rng.randrange(len(base) + 1)]
        out[rng.choice([-1, 1]) * (i * 7 + 1)] = base + [
            (rng.choice(["user", "bot", ""]), rng.choice(["", "hello  there\n", "é", "one two three"])) for _ in range(rng.randrange(4))
        ]
    long = [("user", f"step {k}") for k in range(70)]
    return out | {5000: long, 5001: long, 5002: long[:41], 5003: [*long[:66], ("user", "other")]}


def test_tree_equals_brute_force(spark, conversations):
    rows = [(c, k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows = [(c, None if k == 0 else k, *rest) for c, k, *rest in rows] + [(None, 0, "user", "no conversation", "x")]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert sorted(map(tuple, found.collect())) == brute_force(conversations)


def test_turns_with_equal_numbers_have_one_order(spark):
    rows = [(c, 1, "user", text, "") for c in (1, 2) for text in ("a", "b", "b")]
    found = conversation_tree(spark.createDataFrame(rows[:3] + rows[:2:-1], SCHEMA))
    assert sorted((r.depth, r.n_convs) for r in found.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_empty_table(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exit_nodes_are_found_by_search(conversations):
    for low in range(40):
        for high in range(low + 1, 41):
            want = max(range(low + 1, high + 1), key=lambda x: x & -x)
            assert fattest(low, high) == want
    trie = ZFastTrie()
    paths = [[ROOT, *(hash(tuple(turns[: d + 1])) for d in range(len(turns)))] for turns in conversations.values()]
    for i, path in enumerate(paths):
        trie.insert(path, [0] * len(path), i)
        for earlier in paths[: i + 1]:
            node = trie.exit_node(earlier)
            assert node.high == len(earlier) - 1 and node.path[node.high] == earlier[-1]
