import hashlib
import random

import pytest

from liftlens.llm import prefix_trie

TURN = "conv_id long, turn long, role string, text string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plainly(conversations):
    """All nodes of conversations given as {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = {n: m for n, m in members.items() if n[: len(node)] == node}
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(len(x) == len(n) + 1 and x[: len(n)] == n for x in below) for n in below),
                  sum((len(m) - 1) * len(n[-1][1].split()) for n, m in below.items() if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def nodes_of(spark, conversations, more=()):
    rows = [(c, n, role, text, "own column") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, *more]], "conv_id long")
    found = prefix_trie.trie(spark.createDataFrame(rows, TURN).repartition(5), ids).select(COLUMNS).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


# the narrow sketch proves next to nothing, so all beginnings take the exact way
@pytest.mark.parametrize("largest", [prefix_trie.LARGEST_SKETCH, 4])
def test_nodes_are_those_of_a_plain_tree(spark, monkeypatch, largest):
    monkeypatch.setattr(prefix_trie, "LARGEST_SKETCH", largest)
    rng = random.Random(9)
    texts = ["", "a b", "a", "the tide  is out", "ab c"]
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for c in range(150)}
    conversations |= {200 + c: [("user", "same"), ("bot", "words again")] for c in range(60)}
    conversations |= {500: [], -3: [], 600: [("user", f"long {i}") for i in range(40)]}
    conversations[601] = conversations[600][:25] + [("bot", "leaves here")]
    assert nodes_of(spark, conversations) == plainly(conversations)


def test_beginnings_that_only_seem_shared_keep_their_parents(spark, monkeypatch):
    # in narrow sketches some counters are met by chance: by a node but not its parent, and by the root
    monkeypatch.setattr(prefix_trie, "LARGEST_SKETCH", 128)
    conversations = {c: [("user", f"{c} says {i}") for i in range(6)] for c in range(10)}
    assert nodes_of(spark, conversations) == plainly(conversations)
    monkeypatch.setattr(prefix_trie, "LARGEST_SKETCH", 4)
    conversations = {5: [("user", "hello 0")], 9: [("user", "hello 37")]}
    assert nodes_of(spark, conversations) == plainly(conversations)


def test_long_conversations_and_long_lists_are_taken_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_STRETCH", 3)
    conversations = {c: [("user", f"{i} of a few") for i in range(14 - c % 3)] for c in range(20)}
    assert nodes_of(spark, conversations) == plainly(conversations)


def test_missing_values_and_no_conversations(spark):
    rows = [(1, 5, "a", "x", ""), (1, None, None, None, ""), (2, 1, "", "", ""), (None, 1, "a", "x", "")]
    found = prefix_trie.trie(spark.createDataFrame(rows, TURN)).select(COLUMNS).collect()
    assert {tuple(r) for r in found} == plainly({1: [("", ""), ("a", "x")], 2: [("", "")]})
    assert nodes_of(spark, {}) == set()
    assert nodes_of(spark, {4: [], 7: []}) == plainly({4: [], 7: []})
