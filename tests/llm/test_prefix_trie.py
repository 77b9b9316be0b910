import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfscope.llm import prefix_trie
from shelfscope.llm.tables import prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_nodes(conversations):
    """The nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(WORD.findall(node[-1][1]))
            for counts, n in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                counts[node[:-1]] += n
    ends = {node: ",".join(str(c) for c in found if len(conversations[c]) == len(node)) for node, found in members.items()}
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def found_nodes(turns, conversations=None):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_nodes(turns, conversations).collect())


@pytest.mark.parametrize("per_shard", [1_000_000, 1])
def test_nodes(spark, monkeypatch, per_shard):
    prepare(spark)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", per_shard)
    # Made up for the test: two equal conversations longer than a batch, shared beginnings and turns that differ in role only.
    long = [("user", f"turn {k % 7}") for k in range(2500)]
    made = {1: long, 2: long[:1200], 3: long, 4: [("user", "turn 0"), ("tool", "turn 1")], 5: [("tool", "a b")], 6: [], 8: long[:1], 9: [("tool", "a b")]}
    rows = [(c, k, *turn, 0) for c, turns in made.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth long")
    assert found_nodes(turns, spark.createDataFrame([(c,) for c in made], "conv_id long")) == plain_nodes(made)


def test_odd_rows(spark):
    prepare(spark)
    # Made up for the test: null turns come first, null roles and texts are empty, a repeated row is a turn of its own.
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 3, "user", "b"), (2, 3, "user", "b"), (3, 0, "user", None), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert found_nodes(turns) == plain_nodes({1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("user", "")]})
    assert found_nodes(turns.limit(0)) == []


def test_slots_are_dense_and_tell_unknown_digests():
    a, b = np.random.default_rng(1).integers(-2**63, 2**63 - 1, (2, 5000))
    table = prefix_trie.PerfectHash(a[:4000], b[:4000])
    assert sorted(table.slots(a[:4000], b[:4000])) == [*range(4000)]
    assert (table.slots(a[4000:], b[4000:]) == -1).all()
    assert (table.slots(a[:4000], b[1:4001]) == -1).all()
