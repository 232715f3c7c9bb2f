"""The prefix trie against a dictionary of all prefixes.  The chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from vecrec.llm import prefix_trie
from vecrec.llm.prefix_trie import SlotTable, count_prefixes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, n_convs int"


def brute(rows, more=()):
    convs = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(set)
    path = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    for c, turns in path.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    childless = {node for node in members if len(below[node]) == 1}
    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(path[c]) == len(node))
        saved = sum((len(members[u]) - 1) * len(u[-1][1]) for u in below[node] if u)
        children = sum(len(u) == len(node) + 1 for u in below[node])
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(u in childless for u in below[node])
        out.append((min(ids), len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def chats(rng):
    rows = []
    for c in rng.sample(range(-20, 400), 150):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice(["hi", "yes", "no é"]) if rng.random() < 0.9 else f"own {c}"
            rows.append((c, turn, "user" if turn % 2 else "assistant", text, "x", 1))
    rows += [(1000 + k, turn, "user", "copied", "x", 1) for k in range(50) for turn in range(4)]
    rows += [(2000, k, None, None if k % 2 else "", "x", 1) for k in range(23)] + [(2001, None, "", "", "x", 1), (2001, 0, None, None, "x", 1), (None, 0, "user", "hi", "x", 1)]
    return rows


@pytest.mark.parametrize("band", [1024, 3])
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    rows = chats(random.Random(3))
    more = spark.createDataFrame([(5000,), (5000,), (rows[0][0],), (None,)], "conv_id bigint")
    got = sorted(map(tuple, count_prefixes(spark.createDataFrame(rows, SCHEMA), more).collect()), key=lambda r: (r[0], r[1]))
    assert got == brute(rows, more=[5000])


def test_empty_table_and_repeated_rows(spark):
    assert count_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, 0, "user", "hi", "x", 1)] * 2
    assert sorted(map(tuple, count_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()), key=lambda r: r[1]) == brute(rows)


def test_slots_are_minimal_and_confirmed():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-(2**63), 2**63 - 1, (2, 20_000))
    table = SlotTable(high[:15_000], low[:15_000])
    slots = table.slots(high, low)
    assert sorted(slots[:15_000]) == list(range(15_000)) and (slots[15_000:] == -1).all()
    assert (SlotTable(high[:0], low[:0]).slots(high, low) == -1).all()
