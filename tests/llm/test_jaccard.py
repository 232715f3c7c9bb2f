"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from made_documents import docs_of
from vecrec.llm import jaccard
from vecrec.llm.components import connected_components
from vecrec.llm.jaccard import choose_matches, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and 100 * len(x & y) >= 80 * len(x | y):
                root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return sorted((i, len(s), least[find(k)]) for k, (i, s) in enumerate(sets))


def corpus(rng):
    vocabulary = [f"w{k}" for k in range(400)] + ["the"] * 60
    passage = rng.choices(vocabulary, k=70)
    rows, ids = [], iter(rng.sample(range(10_000), 600))
    for family in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 30, 120, 300]))
        if family % 3 == 0:
            base += passage
        for _ in range(60 if family == 0 else rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 45))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((next(ids), " ".join(words).title() if rng.random() < 0.2 else "\n".join(words)))
    return rows


def found(docs):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())


def test_equals_all_pairs(docs_of):
    rows = corpus(random.Random(3))
    rows += [(20_000, None), (20_001, ""), (20_002, "  \n"), (20_003, "one two"), (20_004, "One  two"), (20_005, "one"), (None, "one two"), (20_006, rows[0][1]), (20_006, rows[0][1])]
    assert found(docs_of(rows)) == brute(rows)


def test_pivot_rounds_lose_no_link(docs_of, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRS_PER_ENTRY", 0)
    rows = corpus(random.Random(4))
    assert found(docs_of(rows)) == brute(rows)


def test_pairs_of_small_groups_do_not_all_meet(docs_of, monkeypatch):
    rng = random.Random(6)
    rows = []
    for group in range(30):
        base = [f"g{group}w{k}" for k in range(120)]
        for copy in range(4):
            words = list(base)
            words[rng.randrange(120)] = f"new{copy}"
            rows.append((4 * group + copy, " ".join(words)))
    verified, verify = [], jaccard._verified

    def counted(pairs, sets):
        verified.append(pairs.count())
        return verify(pairs, sets)

    monkeypatch.setattr(jaccard, "_verified", counted)
    assert found(docs_of(rows)) == brute(rows)
    assert sum(verified) < 30 * 6  # all pairs of the groups
    assert verified[-1] == 0  # the pivots have connected every group


def test_empty_table(docs_of):
    assert found(docs_of([])) == []


def test_matches_grow_until_frequent_shingles_come():
    rare, frequent = np.full(12, 2), np.full(80, 5000)
    assert choose_matches(100, np.concatenate([rare, frequent])) == (2, 14)  # partners of the same size match among the rare ones
    assert choose_matches(100, np.full(100, 5000))[0] > 2
    assert choose_matches(100, np.full(79, 2)) == (0, 0)


def test_components_of_a_long_chain(spark):
    links = [(k + 1, k) for k in range(40)] + [(100, 101), (100, 102), (7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {**{k: 0 for k in range(1, 41)}, 101: 100, 102: 100}


def test_equal_texts_share_an_identity_wherever_they_stand():
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefghij", k=80)) for _ in range(50)] * 2
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(texts)], names=["doc_id", "text"])
    ids = [i for part in jaccard._screen([batch]) for i in part.column("set_id").to_pylist()]
    assert ids[:50] == ids[50:] and len(set(ids)) == 50
