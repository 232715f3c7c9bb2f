"""Removal of repeated strings against a direct search of all strings."""

import hashlib
import random

from made_documents import docs_of
from vecrec.llm.substrings import LENGTH, remove_repeats


def brute(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for s in range(len(t) - LENGTH + 1 if i is not None else 0):
            key = t[s : s + LENGTH]
            first[key] = min(i, first.get(key, i))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for s in range(len(t) - LENGTH + 1 if i is not None else 0):
            if first[t[s : s + LENGTH]] < i:
                gone[s : s + LENGTH] = [True] * LENGTH
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


def run(docs):
    return [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()]


def order(rows):
    return sorted(rows, key=str)


def test_equals_direct_search(docs_of):
    rng = random.Random(5)
    words = ["the", "of", "é", "und", "water", "stone", "a", "漢字", "x" * 70]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 150):
        text = " ".join(rng.choice([rng.choice(passages), " ".join(rng.choices(words, k=9)), str(rng.random())]) for _ in range(rng.randint(1, 8)))
        cut = rng.randint(0, 30)
        rows.append((i, text[cut:]))
    rows += [(2000, passages[0] + passages[0]), (2001, "a" * 400), (2002, "a" * 130), (2003, None), (2004, ""), (None, passages[1]), (2005, passages[2]), (2005, passages[2])]
    assert order(run(docs_of(rows))) == order(brute(rows))


def test_length_bound_and_empty_table(docs_of):
    text = "".join(chr(97 + (k * k) % 23) for k in range(90))
    rows = [(1, text), (2, "?" + text[20:69] + "!"), (3, "%" + text[20:70] + "!")]
    found = run(docs_of(rows))
    assert {r[0]: r[2] for r in found} == {1: 0, 2: 0, 3: 50}
    assert run(docs_of([])) == []
