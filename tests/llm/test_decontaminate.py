"""Benchmark search against an alignment of every item with every text."""

import random
import re

import pytest

from made_documents import docs_of
from vecrec.llm.decontaminate import find_quotations, repetitions


def tokens(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edit(rng, words, share, vocabulary):
    words = list(words)
    for _ in range(int(share * len(words))):
        at = rng.randrange(len(words))
        change = rng.random()
        if change < 0.6:
            words[at] = rng.choice(vocabulary)
        elif change < 0.8:
            words.insert(at, rng.choice(vocabulary))
        else:
            del words[at]
    return words


def test_finds_quotations_with_edits(spark, docs_of):
    rng = random.Random(11)
    vocabulary = [f"word{k}" for k in range(150)] + ["the", "of"] * 20
    items = [(k, rng.choices(vocabulary, k=rng.randint(15, 60))) for k in range(30)]
    rows = []
    for i in range(300):
        text = rng.choices(vocabulary, k=rng.randint(1, 300))
        if i % 2:
            at = rng.randrange(len(text))
            text[at:at] = edit(rng, rng.choice(items)[1], rng.choice([0, 0, 0.05, 0.1, 0.25]), vocabulary)
        rows.append((i, " ".join(text).capitalize() + "!!"))
    rows += [(900, None), (901, ""), (902, "..."), (903, " ".join(items[0][1])), (903, " ".join(items[0][1]))]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items] + [(77, None), (78, "")], "item_id bigint, text string")
    truth = {(i, k) for i, t in rows for k, w in items if distance(w, tokens(t)) <= int(0.2 * len(w))}
    found = find_quotations(docs_of(rows), benchmark).collect()
    texts, wanted = dict(rows), dict(items)
    for r in found:
        quoted = tokens(texts[r.doc_id])[r.first_word : r.end_word]
        assert r.distance == distance(wanted[r.item_id], tokens(texts[r.doc_id])) == distance(wanted[r.item_id], quoted)
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= truth and len(pairs) >= 0.97 * len(truth) and len(truth) > 100


@pytest.mark.parametrize("crowded", ["front", "back"])
def test_crowded_edits_at_the_limit_are_found(spark, docs_of, crowded):
    rng = random.Random(5)
    vocabulary = [f"word{k}" for k in range(3000)]
    items = {k: rng.choices(vocabulary, k=rng.randint(32, 63)) for k in range(300)}
    rows = []
    for k, item in items.items():
        half, edits = len(item) // 2, len(item) // 5
        begin = 0 if crowded == "front" else len(item) - half
        changed = list(item)
        for at in sorted(rng.sample(range(begin, begin + half), edits), reverse=True):
            changed[at : at + 1] = rng.choice([["new"], [], ["new", changed[at]]])
        rows.append((k, " ".join(rng.choices(vocabulary, k=40) + changed + rng.choices(vocabulary, k=40))))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_quotations(docs_of(rows), benchmark).collect()}
    assert found <= {(k, k) for k in items} and len(found) >= 0.95 * len(items)


def test_short_items_and_empty_tables(spark, docs_of):
    benchmark = spark.createDataFrame([(1, "Exactly these words"), (2, "one")], "item_id bigint, text string")
    rows = [(1, "say exactly these, words now"), (2, "exactly those words"), (3, "one"), (4, "none")]
    assert {(r.doc_id, r.item_id) for r in find_quotations(docs_of(rows), benchmark).collect()} == {(1, 1), (3, 2)}
    assert find_quotations(docs_of([]), benchmark).count() == 0
    assert find_quotations(docs_of(rows), benchmark.limit(0)).count() == 0


def test_repetitions_reach_recall():
    n = repetitions(0.99, 0.5, 3)
    assert 1 - (1 - 0.125) ** n >= 0.99 > 1 - (1 - 0.125) ** (n - 1)
