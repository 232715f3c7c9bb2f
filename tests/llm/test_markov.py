"""Unigram figures against a direct count, the recursions against all state paths, and learning on held-out texts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from made_documents import docs_of
from vecrec.llm.markov import Model, expected_counts, forward, score_texts
from vecrec.llm.storage import stored


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def run(docs):
    return score_texts(docs.withColumn("held_out", F.col("doc_id") % 4 == 1)).collect()


def test_base_score_and_learning(docs_of):
    rng = random.Random(9)
    languages = [[f"{p}{k}" for k in range(300)] for p in ("Ab", "éf", "xy")]
    rows = []
    for i in range(600):
        tongue = rng.choice(languages)
        rows.append((i, " ".join(tongue[min(int(rng.paretovariate(0.6)) - 1, 299)] for _ in range(rng.randint(0, 60)))))
    # The ends of the table lie in different blocks: a word learned from one must be known in the other.
    rows = [(605, "never seen here"), *rows, (601, None), (602, ""), (604, "long " * 4000), (603, "never seen")]
    counts = Counter(w for i, t in rows if i % 4 != 1 for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    found = run(docs_of(rows))
    assert len(found) == len(rows)
    texts, gain = dict(rows), 0
    for r in found:
        tokens = words(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(tokens), sum(counts[w] > 0 for w in tokens), total, r.doc_id % 4 == 1)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 100  # the states tell the languages apart


def test_no_id_and_empty_table(docs_of):
    assert run(docs_of([])) == []
    assert len(run(docs_of([(None, "a b"), (1, "a")]))) == 2


def test_recursions_equal_all_paths():
    rng = np.random.default_rng(1)
    draw = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = Model(draw(3), draw(3, 3), draw(3, 5).T)
    symbols, first, length = np.array([4, 0, 2, 1, 3, 3]), np.array([0, 4]), np.array([4, 2])
    probability, starts, moves = [], np.zeros(3), np.zeros((3, 3))
    for f, n in zip(first, length):
        weight = {}
        for path in itertools.product(range(3), repeat=int(n)):
            p = model.start[path[0]] * model.emit[symbols[f], path[0]]
            for k in range(1, n):
                p *= model.move[path[k - 1], path[k]] * model.emit[symbols[f + k], path[k]]
            weight[path] = p
        total = sum(weight.values())
        probability.append(math.log(total))
        for path, p in weight.items():
            starts[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
    assert np.allclose(forward(model, symbols, first, length)[0], probability)
    counts = expected_counts(model, symbols, first, length)
    assert np.allclose(counts[:3], starts) and np.allclose(counts[3:12], moves.ravel()) and math.isclose(counts[12:].sum(), 6)


def test_wide_rows_get_files_of_their_own(spark):
    blocks = stored(spark.range(5).coalesce(1), "blocks", rows_per_file=1)
    assert len(blocks.inputFiles()) == blocks.count() == 5
