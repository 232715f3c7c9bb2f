"""Hard negatives against a comparison of all pairs, and packed products against plain ones."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.llm import hard_negatives
from vecrec.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, anchor_id string"


def brute(rows):
    known = {}
    for i, v, label, *_ in rows:
        if None in (i, v, label) or any(x is None or not math.isfinite(x) for x in v):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in v]
        known[i] = min(known.get(i, (label, whole)), (label, whole))
    out = []
    for a, (label, v) in known.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a and len(w) == len(v))
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out += [(a, p, k + 1, n, -ps, -ns) for k, (ns, n, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("block", [1000, 40])
def test_equals_all_pairs(spark, monkeypatch, block):
    for name in ("ANCHOR_BLOCK", "ROW_BLOCK", "SMALL_BLOCK"):
        monkeypatch.setattr(hard_negatives, name, block)
    monkeypatch.setattr(hard_negatives, "MAX_SCORES", 500)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in rng.sample(range(5000), 400):
        label = rng.randrange(4)
        rows.append((i, [c + rng.gauss(0, 0.2) for c in centres[label if rng.random() < 0.7 else rng.randrange(4)]], label, 1.0, "x"))
    rows += [(6000 + k, rows[0][1], rows[0][2] if k % 3 else 9, 1.0, "x") for k in range(60)]  # copies of one vector
    rows += [rows[5], (rows[6][0], rows[7][1], rows[7][2], 1.0, "x")]  # a repeated row and a repeated id
    odd = [None, float("nan"), float("inf")]
    rows += [(7000 + 10 * k, [x] + [0.1] * 11, 1, 1.0, "x") for k, x in enumerate(odd)]
    rows += [(None, [0.1] * 12, 1, 1.0, "x"), (7100, None, 1, 1.0, "x"), (7110, [0.1] * 12, None, 1.0, "x"), (7120, [0.5, 0.5], 1, 1.0, "x"), (7130, [0.5, 0.4], 1, 1.0, "x"), (7131, [0.4, 0.3], 2, 1.0, "x"), (7140, [], 1, 1.0, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = brute(rows)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 3, 300, 40_000, 10**7, 10**9])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, r = (rng.integers(-size, size + 1, (n, 20)) for n in (7, 31))
    assert (packed_scores(a.astype(float), r.astype(float)) == a.astype(object) @ r.astype(object).T).all()
