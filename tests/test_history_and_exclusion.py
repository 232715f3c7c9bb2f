"""Totals before a moment and search without known pairs, against plain loops over made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.operators.history import earlier_totals
from vecrec.operators.search import topk_excluding


@pytest.mark.parametrize("span", [1, 10, 10_000])
def test_totals_of_strictly_earlier_rows_for_any_span(spark, span):
    rng = random.Random(4)
    rows = [(k, rng.choice([1, 1, 1, 2, 3]), rng.randint(-60, 60), rng.randint(1, 3)) for k in range(400)]
    got = earlier_totals(spark.createDataFrame(rows, "id int, pin bigint, t bigint, w bigint"), "pin", {"n": F.lit(1), "sum_w": F.col("w")}, "t", span)
    want = {(i, sum(p == q and u < t for _, q, u, _ in rows), sum(v for _, q, u, v in rows if p == q and u < t)) for i, p, t, _ in rows}
    assert {(r.id, r.n, r.sum_w) for r in got.collect()} == want


@pytest.mark.parametrize("block", [10_000, 60])
def test_known_pairs_leave_before_the_best_are_taken(spark, block):
    rng = np.random.default_rng(2)
    q, p = rng.integers(-3, 4, (30, 5)).astype(float), rng.integers(-3, 4, (500, 5)).astype(float)
    best = np.argsort(-(q @ p.T), axis=1, kind="stable")
    # The first query knows all but three items, the second the 450 best, the others some of their best.
    known = {(0, int(i)) for i in range(3, 500)} | {(1, int(i)) for i in best[1, :450]} | {(a, int(i)) for a in range(2, 30) for i in best[a, : a * 3 : 2]}
    more = [(77, 1), (5, 9999)]  # an unknown query and an unknown item
    frames = [spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(m)], f"{name} bigint, embedding array<double>") for m, name in ((q, "a"), (p, "b"))]
    pairs = spark.createDataFrame([*known, *more], "a bigint, b bigint")
    got = topk_excluding(*frames, pairs, 20, qid="a", iid="b", query_block_rows=block, item_block_rows=block)
    want = {(a, k + 1, int(i)) for a in range(30) for k, i in enumerate([i for i in best[a] if (a, i) not in known][:20])}
    assert {(r.a, r["rank"], r.b) for r in got.collect()} == want
