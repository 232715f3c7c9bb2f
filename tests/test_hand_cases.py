"""Small hand-built cases with known answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.functions.contrastive import hard_negatives, info_nce, margin_violations
from vecrec.functions.numeric import erf, gelu
from vecrec.functions.vectors import with_normalized
from vecrec.operators import features, interactions
from vecrec.operators.search import category_centroids, exact_topk, ivf_search, assign_cells


def test_cleaning_and_split(spark):
    # Made-up events: (user, item, type, ts), each outcome annotated.
    rows = [
        (1, 1, 10, "save", 100),
        (2, 1, 10, "click", 900),  # weaker, though later
        (3, 1, 11, "click", 200),
        (4, 1, 11, "hide", 800),  # does not cancel the click
        (5, 1, 12, "close_up", 150),  # equal weight, earlier
        (6, 1, 12, "close_up", 300),
        (7, 2, 10, "click", 100),
        (8, 3, 10, "save", 500),  # equal time, lower item id
        (9, 3, 11, "click", 500),
        (10, 4, 13, "hide", 100),
        (11, 4, None, "save", 100),  # no item
        (12, 5, 14, "Save", 100),  # misspelt type
    ]
    ev = spark.createDataFrame(
        [(e, u, i, t, ts, None) for e, u, i, t, ts in rows],
        "event_id bigint, pinner_id bigint, pin_id bigint, interaction_type string, event_ts bigint, received_at timestamp_ntz",
    )
    got = {(r.pinner_id, r.pin_id): r.split for r in interactions.clean_interactions(ev).collect()}
    assert got == {(1, 10): "train", (1, 11): "val", (1, 12): "test", (2, 10): "test", (3, 10): "val", (3, 11): "test"}
    kept = {(r.pinner_id, r.pin_id): r.event_id for r in interactions.clean_interactions(ev).collect()}
    assert kept[(1, 12)] == 6 and kept[(1, 10)] == 1
    stats = features.user_engagement(interactions.clean_interactions(ev)).filter("pinner_id = 1").first()
    assert (stats.total_interactions, stats.total_saves, stats.total_clicks, stats.total_closeups) == (3, 1, 1, 1)
    assert stats.avg_weight == 2.0 and stats.unique_pins == 3


def test_dedupe_is_idempotent(spark):
    ev = spark.createDataFrame(
        [(1, 1, 1, "click", 5), (2, 1, 1, "click", 5), (3, 1, 1, "hide", 9), (4, 2, 1, None, 1), (5, 2, 1, "x", 2)],
        "event_id bigint, pinner_id bigint, pin_id bigint, interaction_type string, event_ts bigint",
    ).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    once = interactions.dedupe_strongest(interactions.event_weights(ev))
    again = interactions.dedupe_strongest(once.withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    assert sorted(once.collect()) == sorted(again.select(*once.columns).collect())
    got = {r.pinner_id: (r.event_id, r.weight) for r in once.collect()}
    assert got[1] == (2, 1) and got[2] == (5, None)


def test_one_batch_losses():
    u = np.array([[1, 0], [0, 1], [0.6, 0.8]])
    v = np.array([[0.8, 0.6], [0, 1], [1, 0]])
    w = np.array([3.0, 1.0, 2.0])
    s = u @ v.T
    for t, mean, weighted in ((0.01, 18.666667, 22.0), (0.07, 2.720427, 3.205376), (0.5, 0.988534, 1.076959), (1.0, 0.996814, 1.041862)):
        _, m, wl = info_nce(s, t, w)
        assert m == pytest.approx(mean, abs=1e-6) and wl == pytest.approx(weighted, abs=1e-6)
    assert margin_violations(s) == 3
    rows, ranks, cols, _ = hard_negatives(s, 0.5)
    assert list(cols) == [2, 0, 0]
    assert len(hard_negatives(s, 0.3)[0]) == 0


def test_vector_cases(spark):
    df = spark.createDataFrame([(1, [0.4, 0.2, 0.2, 0.2]), (2, [0.0, 0.0, 0.0, 0.0])], "pinner_id bigint, interests array<double>")
    got = {r.pinner_id: r.interests for r in features.sparsify(df, "interests", 2).collect()}
    assert got[1] == pytest.approx([2 / 3, 1 / 3, 0, 0]) and got[2] == [0, 0, 0, 0]
    t = spark.createDataFrame([(1, 0.0, 1), (2, 5.0, 1), (3, 10.0, 1)], "id bigint, a double, b bigint")
    sc = {r.id: (r.a, r.b) for r in features.minmax_scale(t, "id", ["a", "b"]).collect()}
    assert [round(sc[i][0], 6) for i in (1, 2, 3)] == [0, 0.5, 1.0] and all(sc[i][1] == 0 for i in sc)
    n = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None)], "pin_id bigint, embedding array<double>")
    got = {r.pin_id: r.embedding for r in with_normalized(n, "embedding").collect()}
    assert got[1] == pytest.approx([0.6, 0.8]) and got[2] == [0.0, 0.0] and got[3] is None


def test_profile_and_picks(spark):
    vocab = ["a", "b", "c"]
    p = spark.createDataFrame(
        [(1, 0.5, 0.5, 0.0, 1000, 25, 10000, None)],
        "pinner_id bigint, interest_a double, interest_b double, interest_c double, account_age_days bigint, num_boards bigint, num_pins_saved bigint, is_mobile bigint",
    )
    v = features.profile_vectors(p, vocab).first().features
    assert v[-4:] == [0.5, 0.5, 2.0, 0.0] and len(v) == 13
    picks = spark.createDataFrame(
        [(1, [("a", 0.2), ("c", 0.6)]), (2, []), (3, None), (4, [("A", 1.0), ("b", 1.0)])],
        "request_id bigint, picks array<struct<category:string,weight:double>>",
    )
    got = {r.request_id: r.features for r in features.custom_interest_vectors(picks, vocab).collect()}
    assert got[1][:3] == pytest.approx([0.25, 0, 0.75]) and got[1][3:] == [0.0] * 10
    assert got[2] == [0.0] * 13 and got[3] == [0.0] * 13
    assert got[4][:3] == pytest.approx([0, 0.5, 0])


def test_top_interests_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, [0.995, 0.005])], "pinner_id bigint, interests array<double>")
    rows = features.top_entries(df, "pinner_id", "interests", ["x", "y"]).collect()
    assert [(r.position, r.category) for r in rows] == [(1, "x")]


def test_exact_and_ivf_hand_case(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "pinner_id bigint, embedding array<float>")
    items = spark.createDataFrame([(7, [0.6, 0.8]), (3, [0.6, -0.8]), (900, [1.0, 0.0])], "pin_id bigint, embedding array<float>")
    top = [(r.rank, r.pin_id) for r in exact_topk(q, items, 2, qid="pinner_id", iid="pin_id").orderBy("rank").collect()]
    assert top == [(1, 900), (2, 3)]
    cents = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "cell_id bigint, centroid array<double>")
    post = assign_cells(items, cents)
    got = [(r.rank, r.pin_id) for r in ivf_search(q, post, cents, 1, 3, qid="pinner_id").orderBy("rank").collect()]
    assert got == [(1, 900), (2, 3)]


def test_erf_and_gelu():
    xs = np.linspace(-7, 7, 4001)
    assert np.max(np.abs(erf(xs) - np.array([math.erf(x) for x in xs]))) < 1e-14
    assert gelu(np.array([-1.0, 1.0, 2.0])) == pytest.approx([-0.158655, 0.841345, 1.954500], abs=1e-6)


def test_category_centroids_skip_zero_vectors(spark):
    emb = spark.createDataFrame([(1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [0.0, 3.0])], "pin_id bigint, embedding array<float>")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "pin_id bigint, cell_id bigint")
    cells = spark.createDataFrame([(0,), (1,), (2,)], "cell_id bigint")
    got = {r.cell_id: r.centroid for r in category_centroids(emb, labels, cells).collect()}
    assert got == {0: [1.0, 0.0], 1: [0.0, 1.0]}


def test_scratch_root_needs_shared_storage_off_a_local_master():
    from types import SimpleNamespace

    from vecrec.session import scratch_root

    # A stand-in session: a cluster master with no checkpoint folder configured.
    conf = SimpleNamespace(get=lambda key, default=None: default)
    sc = SimpleNamespace(master="yarn", getConf=lambda: conf, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=sc))
