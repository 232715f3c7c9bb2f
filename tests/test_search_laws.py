"""Laws of the search kernels: partition independence, ties, IVF against exact."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.functions import kernels
from vecrec.functions.kernels import score_block, topk_per_row
from vecrec.operators.search import assign_cells, exact_topk, ivf_search


def brute(q, p, ids, k):
    out = {}
    for i, row in enumerate(q):
        s = p @ row
        order = sorted(range(len(ids)), key=lambda j: (-s[j], ids[j]))[:k]
        out[i] = [(ids[j], s[j]) for j in order]
    return out


def test_topk_per_row_breaks_ties_by_column():
    v = np.array([[1.0, 2.0, 2.0, 2.0, 0.5], [0.0, 0.0, 0.0, 0.0, 0.0]])
    r, c, s, k = topk_per_row(v, 2)
    assert list(zip(r, c)) == [(0, 1), (0, 2), (1, 0), (1, 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    # Small integers keep every inner product exact, so ties are real ties.
    q = rng.integers(-3, 4, size=(37, 8)).astype(float)
    p = rng.integers(-3, 4, size=(211, 8)).astype(float)
    p[5] = p[9]  # identical vectors tie exactly
    p[17] = 0.0
    ids = list(rng.permutation(10_000)[:211])
    qdf = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(q)], "pinner_id bigint, embedding array<double>")
    pdf = spark.createDataFrame([(int(i), [float(x) for x in row]) for i, row in zip(ids, p)], "pin_id bigint, embedding array<double>")
    return q, p, ids, qdf, pdf


@pytest.mark.parametrize("blocks", [dict(), dict(query_block_rows=5, item_block_rows=23)])
def test_exact_topk_matches_brute_force(vectors, blocks, no_coalescing):
    q, p, ids, qdf, pdf = vectors
    got = exact_topk(qdf.repartition(3), pdf.repartition(7), 10, qid="pinner_id", iid="pin_id", **blocks).collect()
    want = brute(q, p, ids, 10)
    by = {}
    for r in got:
        by.setdefault(r.pinner_id, []).append((r.rank, r.pin_id, r.score))
    for i, rows in by.items():
        rows.sort()
        assert [x[1] for x in rows] == [x[0] for x in want[i]]
        assert [x[0] for x in rows] == list(range(1, 11))
        assert np.allclose([x[2] for x in rows], [x[1] for x in want[i]])
    assert set(by) == set(range(len(q)))


def test_ivf_with_all_cells_equals_exact(vectors, spark, no_coalescing):
    q, p, ids, qdf, pdf = vectors
    cents = spark.createDataFrame(
        [(c, [float(x) for x in v / np.linalg.norm(v)]) for c, v in enumerate(p[[1, 50, 90, 150]])],
        "cell_id bigint, centroid array<double>",
    )
    post = assign_cells(pdf, cents)
    assert post.count() == pdf.count()
    full = ivf_search(qdf, post, cents, 4, 10, qid="pinner_id", item_block_rows=17)
    exact = exact_topk(qdf, pdf, 10, qid="pinner_id", iid="pin_id")
    assert sorted((r.pinner_id, r.rank, r.pin_id) for r in full.collect()) == sorted(
        (r.pinner_id, r.rank, r.pin_id) for r in exact.collect()
    )
    few = ivf_search(qdf, post, cents, 1, 10, qid="pinner_id")
    assert few.groupBy("pinner_id").count().filter(F.col("count") > 10).count() == 0


def test_hashed_uniform_is_repeatable_and_spread():
    from vecrec.functions.kernels import hashed_uniform

    keys = np.arange(20000, dtype=np.int64)
    u = hashed_uniform(42, keys, np.int64(1))
    assert np.array_equal(u, hashed_uniform(42, keys[::-1], np.int64(1))[::-1])
    assert u.min() >= 0.0 and u.max() < 1.0
    assert abs(u.mean() - 0.5) < 0.01 and np.histogram(u, bins=10, range=(0, 1))[0].min() > 1800
    assert not np.array_equal(u, hashed_uniform(43, keys, np.int64(1)))


def test_draw_categories_follow_mass_and_skip_empty():
    from vecrec.functions.kernels import draw_categories, hashed_uniform

    mass = np.array([[0.0, 2.0, 0.0, 1.0, 1.0, 0.0], [0.0, 0.0, 0.0, 0.0, 0.0, 5.0]])
    u = hashed_uniform(7, np.arange(2)[:, None], np.arange(40000)[None, :])
    cats = draw_categories(mass, u)
    assert set(np.unique(cats[0])) == {1, 3, 4} and set(np.unique(cats[1])) == {5}
    share = np.bincount(cats[0], minlength=6) / cats.shape[1]
    assert np.allclose(share[[1, 3, 4]], [0.5, 0.25, 0.25], atol=0.01)


def test_overlap_counts_queries_that_miss_the_exact_list(spark):
    from vecrec.plans.index import overlap_by_nprobe

    centroids = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "cell_id bigint, centroid array<double>")
    postings = spark.createDataFrame([(0, 10, [0.1, 0.0]), (1, 11, [0.0, 1.0])], "cell_id bigint, pin_id bigint, embedding array<double>")
    # Query 1 probes cell 0 first but its best pin sits in cell 1; query 2 finds its best pin in cell 0.
    queries = spark.createDataFrame([(1, [0.8, 0.6]), (2, [1.0, 0.0])], "pinner_id bigint, embedding array<double>")
    rows = {r.nprobe: r for r in overlap_by_nprobe(queries, postings, centroids, (1,), 1, "pinner_id").collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].overlap == pytest.approx(0.5) and rows[2].overlap == pytest.approx(1.0)
    assert rows[1].probed_share == pytest.approx(0.5) and rows[2].probed_share == pytest.approx(1.0)


@pytest.fixture
def no_coalescing(spark):
    """Keep every shuffle partition, as a cluster-sized input would, so co-location bugs show."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def test_blocked_search_matches_brute_force_across_partitions(spark, no_coalescing):
    rng = np.random.default_rng(5)
    q, p = rng.normal(size=(300, 8)), rng.normal(size=(700, 8))
    qs = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(q)], "qid bigint, embedding array<double>")
    ps = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(p)], "iid bigint, embedding array<double>")
    got = exact_topk(qs, ps, 5, qid="qid", iid="iid", item_block_rows=100, min_tasks=16).toPandas()
    assert len(got) == 300 * 5
    want = np.argsort(-(q @ p.T), axis=1, kind="stable")[:, :5]
    got = got.sort_values(["qid", "rank"])
    assert np.array_equal(got.iid.to_numpy().reshape(300, 5), want)


@pytest.mark.parametrize("options", [{}, {"positive_only": True}, {"positive_only": True, "floor": 2.5}, {"barred": True}])
def test_best_scores_equal_a_full_ranking(options):
    rng = np.random.default_rng(5)
    for low in (0, -3):  # small whole numbers give many ties
        q, p = rng.integers(low, 4, (40, 6)).astype(float), rng.integers(low, 4, (5000, 6)).astype(float)
        scores = q @ p.T
        allowed = scores > 0 if "positive_only" in options else np.ones(scores.shape, dtype=bool)
        barred = None
        if "barred" in options:
            barred = np.nonzero(rng.random(scores.shape) < 0.4)
            allowed[barred] = False
        ranked = np.maximum(scores, options.get("floor", -np.inf))
        rows, cols, found, _, mass = score_block(q, p, 7, **(options | ({"barred": barred} if barred else {})))
        for k in range(len(q)):
            want = [c for c in np.lexsort((np.arange(5000), -ranked[k])) if allowed[k, c]][:7]
            assert list(cols[rows == k]) == want and np.array_equal(found[rows == k], scores[k, want])
        if "floor" in options:
            assert np.allclose(mass, ranked.sum(axis=1), rtol=1e-12)


def test_few_scores_of_a_large_catalogue_need_double_precision(monkeypatch):
    looked_at = []
    einsum = np.einsum
    monkeypatch.setattr(kernels.np, "einsum", lambda how, a, b: looked_at.append(len(a)) or einsum(how, a, b))
    rng = np.random.default_rng(6)
    score_block(rng.normal(size=(64, 32)), rng.normal(size=(60_000, 32)), 10)
    assert 0 < sum(looked_at) < 64 * 60_000 / 100


def test_a_zero_query_does_not_need_double_precision_for_all(monkeypatch):
    looked_at = []
    einsum = np.einsum
    monkeypatch.setattr(kernels.np, "einsum", lambda how, a, b: looked_at.append(len(a)) or einsum(how, a, b))
    rng = np.random.default_rng(6)
    q, p = rng.normal(size=(64, 32)).astype(np.float32), rng.normal(size=(60_000, 32)).astype(np.float32)
    q[5] = 0
    rows, cols, found, _, _ = score_block(q, p, 10)
    assert 0 < sum(looked_at) < 4000
    assert list(cols[rows == 5]) == list(range(10)) and not found[rows == 5].any()
    scores = q.astype(float) @ p.astype(float).T
    assert np.array_equal(cols.reshape(64, 10), np.argsort(-scores, axis=1, kind="stable")[:, :10])


def test_scores_beyond_single_precision_are_ranked():
    q, p = np.array([[1e30, 0.0]]), np.array([[1e20, 0.0], [3e20, 1.0], [2e20, 0.0]])
    assert list(score_block(q, p, 2)[1]) == [1, 2]
