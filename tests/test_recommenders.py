"""Recommendation jobs against plain NumPy and pandas over the same tables."""

import math
import os

import numpy as np
import pytest

from conftest import data_root
from vecrec.operators import encoder
from vecrec.plans import cleaning, features, model
from vecrec.sources.tables import read_table


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def forward(x, tower):
    """A tower written out step by step: linear, layer norm, exact GELU, then unit length."""
    names = sorted({int(name.split(".")[1]) for name in tower})
    for i in names:
        w, b = tower[f"net.{i}.weight"], tower[f"net.{i}.bias"]
        if w.ndim == 2:
            x = x @ w.T + b
        else:
            x = (x - x.mean(axis=1, keepdims=True)) / np.sqrt(x.var(axis=1, keepdims=True) + 1e-5) * w + b
            x = x * 0.5 * (1 + np.vectorize(math.erf)(x / math.sqrt(2)))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def matrix(table, key, column):
    rows = table.toPandas().sort_values(key)
    return rows[key].to_numpy(), np.stack(rows[column].map(np.asarray))


def best(queries, items, ids, k=20):
    scores = queries @ items.T
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
    return ids[order], np.take_along_axis(scores, order, axis=1)


def listed(found):
    rows = found.toPandas().sort_values(["pinner_id", "rank"])
    assert rows.groupby("pinner_id")["rank"].apply(list).map(lambda r: r == list(range(1, 21))).all()
    return rows.pinner_id.unique(), rows.pin_id.to_numpy().reshape(-1, 20), rows.score.to_numpy().reshape(-1, 20)


@pytest.mark.parametrize("job", ["pinners", "pins", "profiles"])
def test_encoders_equal_the_tower_written_out(spark, base, job):
    tensors = encoder.tensors(read_table(spark, base, "tower_params"))
    source, encode, key, tower = {
        "pinners": (features.user_vectors, model.encode_pinner_base, "pinner_id", "user"),
        "pins": (features.item_vectors, model.encode_catalogue, "pin_id", "item"),
        "profiles": (features.profile_vectors, model.serving_profile_embeddings, "pinner_id", "user"),
    }[job]
    ids, x = matrix(source(spark, base), key, "features")
    got_ids, got = matrix(encode(spark, base), key, "embedding")
    assert np.array_equal(ids, got_ids)
    assert np.allclose(got, forward(x, tensors[tower]), atol=1e-5)


@pytest.mark.parametrize("job, queries", [(model.recommend_batch, model.encode_pinner_base), (model.recommend_from_profile, model.serving_profile_embeddings)])
def test_recommendations_equal_a_full_ranking(spark, base, job, queries):
    ids, items = matrix(model.encode_catalogue(spark, base), "pin_id", "embedding")
    pinners, vectors = matrix(queries(spark, base), "pinner_id", "embedding")
    _, want = best(vectors.astype(float), items.astype(float), ids)
    got_pinners, pins, scores = listed(job(spark, base))
    assert np.array_equal(pinners, got_pinners) and np.allclose(scores, want, atol=1e-6)
    place = {i: k for k, i in enumerate(ids)}
    own = np.einsum("qd,qkd->qk", vectors, items[np.vectorize(place.get)(pins)])
    assert np.allclose(own, scores, atol=1e-6) and all(len(set(row)) == 20 for row in pins)


def test_recommenders_are_compared_on_the_same_rows(spark, base):
    found = model.compare_recommenders(spark, base).collect()
    assert len(found) == 32
    got = {(r.recommender, r.metric, r.k): r.value for r in found}
    for r in model.evaluate_checkpoint(spark, base).collect():
        assert got["batch", r.metric, r.k] == pytest.approx(r.value)

    rows = cleaning.prepare_interactions(spark, base).toPandas()
    pins = sorted(set(read_table(spark, base, "pins").toPandas().pin_id))
    engaged = rows[rows.split == "train"].pin_id.value_counts()
    popular = sorted(pins, key=lambda p: (-engaged.get(p, 0), p))[:20]
    ranks = [popular.index(p) + 1 if p in popular else math.inf for p in rows[rows.split == "test"].pin_id]
    for k in (5, 10, 20):
        assert got["popular", "recall", k] == pytest.approx(np.mean([r <= k for r in ranks]))
        assert got["popular", "ndcg", k] == pytest.approx(np.mean([1 / math.log2(r + 1) if r <= k else 0 for r in ranks]))
    assert got["popular", "mrr", 20] == pytest.approx(np.mean([1 / r for r in ranks]))
    assert got["popular", "coverage", 20] == pytest.approx(20 / len(pins))
    shown = {name: job(spark, base).toPandas().pin_id.nunique() for name, job in [("batch", model.recommend_batch), ("profile", model.recommend_from_profile), ("train_only", model.recommend_from_train_features)]}
    assert all(got[name, "coverage", 20] == pytest.approx(n / len(pins)) for name, n in shown.items())
