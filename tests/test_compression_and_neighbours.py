"""Compressed vectors and related pins keep their promised accuracy."""

import os

import numpy as np
import pytest

from conftest import data_root
from vecrec.operators.compression import learn_words
from vecrec.plans import index
from vecrec.sources.tables import read_embeddings, read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request):
    return os.path.join(data_root(), request.param)


def known_vectors(spark, base):
    found = {r.pin_id: r.embedding for r in read_embeddings(spark, base, "pin_embeddings").collect()}
    return {i: np.array(v, dtype=float) for i, v in found.items() if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()}


def test_codes_decode_with_little_error(spark, base):
    vectors, rows = known_vectors(spark, base), index.compress_embeddings(spark, base).collect()
    assert sorted(r.pin_id for r in rows) == sorted(vectors) and all(len(r.code) == 32 for r in rows)
    error = sum(((vectors[r.pin_id] - r.decoded) ** 2).sum() for r in rows)
    assert error <= 0.015 * sum((v**2).sum() for v in vectors.values())
    meaning = {}
    for r in rows:
        for n, byte in enumerate(r.code):
            pair = tuple(r.decoded[2 * n : 2 * n + 2])
            assert meaning.setdefault((n, byte), pair) == pair


def test_few_distinct_points_are_kept_exactly():
    points = np.array([[0.0, 0.0], [1.0, 2.0], [0.0, 0.0], [1.0, -2.0]])
    assert sorted(map(tuple, learn_words(points))) == sorted({tuple(p) for p in points})
    assert len(learn_words(np.random.default_rng(1).normal(size=(5000, 2)))) == 256


def test_related_pins_are_nearly_the_true_ones(spark, base):
    catalogue = {r.pin_id for r in read_table(spark, base, "pins").select("pin_id").collect()}
    vectors = {i: v / np.linalg.norm(v) for i, v in known_vectors(spark, base).items() if i in catalogue and v.any()}
    ids = np.array(sorted(vectors))
    cosines = np.stack([vectors[i] for i in ids])
    cosines = cosines @ cosines.T
    np.fill_diagonal(cosines, -2)
    k = min(20, len(ids) - 1)
    lowest = dict(zip(ids.tolist(), np.sort(cosines, axis=1)[:, -k]))
    place, lists = {i: n for n, i in enumerate(ids.tolist())}, {}
    for r in index.related_pins(spark, base).orderBy("pin_id", "rank").collect():
        assert r.score == pytest.approx(cosines[place[r.pin_id], place[r.related_pin_id]], abs=1e-9)
        lists.setdefault(r.pin_id, []).append((r["rank"], r.related_pin_id, r.score))
    assert sorted(lists) == ids.tolist()
    for rows in lists.values():
        assert [n for n, _, _ in rows] == list(range(1, k + 1)) and len({i for _, i, _ in rows}) == k
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
    assert np.mean([s >= lowest[i] - 1e-6 for i, rows in lists.items() for _, _, s in rows]) >= 0.95
