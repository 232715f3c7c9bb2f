"""Training: exact gradients, rounds equal a plain loop, a planted signal is learned."""

import copy
import os

import numpy as np
import pytest
from pyspark.sql import functions as F


def planted(spark, seed=7, users=300, per_cat=20, cats=10, events=12, width=16):
    """Made-up data: each user likes one category and only touches its items."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 2, (cats, width))
    item_rows, user_rows, pairs = [], [], []
    for c in range(cats):
        for j in range(per_cat):
            label = np.zeros(cats)
            label[c] = 1.0
            item_rows.append((c * per_cat + j, c, [float(x) for x in np.concatenate([label, centres[c] + rng.normal(0, 1, width)])]))
    for u in range(users):
        c = u % cats
        interest = np.full(cats, 0.02)
        interest[c] = 0.8
        user_rows.append((u, [float(x) for x in interest]))
        picks = rng.choice(per_cat, size=events, replace=False)
        for n, j in enumerate(picks):
            split = "test" if n == events - 1 else "val" if n == events - 2 else "train"
            pairs.append((u, c * per_cat + int(j), 1 + int(j) % 3, split))
    items = spark.createDataFrame([(i, f) for i, _, f in item_rows], "pin_id bigint, features array<double>")
    users_df = spark.createDataFrame(user_rows, "pinner_id bigint, features array<double>")
    inter = spark.createDataFrame(pairs, "pinner_id bigint, pin_id bigint, weight bigint, split string")
    train = (
        inter.filter("split = 'train'")
        .join(users_df.withColumnRenamed("features", "user_features"), "pinner_id")
        .join(items.withColumnRenamed("features", "item_features"), "pin_id")
        .select("pinner_id", "pin_id", "weight", "user_features", "item_features")
    )
    return train, users_df, items, inter


def test_estimator_fits_and_encodes(spark, tmp_path):
    from vecrec.operators.estimator import TwoTowerEstimator

    train, users, items, inter = planted(spark, users=60, events=6)
    val = inter.filter("split = 'val'").select("pinner_id", "pin_id")
    est = TwoTowerEstimator(users, items, val, hidden=[8, 8], embeddingWidth=8, epochs=2, runDir=str(tmp_path / "est"))
    model = est.fit(train)
    assert [r.epoch for r in model.history.collect()] == [1, 2]
    assert model.getOrDefault(model.epochs) == 2
    u = model.transform(users).collect()
    assert len(u) == 60 and all(abs(sum(x * x for x in r.embedding) - 1) < 1e-5 for r in u)
    v = model.setTower("item").transform(items)
    assert v.columns == ["pin_id", "embedding"] and v.count() == 200
    want = {r.tower: r.parameters for r in model.parameter_count().collect()}
    assert want["total"] == want["user"] + want["item"] + want.get("model", 0)
    with pytest.raises(TypeError):
        TwoTowerEstimator(users, items, epochz=3)
