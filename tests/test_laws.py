"""Laws that hold on the real tables: splits, batches, encoders, stores, IVF, sampling."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from vecrec.plans import batches, cleaning, features, index, model, reports, sampling


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_splits_are_disjoint_and_complete(spark, odd):
    pos = cleaning.positive_events(spark, odd)
    split = cleaning.temporal_split(spark, odd)
    assert split.count() == pos.count()
    assert split.select("pinner_id", "pin_id").distinct().count() == split.count()
    per = split.groupBy("pinner_id").agg(F.count_if(F.col("split") == "test").alias("t")).collect()
    assert all(r.t == 1 for r in per)


def test_assign_batches_laws(spark, odd):
    b = batches.assign_batches(spark, odd).cache()
    prep = cleaning.prepare_interactions(spark, odd)
    counts = {r.split: r["count"] for r in prep.groupBy("split").count().collect()}
    for (epoch, split), n in {(e, "train"): counts["train"] for e in (1, 2, 3)}.items():
        part = b.filter((F.col("epoch") == epoch) & (F.col("split") == split))
        assert part.count() == n and part.select("pinner_id", "pin_id").distinct().count() == n
    sizes = b.groupBy("epoch", "split", "batch_id").count()
    short = sizes.filter(F.col("count") < 256).groupBy("epoch", "split").count()
    assert short.filter(F.col("count") > 1).count() == 0
    held = b.filter(F.col("epoch") == 0).toPandas()
    for name, g in held.groupby("split"):
        g = g.sort_values(["pinner_id", "pin_id"]).reset_index(drop=True)
        assert list(g.batch_id * 256 + g.pos) == list(range(len(g)))
    e1 = b.filter("epoch = 1 AND split = 'train'").orderBy("batch_id", "pos").select("pin_id").collect()
    e2 = b.filter("epoch = 2 AND split = 'train'").orderBy("batch_id", "pos").select("pin_id").collect()
    assert e1 != e2
    again = batches.assign_batches(spark, odd).filter("epoch = 1").orderBy("batch_id", "pos").select("pin_id").collect()
    assert again == e1


def test_encodings_are_unit_and_cohort_matches_base(spark, base):
    enc = model.encode_pinner_base(spark, base)
    norms = enc.select(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("n")).toPandas()
    assert np.allclose(norms.n, 1.0, atol=1e-5)
    cohort = model.encode_cohort(spark, base).toPandas().set_index("pinner_id")
    full = enc.toPandas().set_index("pinner_id")
    for pid, row in cohort.iterrows():
        assert np.allclose(row.embedding, full.loc[pid].embedding, atol=1e-6)


def test_stores_round_trip(spark, odd):
    src = spark.read.parquet(os.path.join(odd, "pin_embeddings.parquet"))
    back = reports.embedding_store(spark, odd)
    assert sorted(map(tuple, src.collect())) == sorted(map(tuple, back.collect()))
    params = spark.read.parquet(os.path.join(odd, "tower_params.parquet")).select("param", "shape", "vals")
    stored = model.model_store(spark, odd).select("param", "shape", "vals")
    assert sorted(map(tuple, params.collect())) == sorted(map(tuple, stored.collect()))


def test_normalize_and_sparsify_are_idempotent(spark, odd):
    from vecrec.functions.vectors import with_normalized
    from vecrec.operators.features import sparsify

    once = reports.l2_normalize(spark, odd)
    twice = with_normalized(once, "embedding")
    a = {r.pin_id: r.embedding for r in once.collect()}
    b = {r.pin_id: r.embedding for r in twice.collect()}
    for k in a:
        assert (a[k] is None and b[k] is None) or np.allclose(a[k], b[k], atol=1e-12)
    s1 = features.sparsify_profile(spark, odd)
    s2 = sparsify(s1, "interests", 5)
    x = {r.pinner_id: r.interests for r in s1.collect()}
    y = {r.pinner_id: r.interests for r in s2.collect()}
    assert all(np.allclose(x[k], y[k], atol=1e-12) for k in x)


def test_overlap_rises_with_nprobe(spark, base):
    rows = sorted(index.ivf_exact_overlap(spark, base).collect(), key=lambda r: r.nprobe)
    ov = [r.overlap for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(ov, ov[1:])) and ov[-1] == pytest.approx(1.0)


def test_weighted_sample_follows_affinity(spark, odd):
    draws = sampling.weighted_sample(spark, odd).toPandas()
    users, items = sampling._vectors(spark, odd)
    u, i = users.toPandas(), items.toPandas()
    s = np.stack(u.interests.values) @ np.stack(i.labels.values).T
    s[s <= 0] = 0
    z = s.sum(axis=1)
    keep = z > 0
    assert draws.pinner_id.nunique() == keep.sum()
    assert draws.groupby("pinner_id").size().eq(200).all()
    cand = {(int(u.pinner_id[a]), int(i.pin_id[b])) for a, b in zip(*np.nonzero(s > 0))}
    assert all((int(a), int(b)) in cand for a, b in zip(draws.pinner_id, draws.pin_id))
    pins = spark.read.parquet(os.path.join(odd, "pins.parquet")).select("pin_id", "primary_category_id").toPandas()
    prim = pins.set_index("pin_id").loc[i.pin_id.values, "primary_category_id"].values
    p = s[keep] / z[keep, None]
    drawn = draws.merge(pins, on="pin_id")
    for c in np.unique(prim):
        q = p[:, prim == c].sum(axis=1)
        exp, sd = 200 * q.sum(), np.sqrt(200 * (q * (1 - q)).sum())
        got = (drawn.primary_category_id == c).sum()
        assert abs(got - exp) <= 4 * sd + 1e-9
    again = sampling.weighted_sample(spark, odd).toPandas()
    assert draws.sort_values(["pinner_id", "draw"]).pin_id.tolist() == again.sort_values(["pinner_id", "draw"]).pin_id.tolist()


def test_stored_recommendations_serve_point_lookups(spark):
    from vecrec.plans import model

    base = os.path.join(data_root(), "sf0.001")
    recs = model.recommend_batch(spark, base)
    some = recs.select("pinner_id").distinct().orderBy("pinner_id").limit(3).collect()
    for r in some:
        got = model.lookup_recommendations(spark, base, r.pinner_id).select("rank", "pin_id").collect()
        want = recs.filter(recs.pinner_id == r.pinner_id).select("rank", "pin_id").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(got) > 0
