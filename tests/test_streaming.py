"""The delivery stream reports the same counts as the batch report."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_root, duck_for
from vecrec.plans import cleaning, reference_sql
from vecrec.streaming import activity
from vecrec.streaming.deliveries import watch_deliveries


def test_stream_counts_match_batch_report(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    inbox = tmp_path / "inbox"
    spark.read.parquet(os.path.join(base, "pin_events.parquet")).coalesce(1).write.parquet(str(inbox))
    q = watch_deliveries(spark, str(inbox), str(tmp_path / "report"), str(tmp_path / "ckpt"))
    q.awaitTermination(300)
    got = spark.read.parquet(str(tmp_path / "report")).groupBy("outcome").agg(F.sum("rows").alias("rows"))
    want = cleaning.event_validation_report(spark, base)
    assert sorted((r.outcome, r.rows) for r in got.collect()) == sorted((r.outcome, r.rows) for r in want.collect())


def test_a_replayed_batch_replaces_its_own_report(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    inbox = tmp_path / "inbox"
    spark.read.parquet(os.path.join(base, "pin_events.parquet")).coalesce(1).write.parquet(str(inbox))
    report = str(tmp_path / "report")
    watch_deliveries(spark, str(inbox), report, str(tmp_path / "ckpt")).awaitTermination(300)
    first = sorted(tuple(r) for r in spark.read.parquet(report).collect())
    # A fresh checkpoint makes the stream run batch 0 again over the same files.
    watch_deliveries(spark, str(inbox), report, str(tmp_path / "ckpt2")).awaitTermination(300)
    assert sorted(tuple(r) for r in spark.read.parquet(report).collect()) == first


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_activity_of_the_whole_log(spark, size):
    base = os.path.join(data_root(), size)
    want = duck_for(base).execute(reference_sql.STREAM_PIN_ACTIVITY_SQL).df()
    want["day"] = want["day"].dt.date
    for _ in range(2):  # a second run finds nothing new
        assert_same(cleaning.stream_pin_activity(spark, base), want)


def test_activity_goes_on_after_a_stop_whatever_the_order(spark, tmp_path, monkeypatch):
    log = spark.read.parquet(os.path.join(data_root(), "odd", "pin_events.parquet"))
    parts = log.union(log.limit(50)).withColumn("part", F.pmod(F.hash("event_ts"), F.lit(3))).cache()
    inbox, folder = str(tmp_path / "inbox"), str(tmp_path / "state")
    write = activity.F.count_if
    for part in (2, 0, 1):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(inbox)
        if part == 0:  # the batch stops after its start and is run again
            monkeypatch.setattr(activity.F, "count_if", lambda *_: 1 / 0)
            with pytest.raises(Exception):
                activity.count_activity(spark, inbox, folder).awaitTermination(300)
            monkeypatch.setattr(activity.F, "count_if", write)
        activity.count_activity(spark, inbox, folder).awaitTermination(300)
    whole = str(tmp_path / "whole")
    activity.count_activity(spark, os.path.join(data_root(), "odd", "pin_events.parquet*"), whole).awaitTermination(300)
    assert sorted(map(tuple, activity.pin_activity(spark, folder).collect())) == sorted(map(tuple, activity.pin_activity(spark, whole).collect()))
