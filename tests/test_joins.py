"""Salted lookup joins return exactly the rows of a plain join."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from compare import rows_of
from vecrec.operators.joins import cogroup_in_arrow, hot_keys, lookup_join


@pytest.fixture(scope="module")
def frames(spark):
    # Key 7 carries most fact rows; key 9 has no dimension row; one key is null.
    fact_rows = [(i, 7, float(i)) for i in range(40)] + [(100, 1, 1.0), (101, 2, 2.0), (102, 9, 3.0), (103, None, 4.0)]
    fact = spark.createDataFrame(fact_rows, "row_id long, pin_id long, w double")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (7, "viral")], "pin_id long, category string")
    return fact, dim


def test_hot_keys_count_buckets(frames):
    fact, _ = frames
    got = [tuple(r) for r in hot_keys(fact, "pin_id", hot_rows=8).collect()]
    assert got == [(7, 5)]


def test_every_hot_key_is_salted(spark):
    fact = spark.createDataFrame([(1,)] * 5 + [(2,)] * 9 + [(3,)] * 7 + [(4,)] * 4, "k long")
    assert {r.k: r._buckets for r in hot_keys(fact, "k", hot_rows=5).collect()} == {1: 1, 2: 2, 3: 2}


def test_no_more_hot_keys_than_tasks(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = spark.range(100 * tasks).selectExpr(f"id % {4 * tasks} AS k")
    assert hot_keys(fact, "k", hot_rows=2).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_rows", [1, 3, 8, 1000])
def test_lookup_join_equals_plain_join(frames, how, hot_rows):
    fact, dim = frames
    got = lookup_join(fact, dim, "pin_id", how, hot_rows=hot_rows)
    want = fact.join(dim, "pin_id", how)
    assert got.columns == want.columns
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_hot_key_is_spread_over_buckets(frames):
    fact, dim = frames
    hot = hot_keys(fact, "pin_id", hot_rows=8)
    salted = fact.join(F.broadcast(hot), "pin_id").select(F.pmod(F.xxhash64("row_id", "pin_id", "w"), F.col("_buckets")).alias("b"))
    sizes = [r["count"] for r in salted.groupBy("b").count().collect()]
    assert len(sizes) == 5 and max(sizes) < 40


def test_lookup_join_rejects_other_join_types(frames):
    fact, dim = frames
    with pytest.raises(ValueError):
        lookup_join(fact, dim, "pin_id", "full")


def test_null_keys_are_never_hot(spark):
    fact = spark.createDataFrame([(None,)] * 6 + [(1,)] * 2, "k long")
    assert hot_keys(fact, "k", hot_rows=2).collect()[0].k == 1
    assert hot_keys(fact, "k", hot_rows=2).count() == 1


def test_lookup_join_of_an_empty_fact(spark, frames):
    _, dim = frames
    empty = spark.createDataFrame([], "row_id long, pin_id long, w double")
    for how in ("inner", "left"):
        got = lookup_join(empty, dim, "pin_id", how, hot_rows=1)
        assert got.columns == ["pin_id", "row_id", "w", "category"] and got.count() == 0


def test_chained_lookups_with_upstream_hot_keys(spark):
    # Interactions where pin 7 and pinner 1 are hot; pinner 3 has no profile row.
    rows = [(1, 7, 1)] * 5 + [(2, 7, 2)] * 4 + [(1, 8, 3), (3, 7, 1), (2, 9, 2)]
    train = spark.createDataFrame([(u, p, w, i) for i, (u, p, w) in enumerate(rows)], "pinner_id long, pin_id long, weight long, row_id long")
    users = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "pinner_id long, user_features array<double>")
    items = spark.createDataFrame([(7, [7.0]), (8, [8.0]), (9, [9.0])], "pin_id long, item_features array<double>")
    hot_pins = hot_keys(train, "pin_id", hot_rows=3)
    with_users = lookup_join(train, users, "pinner_id", hot_rows=2, salt_cols=["row_id"])
    got = lookup_join(with_users, items, "pin_id", hot=hot_pins, salt_cols=["row_id"])
    want = train.join(users, "pinner_id").join(items, "pin_id")
    cols = ["row_id", "pinner_id", "pin_id", "weight", "user_features", "item_features"]
    assert rows_of(got.select(cols).toPandas()) == rows_of(want.select(cols).toPandas())
    assert got.count() == len(rows) - 1


def test_groups_of_much_work_rarely_share_a_task(spark):
    def where(left, right):
        return pa.table({"g": left.column("g")[:1], "task": pa.array([TaskContext.get().partitionId()], pa.int64())})

    side = spark.range(48).withColumnRenamed("id", "g")
    got = cogroup_in_arrow(side, side, ["g"], where, "g bigint, task bigint", 48).toPandas()
    assert sorted(got.g) == list(range(48))
    assert got.groupby("task").size().max() <= 2
