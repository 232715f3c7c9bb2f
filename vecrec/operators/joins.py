"""Lookup joins that stay balanced when one key carries a large share of rows.

A lookup join attaches the one row a dimension table holds for each key of a
fact table (a pin's feature vector to every interaction with that pin).  A
plain shuffle join sends all fact rows of a key to one task, so a viral pin
with a third of the log would be joined by a single task.  Here the keys are
counted first (one aggregate over the key column, combined map-side), keys
with at least ``hot_rows`` fact rows get ``ceil(rows / hot_rows)`` salt
buckets, fact rows of such a key are spread over the buckets by a hash of
the row, and the key's dimension row is repeated once per bucket.  No task
then joins more than about ``hot_rows`` fact rows of one key, and there is
still one shuffle of the fact side.

The hot-key table is broadcast.  Its size is bounded by construction: a hot
key also has at least the mean number of rows of a shuffle task, so there are
no more hot keys than shuffle tasks, and every one of them is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fact rows of one key that one join task is meant to hold.
HOT_ROWS = 250_000
# Tasks that groups are dealt out to at most.
MOST_TASKS = 10_000
# Tasks for each group whose work is large; groups are dealt by a hash, which puts several into one of few tasks.
TASKS_PER_GROUP = 8


def hot_keys(fact: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys with at least ``hot_rows`` fact rows and the mean rows of a task, and their bucket counts: ``(key, _buckets)``.

    A null key never matches in a join, so it is never hot.
    """
    counts = (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_task = F.greatest(F.lit(float(hot_rows)), counts.agg(F.sum("_n") / F.lit(tasks)).scalar())
    return counts.withColumn("_limit", per_task).filter("_n >= _limit").select(key, F.ceil(F.col("_n") / F.col("_limit")).cast("int").alias("_buckets"))


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot_rows: int = HOT_ROWS,
    salt_cols: list[str] | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` for a ``dim`` with at most one row per key, salted on hot keys.

    ``how`` is ``inner`` or ``left``.  Fact rows with a null key never match
    and, for a left join, keep null dimension columns.  A hot key's rows are
    spread by a hash of ``salt_cols`` (all fact columns by default), which
    should tell the rows of one key apart.  ``hot`` passes a hot-key table
    counted once upstream (for example on a fact table before a filtering
    join), so a chain of lookups does not recount keys on joined rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"lookup_join supports inner and left joins, not {how}")
    hot = F.broadcast(hot if hot is not None else hot_keys(fact, key, hot_rows))
    salt_of = F.xxhash64(*[F.col(c) for c in (salt_cols or fact.columns)])
    salted_fact = (
        fact.join(hot, key, "left")
        .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(F.pmod(salt_of, F.col("_buckets"))))
        .drop("_buckets")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .drop("_buckets")
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def cogroup_in_arrow(left: DataFrame, right: DataFrame, keys: list[str], fn, schema, groups: int | None = None) -> DataFrame:
    """``left`` and ``right`` cogrouped on ``keys`` and passed to ``fn(left_table, right_table)``.

    With ``groups``, their number, the groups are dealt out to ``TASKS_PER_GROUP``
    times as many tasks, so that few share one: where a group's work far
    exceeds its bytes, the session's partitions, which go by bytes, would
    pile up hours of it in one task.  Tasks without a group end at once.

    Unlike a join, a cogroup inserts no casts: each side is hash-partitioned
    by its own key columns, and an int and a long of equal value hash to
    different partitions, so matching groups would silently miss each other
    once a shuffle has more than one partition.  Keys are therefore cast to
    one type (bigint) on both sides first.
    """

    def keyed(df: DataFrame) -> DataFrame:
        cast = df.select(*[F.col(c).cast("bigint").alias(c) if c in keys else F.col(c) for c in df.columns])
        return cast if groups is None else cast.repartition(min(TASKS_PER_GROUP * groups, MOST_TASKS), *keys)

    return keyed(left).groupBy(*keys).cogroup(keyed(right).groupBy(*keys)).applyInArrow(fn, schema)
