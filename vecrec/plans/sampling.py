"""Affinity ranking and weighted sampling of catalogue pins per pinner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.operators import sampling as ops
from vecrec.sources.tables import gather, interest_columns, label_columns, read_table, vocabulary

AFFINITY_TOP = 50
DRAWS = 200


def _vectors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    vocab = vocabulary(spark, base)
    pinners = read_table(spark, base, "pinners")
    pins = read_table(spark, base, "pins")
    users = pinners.select(
        "pinner_id", F.transform(gather(pinners, interest_columns(vocab), "double"), lambda x: F.coalesce(x, F.lit(0.0))).alias("interests")
    )
    items = pins.select(
        "pin_id", F.transform(gather(pins, label_columns(vocab), "double"), lambda x: F.coalesce(x, F.lit(0.0))).alias("labels")
    )
    return users, items


def affinity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The 50 most probable catalogue pins per pinner under interests times soft labels."""
    users, items = _vectors(spark, base)
    return ops.affinity_topk(users, items, AFFINITY_TOP)


def weighted_sample(spark: SparkSession, base: str) -> DataFrame:
    """200 repeatable draws per pinner of a pin, in proportion to its affinity."""
    users, items = _vectors(spark, base)
    return ops.weighted_draws(users, items, DRAWS)
