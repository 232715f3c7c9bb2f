"""Jobs over mini-batches: batch assignment and in-batch contrastive diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.operators import batches as ops
from vecrec.operators import encoder
from vecrec.operators.joins import hot_keys, lookup_join
from vecrec.plans.cleaning import interactions
from vecrec.session import output_dir
from vecrec.sources import stores
from vecrec.sources.tables import read_embeddings, read_table, table_path


def assign_batches(spark: SparkSession, base: str) -> DataFrame:
    """Train pairs in three reshuffled epochs and val/test in key order, cut into batches of 256."""
    return ops.assign_batches(interactions(spark, base))


def _stand_in_batches(spark: SparkSession, base: str) -> DataFrame:
    """Train pairs with both upstream embeddings, in key order, cut into batches, with vectors.

    The numbered batches are written once per input set, so the three
    diagnostics below share one ordering pass.
    """
    users = read_embeddings(spark, base, "pinner_embeddings").filter(F.col("embedding").isNotNull())
    items = read_embeddings(spark, base, "pin_embeddings").filter(F.col("embedding").isNotNull())
    path = output_dir(
        spark, "stand_in_batches", *[table_path(base, n) for n in ("pin_events", "pinner_embeddings", "pin_embeddings")]
    )
    if not stores.exists(path):
        train = interactions(spark, base, ["train"]).select("pinner_id", "pin_id", "weight")
        # Keep pairs whose pinner and pin both have an embedding.  The stores
        # hold one row per id, so a salted inner lookup of the id alone is the
        # semi-join, with a viral pin's rows spread over many tasks.
        pair = ["pinner_id", "pin_id"]
        hot_pins = hot_keys(train, "pin_id")
        train = lookup_join(train, users.select("pinner_id"), "pinner_id", salt_cols=pair)
        train = lookup_join(train, items.select("pin_id"), "pin_id", salt_cols=pair, hot=hot_pins)
        ops.ordered_batches(train).write.mode("overwrite").parquet(path)
    return ops.with_embeddings(spark.read.parquet(path), users, items)


def _temperature(spark: SparkSession, base: str) -> float:
    return encoder.temperature(encoder.tensors(read_table(spark, base, "tower_params").filter(F.col("tower") == "model")))


def contrastive_loss(spark: SparkSession, base: str) -> DataFrame:
    """In-batch InfoNCE loss per batch, plain and weighted, at the checkpoint's temperature."""
    return ops.contrastive_loss(_stand_in_batches(spark, base), _temperature(spark, base))


def hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """For each training pair, the 30% most similar other pins of its batch."""
    return ops.hard_negatives(_stand_in_batches(spark, base))


def margin_violations(spark: SparkSession, base: str) -> DataFrame:
    """In-batch negatives scoring above the positive, per batch and in total."""
    return ops.margin_violations(_stand_in_batches(spark, base))
