"""Mini-batches of training pairs and the in-batch diagnostics computed on them.

Batches are cut from one global order per (epoch, split), so every batch is
full except at most one short batch at the end; positions come from
``global_row_number``, never from a single-task window.  A batch has at most
``batch_size`` rows, so per-batch work (a ``batch_size`` squared score
matrix) runs as one bounded ``applyInArrow`` group per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecrec.functions import contrastive
from vecrec.functions.kernels import list_matrix
from vecrec.operators.joins import hot_keys, lookup_join
from vecrec.operators.ordering import global_row_number
from vecrec.session import materialize

BATCH_SIZE = 256
SHUFFLED_EPOCHS = (1, 2, 3)
HARD_NEGATIVE_RATIO = 0.3


def shuffle_key(seed: int, epoch, user: str = "pinner_id", item: str = "pin_id"):
    """A repeatable pseudo-random order key of a pair within an epoch."""
    return F.xxhash64(F.lit(seed), epoch, F.col(user), F.col(item))


def assign_batches(
    pairs: DataFrame, batch_size: int = BATCH_SIZE, epochs=SHUFFLED_EPOCHS, seed: int = 42
) -> DataFrame:
    """Train pairs reshuffled per epoch, val and test once (epoch 0) in key order, cut into batches."""
    base = pairs.select("pinner_id", "pin_id", "weight", "split")
    train = (
        base.filter(F.col("split") == "train")
        .withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
        .withColumn("_key", shuffle_key(seed, F.col("epoch")))
    )
    held = base.filter(F.col("split").isin("val", "test")).withColumn("epoch", F.lit(0)).withColumn(
        "_key", F.lit(0).cast("bigint")
    )
    numbered = global_row_number(train.unionByName(held), ["epoch", "split"], ["_key", "pinner_id", "pin_id"])
    return numbered.select(
        F.col("epoch").cast("int"),
        "split",
        F.floor(F.col("row_index") / batch_size).cast("bigint").alias("batch_id"),
        F.pmod(F.col("row_index"), F.lit(batch_size)).cast("int").alias("pos"),
        "pinner_id",
        "pin_id",
        F.col("weight").cast("bigint"),
    )


def ordered_batches(pairs: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Pairs in (pinner, pin) order cut into consecutive batches: adds batch_id and pos."""
    numbered = global_row_number(pairs, [], ["pinner_id", "pin_id"])
    return numbered.withColumn("batch_id", F.floor(F.col("row_index") / batch_size).cast("bigint")).withColumn(
        "pos", F.pmod(F.col("row_index"), F.lit(batch_size)).cast("int")
    ).drop("row_index")


def with_embeddings(batched: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Batch rows with the user vector ``u`` and item vector ``v`` of each pair.

    Both are lookups salted on hot keys, so a viral pin's rows are joined by
    many tasks; pin counts over the batch rows bound those after the first join.
    """
    salt = ["epoch", "split", "batch_id", "pos"] if "epoch" in batched.columns else ["batch_id", "pos"]
    hot_pins = hot_keys(batched, "pin_id")
    with_u = lookup_join(batched, users.select("pinner_id", F.col("embedding").alias("u")), "pinner_id", salt_cols=salt)
    return lookup_join(with_u, items.select("pin_id", F.col("embedding").alias("v")), "pin_id", salt_cols=salt, hot=hot_pins)


def _per_batch(batched: DataFrame, compute, schema: T.StructType) -> DataFrame:
    src = batched.select("batch_id", "pos", "weight", "u", "v")

    def run(tbl: pa.Table) -> pa.Table:
        order = np.argsort(tbl.column("pos").to_numpy(), kind="stable")
        tbl = tbl.take(pa.array(order))
        u = list_matrix(tbl.column("u"))
        v = list_matrix(tbl.column("v"))
        w = tbl.column("weight").to_numpy(zero_copy_only=False).astype(np.float64)
        pos = tbl.column("pos").to_numpy()
        # A matrix product may round equal columns differently; summed alike, a pin that occurs twice ties with itself.
        return compute(int(tbl.column("batch_id")[0].as_py()), pos, np.einsum("ij,kj->ik", u, v), w)

    return src.groupBy("batch_id").applyInArrow(run, schema)


LOSS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("mean_loss", T.DoubleType()),
        T.StructField("weighted_loss", T.DoubleType()),
    ]
)


def contrastive_loss(batched: DataFrame, temperature: float) -> DataFrame:
    """Per batch: rows, mean InfoNCE loss and the loss weighted by engagement."""

    def compute(bid, pos, s, w):
        _, mean, weighted = contrastive.info_nce(s, temperature, w)
        return pa.table(
            {
                "batch_id": pa.array([bid], pa.int64()),
                "rows": pa.array([len(pos)], pa.int32()),
                "mean_loss": pa.array([mean], pa.float64()),
                "weighted_loss": pa.array([weighted], pa.float64()),
            }
        )

    return _per_batch(batched, compute, LOSS_SCHEMA)


NEGATIVE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("neg_rank", T.IntegerType()),
        T.StructField("neg_pos", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def hard_negatives(batched: DataFrame, ratio: float = HARD_NEGATIVE_RATIO) -> DataFrame:
    """Per pair, the most similar other items of its batch (``floor(n * ratio)`` of them)."""

    def compute(bid, pos, s, w):
        r, k, c, sc = contrastive.hard_negatives(s, ratio)
        return pa.table(
            {
                "batch_id": pa.array(np.full(len(r), bid), pa.int64()),
                "pos": pa.array(pos[r].astype(np.int32), pa.int32()),
                "neg_rank": pa.array(k.astype(np.int32), pa.int32()),
                "neg_pos": pa.array(pos[c].astype(np.int32), pa.int32()),
                "score": pa.array(sc, pa.float64()),
            }
        )

    return _per_batch(batched, compute, NEGATIVE_SCHEMA)


VIOLATION_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("violations", T.LongType())])


def margin_violations(batched: DataFrame, with_total: bool = True) -> DataFrame:
    """Per batch: negatives scoring strictly above their row's positive; plus a total row (-1)."""

    def compute(bid, pos, s, w):
        return pa.table(
            {"batch_id": pa.array([bid], pa.int64()), "violations": pa.array([contrastive.margin_violations(s)], pa.int64())}
        )

    per = _per_batch(batched, compute, VIOLATION_SCHEMA)
    if not with_total:
        return per
    per = materialize(per)  # one narrow row per batch, read twice
    total = per.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(-1).cast("bigint").alias("batch_id"), "violations"
    )
    return per.unionByName(total)
