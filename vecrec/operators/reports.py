"""Reports over ranked results and stores: annotation, display tables,
category mixes, score curves, similarity matrices and store validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.functions.vectors import dot, is_zero, l2_norm, with_normalized
from vecrec.operators.joins import lookup_join
from vecrec.session import materialize

UNKNOWN = "unknown"
# Tolerance on the L2 norm of a unit embedding.
UNIT_TOLERANCE = 1e-3


def annotate_results(results: DataFrame, pins: DataFrame, key: str = "pinner_id") -> DataFrame:
    """Ranked rows with the pin's category, or 'unknown' outside the catalogue."""
    cats = pins.select("pin_id", F.col("primary_category").alias("category"))
    return lookup_join(results, cats, "pin_id", "left", salt_cols=[key, "pin_id"]).select(
        key, "rank", "pin_id", "score", F.coalesce("category", F.lit(UNKNOWN)).alias("category")
    )


def result_report(results: DataFrame, pins: DataFrame, key: str = "pinner_id") -> DataFrame:
    """Display rows: catalogue pins only (ranks kept), rounded score, formatted saves, promoted flag."""
    meta = pins.select("pin_id", F.col("primary_category").alias("category"), "num_saves", "is_promoted")
    return lookup_join(results, meta, "pin_id", salt_cols=[key, "pin_id"]).select(
        key,
        "rank",
        "pin_id",
        "category",
        F.bround("score", 4).alias("score4"),
        F.format_number(F.col("num_saves").cast("double"), 0).alias("saves"),
        F.coalesce(F.col("is_promoted") == 1, F.lit(False)).alias("promoted"),
    )


def category_mix(annotated: DataFrame, key: str = "pinner_id") -> DataFrame:
    """Result rows per (query, category), positioned by count desc then category."""
    counts = annotated.groupBy(key, "category").agg(F.count(F.lit(1)).alias("pins"))
    w = Window.partitionBy(key).orderBy(F.col("pins").desc(), F.col("category").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def score_by_rank(results: DataFrame) -> DataFrame:
    """Mean, minimum and maximum score and row count at every rank."""
    return results.groupBy("rank").agg(
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count(F.lit(1)).alias("rows"),
    )


def similarity_matrix(
    results: DataFrame, queries: DataFrame, items: DataFrame, members: int = 8, key: str = "pinner_id"
) -> DataFrame:
    """All cosines among each query (position 0) and its best ``members`` items (1..members).

    The member set of a query is bounded by ``members + 1`` vectors, so it is
    gathered into one array per query and the pairs are computed with array
    functions; no join multiplies rows.
    """
    best = materialize(results.filter(F.col("rank") <= members).select(key, "rank", "pin_id"))  # read several times below
    top = lookup_join(best, items.select("pin_id", "embedding"), "pin_id", salt_cols=[key, "pin_id"])
    top = top.select(key, F.col("rank").alias("pos"), "embedding")
    have = best.filter(F.col("rank") == 1).select(key)
    head = queries.join(have, key, "left_semi").select(key, F.lit(0).alias("pos"), "embedding")
    unit = with_normalized(head.unionByName(top), "embedding", "unit")
    grouped = unit.groupBy(key).agg(F.collect_list(F.struct("pos", "unit")).alias("m"))
    pairs = F.flatten(
        F.transform(
            "m",
            lambda a: F.transform(
                "m", lambda b: F.struct(a["pos"].alias("pos_a"), b["pos"].alias("pos_b"), dot(a["unit"], b["unit"]).alias("cosine"))
            ),
        )
    )
    return grouped.select(key, F.explode(pairs).alias("p")).select(
        key, F.col("p.pos_a").cast("int").alias("pos_a"), F.col("p.pos_b").cast("int").alias("pos_b"), "p.cosine"
    )


def embedding_quality(store: DataFrame, name: str, width: int = 64) -> DataFrame:
    """Counts of null, wrong-width, zero and off-unit vectors; the rest are usable."""
    e = F.col("embedding")
    right = e.isNotNull() & (F.size(e) == width)
    zero = right & is_zero(e)
    off = right & ~is_zero(e) & (F.abs(l2_norm(e) - 1.0) > UNIT_TOLERANCE)
    out = store.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(e.isNull()).alias("null_vectors"),
        F.count_if(e.isNotNull() & (F.size(e) != width)).alias("wrong_width"),
        F.count_if(zero).alias("zero_vectors"),
        F.count_if(off).alias("off_unit"),
    )
    usable = F.col("rows") - F.col("null_vectors") - F.col("wrong_width") - F.col("zero_vectors") - F.col("off_unit")
    return out.select(F.lit(name).alias("store"), "rows", "null_vectors", "wrong_width", "zero_vectors", "off_unit", usable.alias("usable"))
