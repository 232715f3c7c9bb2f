"""Report jobs over retrieval results and the input stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.functions.vectors import with_normalized
from vecrec.operators import reports as ops
from vecrec.plans import features as feature_jobs
from vecrec.plans.cleaning import interactions
from vecrec.plans.retrieval import exact_topk
from vecrec.session import materialize, output_dir
from vecrec.sources import stores
from vecrec.sources.tables import read_embeddings, read_table, table_path

# Items shown next to each query in the similarity matrix.
MATRIX_MEMBERS = 8


def annotate_results(spark: SparkSession, base: str) -> DataFrame:
    """Exact top-20 rows with rank and category ('unknown' outside the catalogue)."""
    return ops.annotate_results(materialize(exact_topk(spark, base)), read_table(spark, base, "pins"))


def result_report(spark: SparkSession, base: str) -> DataFrame:
    """Display table of exact top-20 rows for catalogue pins."""
    return ops.result_report(materialize(exact_topk(spark, base)), read_table(spark, base, "pins"))


def category_mix(spark: SparkSession, base: str) -> DataFrame:
    """Each pinner's result rows counted per category, largest first."""
    return ops.category_mix(annotate_results(spark, base)).select("pinner_id", "category", "pins", "position")


def score_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics by rank across all pinners' exact top 20."""
    return ops.score_by_rank(exact_topk(spark, base))


def similarity_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise cosines among each pinner and its top 8 pins."""
    users = read_embeddings(spark, base, "pinner_embeddings")
    items = read_embeddings(spark, base, "pin_embeddings")
    return ops.similarity_matrix(exact_topk(spark, base), users, items, MATRIX_MEMBERS)


def embedding_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Null, wrong-width, zero and off-unit counts of both embedding stores."""
    pins = ops.embedding_quality(read_embeddings(spark, base, "pin_embeddings"), "pin")
    users = ops.embedding_quality(read_embeddings(spark, base, "pinner_embeddings"), "pinner")
    return pins.unionByName(users)


def embedding_store(spark: SparkSession, base: str) -> DataFrame:
    """Write the pin embeddings to a keyed store and read them back with a declared schema."""
    path = output_dir(spark, "embedding_store", table_path(base, "pin_embeddings"))
    stores.write_embeddings(read_embeddings(spark, base, "pin_embeddings"), path, "pin_id")
    return stores.read_embeddings(spark, path, "pin_id")


def l2_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every pin embedding divided by max(its norm, 1e-12), in double."""
    return with_normalized(read_embeddings(spark, base, "pin_embeddings"), "embedding").select("pin_id", "embedding")


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split, pinner and pin counts, indexed vectors and feature widths."""
    splits = interactions(spark, base).groupBy("split").agg(F.count(F.lit(1)).alias("value"))
    split_rows = splits.select(F.concat(F.col("split"), F.lit("_rows")).alias("name"), "value")
    pinners = read_table(spark, base, "pinners").agg(F.count(F.lit(1)).alias("value")).select(F.lit("pinners").alias("name"), "value")
    pins = read_table(spark, base, "pins").agg(F.count(F.lit(1)).alias("value")).select(F.lit("pins").alias("name"), "value")
    indexed = (
        read_embeddings(spark, base, "pin_embeddings")
        .agg(F.count("embedding").alias("value"))
        .select(F.lit("indexed_vectors").alias("name"), "value")
    )
    users, items, _ = feature_jobs.stored_features(spark, base)
    uw = users.agg(F.max(F.size("features")).cast("bigint").alias("value")).select(F.lit("pinner_feature_width").alias("name"), "value")
    iw = items.agg(F.max(F.size("features")).cast("bigint").alias("value")).select(F.lit("pin_feature_width").alias("name"), "value")
    names = spark.createDataFrame([(n,) for n in ("train_rows", "val_rows", "test_rows")], "name string")
    split_rows = names.join(split_rows, "name", "left").select("name", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    out = split_rows
    for part in (pinners, pins, indexed, uw, iw):
        out = out.unionByName(part.select("name", F.col("value").cast("bigint")))
    return out
