"""Jobs that apply the saved dual encoder: encoding, recommendation, evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.operators import encoder, metrics
from vecrec.operators.joins import lookup_join
from vecrec.operators.search import exact_topk
from vecrec.plans import features as feature_jobs
from vecrec.plans.cleaning import interactions, test_rows
from vecrec.session import materialize, output_dir
from vecrec.sources import stores
from vecrec.sources.tables import read_table, table_path

TOP_K = 20
# Buckets of the stored recommendation table; a lookup by pinner reads one.
RESULT_BUCKETS = 16
_RECOMMENDATIONS = "pinner_id bigint, rank int, pin_id bigint, score double, category string, bucket int"


def _params(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tower_params")


def towers(spark: SparkSession, base: str) -> dict:
    """The checkpoint's towers as ordered layer lists, plus the temperature."""
    t = encoder.tensors(_params(spark, base))
    return {"user": encoder.layers_of(t["user"]), "item": encoder.layers_of(t["item"]), "tensors": t}


def _inputs(base: str) -> list[str]:
    return [table_path(base, n) for n in ("pin_events", "pinners", "pins", "categories", "tower_params")]


def _stored(spark: SparkSession, base: str, name: str, key: str, build) -> DataFrame:
    """An embedding table written once per input set, then read back."""
    path = output_dir(spark, name, *_inputs(base))
    if not stores.exists(path):
        stores.write_embeddings(build(), path, key)
    return stores.read_embeddings(spark, path, key)


def encode_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue pin through the item tower, stored keyed by pin id and reloaded."""

    def build():
        items = feature_jobs.item_vectors(spark, base)
        return encoder.encode(items, "pin_id", towers(spark, base)["item"])

    return _stored(spark, base, "pin_codes", "pin_id", build)


def encode_pinner_base(spark: SparkSession, base: str) -> DataFrame:
    """Every known pinner through the user tower, for batch retrieval."""

    def build():
        users = feature_jobs.user_vectors(spark, base)
        return encoder.encode(users, "pinner_id", towers(spark, base)["user"])

    return _stored(spark, base, "pinner_codes", "pinner_id", build)


def encode_cohort(spark: SparkSession, base: str) -> DataFrame:
    """The cohort's training vectors (scaled over all pinners) through the user tower."""
    cohort = feature_jobs.select_users(spark, base).select("pinner_id")
    users = feature_jobs.user_vectors(spark, base).join(cohort, "pinner_id", "left_semi")
    return encoder.encode(users, "pinner_id", towers(spark, base)["user"])


def serving_profile_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Serving-time profile vectors (no behaviour) through the user tower."""
    return encoder.encode(feature_jobs.profile_vectors(spark, base), "pinner_id", towers(spark, base)["user"])


def _with_category(spark: SparkSession, base: str, results: DataFrame, key: str) -> DataFrame:
    pins = read_table(spark, base, "pins").select("pin_id", F.col("primary_category").alias("category"))
    return lookup_join(results, pins, "pin_id", "left", salt_cols=[key, "pin_id"]).select(
        key, "rank", "pin_id", "score", "category"
    )


def _recommend(spark: SparkSession, base: str, queries: DataFrame, key: str) -> DataFrame:
    top = materialize(exact_topk(queries, encode_catalogue(spark, base), TOP_K, qid=key, iid="pin_id"))
    return _with_category(spark, base, top, key)


def write_recommendations(spark: SparkSession, base: str, queries: DataFrame, items: DataFrame, path: str) -> None:
    """The top 20 of ``items`` for every query vector, written bucketed by pinner for lookup."""
    top = materialize(exact_topk(queries, items, TOP_K, qid="pinner_id", iid="pin_id"))
    recs = _with_category(spark, base, top, "pinner_id")
    bucket = F.pmod(F.xxhash64("pinner_id"), F.lit(RESULT_BUCKETS)).alias("bucket")
    # Ranges of (bucket, pinner) spread the write over all cores while each
    # file holds a sorted pinner range of one bucket, so a lookup reads one
    # bucket folder and skips row groups by their pinner statistics.
    writers = max(RESULT_BUCKETS, spark.sparkContext.defaultParallelism)
    recs.select("*", bucket).repartitionByRange(writers, "bucket", "pinner_id").sortWithinPartitions(
        "bucket", "pinner_id", "rank"
    ).write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_RECOMMENDATIONS).parquet(path).select("pinner_id", "rank", "pin_id", "score", "category")


def recommend_batch(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 pins for every known pinner, written bucketed by pinner for lookup."""
    path = output_dir(spark, "recommendations", *_inputs(base))
    if not stores.exists(path):
        write_recommendations(spark, base, encode_pinner_base(spark, base), encode_catalogue(spark, base), path)
    return read_recommendations(spark, path)


def lookup_recommendations(spark: SparkSession, base: str, pinner_id: int | None = None) -> DataFrame:
    """One pinner's stored recommendations, by default those of the newest pinner, read from that pinner's bucket alone."""
    stored = recommend_batch(spark, base).columns
    if pinner_id is None:
        pinner_id = read_table(spark, base, "pinners").agg(F.max("pinner_id")).first()[0]
    wanted = F.lit(pinner_id).cast("bigint")
    bucket = F.pmod(F.xxhash64(wanted), F.lit(RESULT_BUCKETS))
    table = spark.read.parquet(output_dir(spark, "recommendations", *_inputs(base)))
    return table.where((F.col("bucket") == bucket) & (F.col("pinner_id") == wanted)).select(stored)


def cold_start_recommend(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 pins for each cold-start request from its category picks."""
    vectors = feature_jobs.custom_interest_vectors(spark, base)
    queries = encoder.encode(vectors, "request_id", towers(spark, base)["user"])
    return _recommend(spark, base, queries, "request_id")


def recommend_from_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 pins for every pinner from the profile-only serving vector."""
    return _recommend(spark, base, serving_profile_embeddings(spark, base), "pinner_id")


def evaluate_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """Recall, NDCG and MRR of the checkpoint on the test split by exact top-20 search."""
    truth = test_rows(spark, base)
    queries = encode_pinner_base(spark, base).join(truth.select("pinner_id"), "pinner_id", "left_semi")
    results = exact_topk(queries, encode_catalogue(spark, base), TOP_K, qid="pinner_id", iid="pin_id")
    return metrics.ranking_metrics(truth, results)


def recommend_from_train_features(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 pins for every pinner from engagement statistics that know train interactions only."""
    path = output_dir(spark, "recommendations-train", *_inputs(base))
    if not stores.exists(path):
        users, items, _ = feature_jobs.stored_features(spark, base, ["train"])
        layers = towers(spark, base)
        write_recommendations(spark, base, encoder.encode(users, "pinner_id", layers["user"]), encoder.encode(items, "pin_id", layers["item"]), path)
    return read_recommendations(spark, path)


def popular_pins(spark: SparkSession, base: str) -> DataFrame:
    """``(pin_id, hit_rank)`` of the 20 catalogue pins with the most train interactions, ties by lower id."""
    engaged = interactions(spark, base, ["train"]).groupBy("pin_id").agg(F.count(F.lit(1)).alias("n"))
    pins = read_table(spark, base, "pins").select("pin_id").distinct().join(engaged, "pin_id", "left")
    top = pins.orderBy(F.coalesce("n", F.lit(0)).desc(), "pin_id").limit(TOP_K).collect()
    return spark.createDataFrame([(r.pin_id, k) for k, r in enumerate(top, 1)], "pin_id bigint, hit_rank int")


def compare_recommenders(spark: SparkSession, base: str) -> DataFrame:
    """Whether personalisation pays: quality on held-out pins and catalogue coverage beside one popular list for all.

    The encoder recommends from full features (``batch``), from features that
    saw no held-out event (``train_only``) and from profiles alone
    (``profile``).  The popular list needs no profile, so it also serves
    pinners that have none; without any pinner it covers nothing.
    """
    truth = test_rows(spark, base)
    pins = read_table(spark, base, "pins")
    popular = popular_pins(spark, base)
    # Everyone gets the same list, so a truth row needs only its pin's place in it.
    served = popular if read_table(spark, base, "pinners").take(1) else popular.limit(0)
    reports = [("popular", metrics.metric_rows(truth.join(F.broadcast(popular), "pin_id", "left"), mrr_k=TOP_K), served)]
    personal = {
        "batch": recommend_batch(spark, base),
        "train_only": recommend_from_train_features(spark, base),
        "profile": materialize(recommend_from_profile(spark, base)),
    }
    reports += [(name, metrics.ranking_metrics(truth, found, mrr_k=TOP_K), found) for name, found in personal.items()]
    parts = [
        quality.unionByName(metrics.coverage(found, pins, TOP_K)).select(F.lit(name).alias("recommender"), "metric", "k", "value")
        for name, quality, found in reports
    ]
    return reduce(DataFrame.unionByName, parts)


def parameter_count(spark: SparkSession, base: str) -> DataFrame:
    """Trainable parameters per tower of the checkpoint, and in total."""
    return encoder.parameter_count(_params(spark, base))


def model_store(spark: SparkSession, base: str) -> DataFrame:
    """Save the checkpoint with its input widths, then reload weights and widths."""
    params = _params(spark, base)
    t = towers(spark, base)
    widths = {
        "user_input_width": encoder.input_width(t["user"]),
        "item_input_width": encoder.input_width(t["item"]),
        "embedding_width": encoder.output_width(t["user"]),
    }
    path = output_dir(spark, "model_store", fresh=True)
    stores.write_model(params, widths, path)
    back, meta = stores.read_model(spark, path)
    return back.select(
        "param",
        "shape",
        "vals",
        *[F.lit(int(meta[k])).cast("int").alias(k) for k in ("user_input_width", "item_input_width", "embedding_width")],
    )
