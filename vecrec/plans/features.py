"""Jobs that build engagement statistics and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecrec.operators import features as ops
from vecrec.operators import history
from vecrec.operators.joins import hot_keys, lookup_join
from vecrec.plans.cleaning import interactions
from vecrec.session import output_dir
from vecrec.sources import stores
from vecrec.sources.tables import (
    catalogue_vectors,
    content_columns,
    gather,
    interest_columns,
    label_columns,
    read_events,
    read_table,
    table_path,
    vocabulary,
)

SCALED_USER_COLUMNS = ["total_interactions", "avg_weight", "account_age_days", "num_pins_saved"]

_FEATURE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))])
_STATS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def user_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per-pinner statistics over all stored interactions."""
    return ops.user_engagement(interactions(spark, base), pairs_unique=True)


def item_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per-pin statistics over all stored interactions, catalogue or not."""
    return ops.item_engagement(interactions(spark, base), pairs_unique=True)


def _enriched_users(
    spark: SparkSession, base: str, keep: list[str] | None = None, engagement: DataFrame | None = None
) -> DataFrame:
    stats = engagement if engagement is not None else user_engagement(spark, base)
    return ops.enrich_users(read_table(spark, base, "pinners"), stats, keep)


def _enriched_items(
    spark: SparkSession, base: str, keep: list[str] | None = None, engagement: DataFrame | None = None
) -> DataFrame:
    stats = engagement if engagement is not None else item_engagement(spark, base)
    return ops.enrich_items(read_table(spark, base, "pins"), stats, keep)


def enrich_users(spark: SparkSession, base: str) -> DataFrame:
    """Every pinner profile with its statistics, zeros for inactive pinners."""
    return _enriched_users(spark, base)


def enrich_items(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue pin with its statistics, zeros for untouched pins."""
    return _enriched_items(spark, base)


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """Four pinner columns scaled to the unit range over the whole table."""
    return ops.minmax_scale(_enriched_users(spark, base), "pinner_id", SCALED_USER_COLUMNS, "pinner")


def _stats(
    spark: SparkSession, base: str, user_stats: DataFrame | None = None, item_stats: DataFrame | None = None
) -> DataFrame:
    users = ops.scale_stats(_enriched_users(spark, base, engagement=user_stats), ops.USER_SCALED, "pinner")
    items = ops.scale_stats(_enriched_items(spark, base, engagement=item_stats), ops.ITEM_SCALED, "pin")
    return users.unionByName(items)


def feature_scale_stats(spark: SparkSession, base: str) -> DataFrame:
    """Minimum and maximum of every scaled feature column."""
    return _stats(spark, base)


def _user_vectors(spark: SparkSession, base: str, stats: dict, engagement: DataFrame | None = None) -> DataFrame:
    vocab = vocabulary(spark, base)
    return ops.user_vectors(_enriched_users(spark, base, interest_columns(vocab), engagement), vocab, stats)


def _item_vectors(spark: SparkSession, base: str, stats: dict, engagement: DataFrame | None = None) -> DataFrame:
    vocab = vocabulary(spark, base)
    keep = label_columns(vocab) + content_columns()
    return ops.item_vectors(_enriched_items(spark, base, keep, engagement), vocab, stats)


def feature_store(spark: SparkSession, base: str, force: bool = False, feature_splits: list[str] | None = None) -> str:
    """Write pinner and pin feature tables and the scaling statistics.

    ``feature_splits`` names the splits whose interactions feed the engagement
    statistics; all three by default.

    Skipped when a complete store for the same inputs exists.  The
    engagement statistics (one narrow row per pinner and per pin) are
    aggregated from the interactions once and written, so the scaling
    statistics and the vectors both read them instead of aggregating the
    interactions twice.  The scaling statistics are written and read back
    to scale both tables.
    """
    inputs = [table_path(base, n) for n in ("pin_events", "pinners", "pins", "categories")]
    path = output_dir(spark, "-".join(["features", *(feature_splits or [])]), *inputs)
    if stores.exists(f"{path}/items") and not force:
        return path
    pairs = interactions(spark, base, feature_splits)
    ops.user_engagement(pairs, pairs_unique=True).write.mode("overwrite").parquet(f"{path}/user_engagement")
    ops.item_engagement(pairs, pairs_unique=True).write.mode("overwrite").parquet(f"{path}/item_engagement")
    user_eng = spark.read.parquet(f"{path}/user_engagement")
    item_eng = spark.read.parquet(f"{path}/item_engagement")
    _stats(spark, base, user_eng, item_eng).write.mode("overwrite").parquet(f"{path}/stats")
    stats = spark.read.schema(_STATS_SCHEMA).parquet(f"{path}/stats")
    users = _user_vectors(spark, base, ops.stats_map(stats, "pinner"), user_eng)
    items = _item_vectors(spark, base, ops.stats_map(stats, "pin"), item_eng)
    users.withColumnRenamed("pinner_id", "id").write.mode("overwrite").parquet(f"{path}/users")
    items.withColumnRenamed("pin_id", "id").write.mode("overwrite").parquet(f"{path}/items")
    return path


def stored_features(spark: SparkSession, base: str, feature_splits: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pinner vectors, pin vectors and statistics from the feature store."""
    path = feature_store(spark, base, feature_splits=feature_splits)
    users = spark.read.schema(_FEATURE_SCHEMA).parquet(f"{path}/users").withColumnRenamed("id", "pinner_id")
    items = spark.read.schema(_FEATURE_SCHEMA).parquet(f"{path}/items").withColumnRenamed("id", "pin_id")
    stats = spark.read.schema(_STATS_SCHEMA).parquet(f"{path}/stats")
    return users, items, stats


def user_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 40-wide training vector of every pinner."""
    return stored_features(spark, base)[0]


def item_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 164-wide training vector of every pin."""
    return stored_features(spark, base)[1]


def build_train_features(spark: SparkSession, base: str) -> DataFrame:
    """Vectors whose engagement statistics know train interactions only, so that held-out events never leak in."""
    return build_feature_tables(spark, base, ["train"])


def build_feature_tables(spark: SparkSession, base: str, feature_splits: list[str] | None = None) -> DataFrame:
    """Scaled vectors of every pinner and pin, with the statistics kept for reuse."""
    users, items, _ = stored_features(spark, base, feature_splits)
    return users.select(F.lit("pinner").alias("entity"), F.col("pinner_id").alias("id"), "features").unionByName(
        items.select(F.lit("pin").alias("entity"), F.col("pin_id").alias("id"), "features")
    )


def training_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Train interactions with both feature vectors; pins outside the catalogue drop out."""
    users, items, _ = stored_features(spark, base)
    train = interactions(spark, base, ["train"]).select("pinner_id", "pin_id", "weight")
    pair = ["pinner_id", "pin_id"]
    # Pin counts over the train rows bound those after the pinner join.
    hot_pins = hot_keys(train, "pin_id")
    with_users = lookup_join(train, users.withColumnRenamed("features", "user_features"), "pinner_id", salt_cols=pair)
    items = items.withColumnRenamed("features", "item_features")
    return lookup_join(with_users, items, "pin_id", salt_cols=pair, hot=hot_pins).select(
        "pinner_id", "pin_id", "weight", "user_features", "item_features"
    )


def point_in_time_features(spark: SparkSession, base: str) -> DataFrame:
    """Every clean interaction with the engagement its pinner and its pin had before it, so that no later event leaks in."""
    return history.point_in_time_features(interactions(spark, base))


def load_catalogue_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Pinners and pins with their wide columns gathered into vocabulary-ordered vectors."""
    vocab = vocabulary(spark, base)
    return catalogue_vectors(read_table(spark, base, "pinners"), read_table(spark, base, "pins"), vocab)


def profile_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Serving query vector of every pinner from the profile alone."""
    return ops.profile_vectors(read_table(spark, base, "pinners"), vocabulary(spark, base))


def custom_interest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """40-wide query vector of every cold-start request."""
    return ops.custom_interest_vectors(read_table(spark, base, "interest_picks"), vocabulary(spark, base))


def _interests(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    vocab = vocabulary(spark, base)
    pinners = read_table(spark, base, "pinners")
    return pinners.select("pinner_id", gather(pinners, interest_columns(vocab), "double").alias("interests")), vocab


def sparsify_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each pinner's five strongest interests, rescaled to sum one."""
    df, _ = _interests(spark, base)
    return ops.sparsify(df, "interests", 5)


def top_interests(spark: SparkSession, base: str) -> DataFrame:
    """Each pinner's six strongest interests above 0.005, for display."""
    df, vocab = _interests(spark, base)
    return ops.top_entries(df, "pinner_id", "interests", vocab, 6, 0.005)


def custom_top_interests(spark: SparkSession, base: str) -> DataFrame:
    """The six strongest normalised picks of each cold-start request."""
    vocab = vocabulary(spark, base)
    req = read_table(spark, base, "interest_picks")
    df = req.select("request_id", ops.pick_weights(F.col("picks"), vocab).alias("w"))
    return ops.top_entries(df, "request_id", "w", vocab, 6, 0.005)


def cohort_ids(spark: SparkSession, base: str) -> DataFrame:
    """A sample cohort for ad hoc retrieval: pinners of every fiftieth event id, and those ids plus one."""
    ev = read_events(spark, base).filter(F.pmod(F.col("event_id"), F.lit(50)) == 0).select("pinner_id")
    return ev.unionByName(ev.select((F.col("pinner_id") + 1).alias("pinner_id")))


def select_users(spark: SparkSession, base: str) -> DataFrame:
    """Profiles of the cohort's pinner ids, each once."""
    return ops.select_users(read_table(spark, base, "pinners"), cohort_ids(spark, base))
