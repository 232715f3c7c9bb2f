"""Engagement statistics and feature vectors of pinners and pins.

Statistics are grouped aggregates with map-side partial aggregation, so a
viral pin or a heavy pinner is combined per partition before the shuffle.
Scaling is min-max over the whole table; the minimum and maximum of every
scaled column form a small statistics table (one row per feature) that is
kept so later scoring can reuse training scales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecrec.functions.vectors import sum_array, zeros
from vecrec.sources.tables import content_columns, gather, interest_columns, label_columns

# Added to the range of a scaled column, so a constant column maps to 0.
SCALE_EPS = 1e-8

USER_PROFILE = ["account_age_days", "num_boards", "num_pins_saved", "is_mobile"]
USER_STATS = ["total_interactions", "total_saves", "total_clicks", "total_closeups", "avg_weight", "unique_pins"]
USER_SCALED = USER_STATS + USER_PROFILE
ITEM_ATTRS = ["num_saves", "num_clicks", "is_promoted", "has_price", "content_length"]
ITEM_STATS = ["interaction_count", "unique_users", "avg_weight"]
ITEM_SCALED = ITEM_STATS + ["num_saves", "num_clicks", "is_promoted"]

# Fixed divisors of the serving-time profile vector: account age, boards, saved pins.
PROFILE_DIVISORS = {"account_age_days": 2000.0, "num_boards": 50.0, "num_pins_saved": 5000.0}
# Behaviour slots of the 40-wide query vector that serving leaves at zero.
BEHAVIOUR_SLOTS = 6


def user_engagement(pairs: DataFrame, pairs_unique: bool = False) -> DataFrame:
    """Per pinner: interactions, saves, clicks, close-ups, mean weight, distinct pins.

    With ``pairs_unique`` the input is known to hold one row per (pinner, pin),
    so distinct pins equal rows and the extra distinct-count shuffle is skipped.
    """
    t = F.col("interaction_type")
    distinct = F.count("pin_id") if pairs_unique else F.count_distinct("pin_id")
    return pairs.groupBy("pinner_id").agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_if(t == "save").alias("total_saves"),
        F.count_if(t == "click").alias("total_clicks"),
        F.count_if(t == "close_up").alias("total_closeups"),
        F.avg(F.col("weight").cast("double")).alias("avg_weight"),
        distinct.alias("unique_pins"),
    )


def item_engagement(pairs: DataFrame, pairs_unique: bool = False) -> DataFrame:
    """Per pin: interactions, distinct pinners, mean weight."""
    distinct = F.count("pinner_id") if pairs_unique else F.count_distinct("pinner_id")
    return pairs.groupBy("pin_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        distinct.alias("unique_users"),
        F.avg(F.col("weight").cast("double")).alias("avg_weight"),
    )


def _filled(cols: list[str], double: set[str] = frozenset()) -> list[Column]:
    out = []
    for c in cols:
        zero = F.lit(0.0) if c in double else F.lit(0)
        col = F.coalesce(F.col(c), zero)
        out.append((col.cast("double") if c in double else col.cast("bigint")).alias(c))
    return out


def enrich_users(pinners: DataFrame, stats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every pinner with its statistics; inactive pinners and null fields get 0."""
    extra = [F.col(c) for c in (keep or [])]
    return pinners.select("pinner_id", *USER_PROFILE, *extra).join(stats, "pinner_id", "left").select(
        "pinner_id", *_filled(USER_PROFILE + USER_STATS, {"avg_weight"}), *extra
    )


def enrich_items(pins: DataFrame, stats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every catalogue pin with its statistics; untouched pins and null fields get 0."""
    extra = [F.col(c) for c in (keep or [])]
    return pins.select("pin_id", *ITEM_ATTRS, *extra).join(stats, "pin_id", "left").select(
        "pin_id", *_filled(ITEM_ATTRS + ITEM_STATS, {"avg_weight"}), *extra
    )


def scale_stats(df: DataFrame, columns: list[str], entity: str) -> DataFrame:
    """Rows ``(entity, feature, min, max)`` over the whole table, as doubles."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    parts = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in columns)
    return df.agg(*aggs).selectExpr(f"stack({len(columns)}, {parts}) as (feature, min, max)").select(
        F.lit(entity).alias("entity"), "feature", "min", "max"
    )


def stats_map(stats: DataFrame, entity: str) -> dict[str, tuple[float, float]]:
    """The statistics of one entity as ``{feature: (min, max)}``.

    One row per feature column, a size fixed by the schema, not by the data.
    """
    rows = stats.filter(F.col("entity") == entity).collect()
    return {r.feature: (r["min"], r["max"]) for r in rows}


def scaled(col: str, lo: float | None, hi: float | None) -> Column:
    """``(x - min) / ((max - min) + eps)`` in double; null input counts as 0."""
    lo = 0.0 if lo is None else lo
    hi = 0.0 if hi is None else hi
    x = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit((hi - lo) + SCALE_EPS)


def minmax_scale(df: DataFrame, key: str, columns: list[str], entity: str = "table") -> DataFrame:
    """The key and the chosen columns scaled to the unit range over the whole table."""
    s = stats_map(scale_stats(df, columns, entity), entity)
    return df.select(key, *[scaled(c, *s[c]).alias(c) for c in columns])


def user_vectors(enriched: DataFrame, vocab: list[str], stats: dict) -> DataFrame:
    """The 40-wide training vector: interests, then ten scaled columns.

    ``enriched`` is ``enrich_users`` output that kept the interest columns.
    """
    interests = gather(enriched, interest_columns(vocab), "double")
    tail = F.array(*[scaled(c, *stats[c]) for c in USER_SCALED])
    return enriched.select("pinner_id", F.concat(interests, tail).alias("features"))


def item_vectors(enriched: DataFrame, vocab: list[str], stats: dict) -> DataFrame:
    """The 164-wide training vector: soft labels, content, then six scaled columns."""
    labels = gather(enriched, label_columns(vocab), "double")
    content = gather(enriched, content_columns(), "double")
    tail = F.array(*[scaled(c, *stats[c]) for c in ITEM_SCALED])
    return enriched.select("pin_id", F.concat(labels, content, tail).alias("features"))


def profile_vectors(pinners: DataFrame, vocab: list[str]) -> DataFrame:
    """Serving query vector from the profile alone: behaviour slots stay zero.

    Interests, six zeros, then age / 2000, boards / 50, saved / 5000 and the
    mobile flag; a null field counts as 0 and nothing is clipped.
    """
    interests = gather(pinners, interest_columns(vocab), "double")
    tail = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / F.lit(d) for c, d in PROFILE_DIVISORS.items()]
    tail.append(F.coalesce(F.col("is_mobile").cast("double"), F.lit(0.0)))
    return pinners.select("pinner_id", F.concat(interests, zeros(BEHAVIOUR_SLOTS), F.array(*tail)).alias("features"))


def pick_weights(picks: Column, vocab: list[str]) -> Column:
    """The 30 normalised category weights of a list of (category, weight) picks.

    The total runs over every pick, names outside the vocabulary included; a
    zero total (or a null or empty list) divides by 1.  Names match exactly.
    """
    safe = F.coalesce(picks, F.array().cast("array<struct<category:string,weight:double>>"))
    total = F.aggregate(safe, F.lit(0.0), lambda acc, p: acc + F.coalesce(p["weight"], F.lit(0.0)))
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    per = [
        F.aggregate(F.filter(safe, _named(c)), F.lit(0.0), lambda acc, p: acc + F.coalesce(p["weight"], F.lit(0.0)))
        / denom
        for c in vocab
    ]
    return F.array(*per)


def _named(category: str):
    """A one-argument predicate: the pick names ``category`` exactly."""
    return lambda p: p["category"] == F.lit(category)


def custom_interest_vectors(requests: DataFrame, vocab: list[str], key: str = "request_id") -> DataFrame:
    """Cold-start query vectors: normalised picks in vocabulary order, then ten zeros."""
    return requests.select(
        key, F.concat(pick_weights(F.col("picks"), vocab), zeros(BEHAVIOUR_SLOTS + 4)).alias("features")
    )


def sparsify(df: DataFrame, vec: str, keep: int = 5, out: str | None = None) -> DataFrame:
    """Keep the ``keep`` largest values (lower index wins a tie), rescaled to sum 1.

    An all-zero vector stays zero.  The cut-off entry (value, index) and the
    kept sum are columns of their own, referenced twice each, so Spark keeps
    them as separate projections and computes each once per row rather than
    once per element inside the element-wise lambdas.
    """
    out = out or vec
    ranked = F.array_sort(F.transform(F.col(vec), lambda x, i: F.struct((-x).alias("neg"), i.alias("idx"))))
    step = df.withColumn("_cut", F.element_at(ranked, F.least(F.size(vec), F.lit(keep))))
    cut_neg, cut_idx = F.col("_cut.neg"), F.col("_cut.idx")
    step = step.withColumn(
        "_kept",
        F.transform(
            F.col(vec),
            lambda x, i: F.when((-x < cut_neg) | ((-x == cut_neg) & (i <= cut_idx)), x).otherwise(F.lit(0.0)),
        ),
    )
    step = step.withColumn("_total", sum_array("_kept"))
    total = F.col("_total")
    rescaled = F.when(total > 0, F.transform(F.col("_kept"), lambda x: x / total)).otherwise(
        F.transform(F.col("_kept"), lambda x: F.lit(0.0))
    )
    return step.withColumn(out, rescaled).drop("_cut", "_kept", "_total")


def top_entries(df: DataFrame, key: str, vec: str, vocab: list[str], n: int = 6, threshold: float = 0.005) -> DataFrame:
    """The ``n`` largest entries of a vector (ties by lower index), kept if above ``threshold``.

    Rows ``(key, position, category, weight)``; position is the place among
    the ``n`` and dropped entries leave no row.
    """
    names = F.array(*[F.lit(c) for c in vocab])
    ranked = F.slice(
        F.array_sort(F.transform(F.col(vec), lambda x, i: F.struct((-x).alias("neg"), i.alias("idx")))), 1, n
    )
    return (
        df.select(key, F.posexplode(ranked).alias("p", "e"))
        .select(
            key,
            (F.col("p") + 1).cast("int").alias("position"),
            F.element_at(names, F.col("e.idx") + 1).alias("category"),
            (-F.col("e.neg")).alias("weight"),
        )
        .filter(F.col("weight") > threshold)
    )


def select_users(pinners: DataFrame, ids: DataFrame, key: str = "pinner_id") -> DataFrame:
    """Profiles whose id is in ``ids``, each once; unknown ids give no row."""
    return pinners.join(ids.select(key).distinct(), key, "left_semi")
