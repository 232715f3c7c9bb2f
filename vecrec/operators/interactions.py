"""Cleaning the engagement log into positive interactions split by time.

The order of steps is fixed: weight each event, keep the strongest event per
(pinner, pin), keep positive pairs, then label each pinner's last pair test and
the one before val.  Every step is a grouped aggregate or a key-preserving
join, so a heavy pinner or a viral pin never lands whole in one task:

* the per-pair choice is a ``max`` over a struct key with map-side partial
  aggregation, so replayed or repeated events collapse before the shuffle;
* the split finds each pinner's two latest pairs with a ``row_number <= 2``
  window that Spark trims per partition before its shuffle, and then labels
  the pairs by a join on the pair key, which the deduplicated table is
  already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.functions.weights import weight_of

EVENT_COLUMNS = ["event_id", "pinner_id", "pin_id", "interaction_type", "event_ts", "received_at"]
PAIR_COLUMNS = ["pinner_id", "pin_id", "event_id", "interaction_type", "event_ts", "weight"]
SPLITS = ("train", "val", "test")


def event_weights(events: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Every raw event with its engagement weight (null for unknown types)."""
    return events.select(*EVENT_COLUMNS, weight_of("interaction_type", weights).alias("weight"))


def dedupe_strongest(weighted: DataFrame) -> DataFrame:
    """One whole event per (pinner, pin): highest weight, then latest, then largest id.

    A null weight ranks below every weight, so a pair keeps an unknown event
    type only when it has nothing else.  Rows without a pin are dropped.
    """
    key = F.struct(
        F.col("weight").isNotNull().alias("has_weight"),
        F.col("weight"),
        F.col("event_ts"),
        F.col("event_id"),
        F.col("interaction_type"),
    )
    best = (
        weighted.filter(F.col("pin_id").isNotNull() & F.col("pinner_id").isNotNull())
        .groupBy("pinner_id", "pin_id")
        .agg(F.max(key).alias("best"))
    )
    return best.select(
        "pinner_id",
        "pin_id",
        F.col("best.event_id").alias("event_id"),
        F.col("best.interaction_type").alias("interaction_type"),
        F.col("best.event_ts").alias("event_ts"),
        F.col("best.weight").alias("weight"),
    )


def positive_events(pairs: DataFrame) -> DataFrame:
    """Pairs whose strongest event has a positive weight."""
    return pairs.filter(F.col("weight") > 0)


def temporal_split(pairs: DataFrame, user: str = "pinner_id", item: str = "pin_id", ts: str = "event_ts") -> DataFrame:
    """Label each user's last pair 'test', the one before 'val' and the rest 'train'.

    Pairs are ordered by time, then item id.  One pair gives test only; two
    give val and test.  The cut is per user, never one global time.
    """
    latest = Window.partitionBy(user).orderBy(F.col(ts).desc(), F.col(item).desc())
    last_two = (
        pairs.select(user, item, ts)
        .withColumn("recency", F.row_number().over(latest))
        .filter(F.col("recency") <= 2)
        .select(user, item, "recency")
    )
    split = (
        F.when(F.col("recency") == 1, F.lit("test"))
        .when(F.col("recency") == 2, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return pairs.join(last_two, [user, item], "left").withColumn("split", split).drop("recency")


def clean_interactions(events: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Raw log to one positive, split-labelled interaction per (pinner, pin)."""
    pairs = positive_events(dedupe_strongest(event_weights(events, weights)))
    return temporal_split(pairs).select(*PAIR_COLUMNS, "split")


def drop_counts(events: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Raw rows the cleaning drops for a null pin id or for having no weight."""
    w = weight_of("interaction_type", weights)
    return events.agg(
        F.count_if(F.col("pin_id").isNull()).alias("null_pin_rows"),
        F.count_if(F.col("pin_id").isNotNull() & w.isNull()).alias("no_weight_rows"),
        F.count(F.lit(1)).alias("raw_rows"),
    )


OUTCOMES = ("replayed_copy", "null_pin", "no_weight", "non_positive", "valid")


def outcome_of(weights: dict[str, int] | None = None):
    """Per-row outcome, in precedence order, for rows that are first copies."""
    w = weight_of("interaction_type", weights)
    return (
        F.when(F.col("pin_id").isNull(), F.lit("null_pin"))
        .when(w.isNull(), F.lit("no_weight"))
        .when(w <= 0, F.lit("non_positive"))
        .otherwise(F.lit("valid"))
    )


def event_validation_report(events: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Count raw rows by what cleaning does with them.

    Replayed copies are identical, so each event's outcome is that of any of
    its rows; all but one row of a replayed event count as 'replayed_copy'.
    The counts are per-event first (an aggregate keyed by event id) and then
    one small global aggregate, so the rows column sums to the input size.
    """
    per_event = (
        events.select("event_id", outcome_of(weights).alias("outcome"))
        .groupBy("event_id", "outcome")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    sums = [
        F.sum(F.when(F.col("copies") > 1, F.col("copies") - 1).otherwise(0)).alias("replayed_copy_rows"),
        F.count_if(F.col("copies") > 1).alias("replayed_copy_events"),
    ]
    for o in OUTCOMES[1:]:
        sums.append(F.count_if(F.col("outcome") == o).alias(f"{o}_rows"))
        sums.append(F.count_if(F.col("outcome") == o).alias(f"{o}_events"))
    totals = per_event.agg(*sums)
    stack = ", ".join(f"'{o}', coalesce({o}_rows, 0), coalesce({o}_events, 0)" for o in OUTCOMES)
    return totals.selectExpr(f"stack({len(OUTCOMES)}, {stack}) as (outcome, rows, events)").select(
        "outcome", F.col("rows").cast("bigint"), F.col("events").cast("bigint")
    )


def quarantine_rows(events: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Raw rows that cleaning cannot use: a null pin id or no weight."""
    w = weight_of("interaction_type", weights)
    return events.filter(F.col("pin_id").isNull() | w.isNull()).withColumn(
        "reason", F.when(F.col("pin_id").isNull(), F.lit("null_pin")).otherwise(F.lit("no_weight"))
    )


def union_splits(parts: list[DataFrame]) -> DataFrame:
    """Bag union of split tables by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
