"""Totals over what came before each row, as known at that moment.

A window over all earlier rows of a key would put a viral pin's whole history
into one task.  Here time is cut into spans.  Totals per key and span are few; running sums over
them say what each span starts with.  Only rows of one key and one span are
ordered together, so the history of a hot key fills many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seconds of one span: a week.
SPAN = 7 * 86_400


def earlier_totals(rows: DataFrame, key: str, values: dict[str, Column], time: str = "event_ts", span: int = SPAN) -> DataFrame:
    """``rows`` with each named sum over the rows of the same key whose time is strictly smaller; 0 without any.

    ``time`` holds whole seconds and, like ``key``, no nulls.
    """
    spanned = rows.withColumn("_span", F.col(time) - F.pmod(F.col(time), F.lit(span)))
    before = Window.partitionBy(key, "_span").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    earlier_spans = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    totals = spanned.groupBy(key, "_span").agg(*(F.sum(v).alias(name) for name, v in values.items()))
    start = totals.select(key, "_span", *(F.sum(name).over(earlier_spans).alias(f"_start_{name}") for name in values))
    within = spanned.select("*", *(F.sum(v).over(before).alias(f"_within_{name}") for name, v in values.items()))
    added = [(F.coalesce(f"_start_{name}", F.lit(0)) + F.coalesce(f"_within_{name}", F.lit(0))).alias(name) for name in values]
    return within.join(start, [key, "_span"]).select(*rows.columns, *added)


def point_in_time_features(interactions: DataFrame) -> DataFrame:
    """Every interaction with the engagement its pinner and its pin had before it."""

    def of(kind: str) -> Column:
        return (F.col("interaction_type") == kind).cast("bigint")

    one, weight = F.lit(1).cast("bigint"), F.col("weight")
    by_user = {"user_interactions": one, "user_saves": of("save"), "user_clicks": of("click"), "user_closeups": of("close_up"), "user_weight": weight}
    rows = earlier_totals(interactions, "pinner_id", by_user)
    rows = earlier_totals(rows, "pin_id", {"pin_interactions": one, "pin_weight": weight})

    def mean(side: str) -> Column:
        return F.coalesce(F.try_divide(f"{side}_weight", f"{side}_interactions"), F.lit(0.0)).cast("double").alias(f"{side}_avg_weight")

    users = ["user_interactions", "user_saves", "user_clicks", "user_closeups"]
    return rows.select("pinner_id", "pin_id", "event_ts", "weight", "split", *users, mean("user"), "pin_interactions", mean("pin"))
