"""Jobs that clean the engagement log and store the time splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecrec.operators import interactions as ops
from vecrec.session import output_dir
from vecrec.sources import stores
from vecrec.sources.tables import read_events, table_path
from vecrec.streaming import activity


def event_weights(spark: SparkSession, base: str) -> DataFrame:
    """Every raw event with the weight of its interaction type."""
    return ops.event_weights(read_events(spark, base))


def dedupe_strongest(spark: SparkSession, base: str) -> DataFrame:
    """One event per (pinner, pin): the strongest, then latest, then largest id."""
    return ops.dedupe_strongest(ops.event_weights(read_events(spark, base)))


def positive_events(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated pairs with a positive weight."""
    return ops.positive_events(dedupe_strongest(spark, base))


def temporal_split(spark: SparkSession, base: str) -> DataFrame:
    """Positive pairs labelled train, val or test by each pinner's own time order."""
    return ops.temporal_split(positive_events(spark, base)).select(
        "pinner_id", "pin_id", "event_ts", "weight", "split"
    )


def interactions_path(spark: SparkSession, base: str) -> str:
    return output_dir(spark, "interactions", table_path(base, "pin_events"))


def store_interactions(spark: SparkSession, base: str, path: str | None = None, force: bool = False) -> str:
    """Clean the log and write the splits, unless a complete output exists.

    Beside the splits it records how many raw rows were dropped for a null
    pin id or a missing weight.  Returns the store's path.
    """
    path = path or interactions_path(spark, base)
    events = read_events(spark, base)
    if stores.write_splits(ops.clean_interactions(events), f"{path}/splits", force=force):
        counts = ops.drop_counts(events).first().asDict()
        stores.write_json(f"{path}/dropped.json", counts)
    return path


def interactions(spark: SparkSession, base: str, splits: list[str] | None = None) -> DataFrame:
    """The stored clean interactions, computing them first when missing."""
    path = store_interactions(spark, base)
    return stores.read_splits(spark, f"{path}/splits", splits)


def prepare_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Clean the raw log into one positive interaction per pair, split by time, and store it."""
    return interactions(spark, base)


def union_splits(spark: SparkSession, base: str) -> DataFrame:
    """The three stored splits read one by one and put back together."""
    path = store_interactions(spark, base)
    parts = [
        stores.read_splits(spark, f"{path}/splits", [name]).select(
            "pinner_id", "pin_id", "interaction_type", "event_ts", "weight", "split"
        )
        for name in ops.SPLITS
    ]
    return ops.union_splits(parts)


def event_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw log rows counted by outcome; unusable rows are written to a quarantine table."""
    events = read_events(spark, base)
    quarantine = output_dir(spark, "quarantine", table_path(base, "pin_events"))
    ops.quarantine_rows(events).write.mode("overwrite").parquet(quarantine)
    return ops.event_validation_report(events)


def stream_pin_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily engagement per pin from the log read as a stream, which goes on where an earlier call stopped."""
    log = table_path(base, "pin_events")
    folder = output_dir(spark, "pin_activity", log)
    # A stream reads folders; as a pattern, the path may also name a single file.
    activity.count_activity(spark, f"{log}*", folder).awaitTermination()
    return activity.pin_activity(spark, folder)


def test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Held-out truth: the test split, one query per row."""
    return interactions(spark, base, ["test"]).select("pinner_id", "pin_id")


__all__ = [
    "event_weights",
    "dedupe_strongest",
    "positive_events",
    "temporal_split",
    "prepare_interactions",
    "union_splits",
    "event_validation_report",
    "interactions",
    "stream_pin_activity",
    "test_rows",
]
