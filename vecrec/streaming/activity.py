"""Daily engagement per pin, kept up to date from the event log as it arrives.

The stream remembers the ids of the events it has counted, so copies count once
however late they come.  Every micro-batch writes its own counts per pin and day to its own
folder and replaces them if it is run again after a failure.  The table is the sum
of all batches, so neither the order of arrival nor the cut into batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.functions.weights import EVENT_WEIGHTS
from vecrec.sources.tables import PIN_EVENTS_SCHEMA

# Count column of each event type.
COUNTS = {"save": "saves", "close_up": "closeups", "click": "clicks", "hide": "hides"}


def count_activity(spark: SparkSession, events_path: str, folder: str, available_now: bool = True):
    """Start, or go on with, the stream that counts the events at ``events_path`` into ``folder``, which must be on shared storage."""
    events = spark.readStream.schema(PIN_EVENTS_SCHEMA).parquet(events_path)
    counted = events.where(F.col("pin_id").isNotNull() & F.col("interaction_type").isin(list(COUNTS)))
    day = F.date_from_unix_date(F.floor(F.col("event_ts") / 86_400).cast("int")).alias("day")
    once = counted.select("event_id", "pin_id", "interaction_type", day).dropDuplicates(["event_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kinds = [F.count_if(F.col("interaction_type") == kind).alias(name) for kind, name in COUNTS.items()]
        batch.groupBy("pin_id", "day").agg(*kinds).write.mode("overwrite").parquet(f"{folder}/counts/batch_id={batch_id}")

    writer = once.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{folder}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def pin_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all batches so far, with the weighted ``strength`` of each pin and day."""
    kinds = ", ".join(f"{name} bigint" for name in COUNTS.values())
    parts = spark.read.schema(f"pin_id bigint, day date, {kinds}").parquet(f"{folder}/counts")
    total = parts.groupBy("pin_id", "day").agg(*(F.sum(name).alias(name) for name in COUNTS.values()))
    strength = sum(F.col(name) * EVENT_WEIGHTS[kind] for kind, name in COUNTS.items())
    return total.select("pin_id", "day", *COUNTS.values(), strength.cast("bigint").alias("strength"))
