"""Outcome counts of engagement-log deliveries as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecrec.operators.interactions import event_validation_report
from vecrec.sources.tables import PIN_EVENTS_SCHEMA


def watch_deliveries(spark: SparkSession, folder: str, report_path: str, checkpoint: str, available_now: bool = True):
    """Start a stream that validates each micro-batch of new delivery files.

    Each batch's rows are counted by outcome (replayed copy within the batch,
    null pin, no weight, non-positive, valid) and written under
    ``report_path/batch_id=<id>``; reading ``report_path`` gives the batch id
    as a column.  A batch that is run again after a failure replaces its own
    folder, so the report stays exact although batches are delivered at least
    once.  ``checkpoint`` must be on shared storage.
    """
    stream = spark.readStream.schema(PIN_EVENTS_SCHEMA).parquet(folder)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        event_validation_report(batch).write.mode("overwrite").parquet(f"{report_path.rstrip('/')}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
