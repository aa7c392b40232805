"""Streaming removal of repeated deliveries of the same order row.

Two rows are copies when all ten columns are equal (null equal to null). Re-sent
corrections differ in file name and arrival time, so they are kept. A copy arrives
within a day of the original, so the dedup state for a row is dropped once the event
time (``received_at``) watermark is a day past it: state stays bounded by a day of rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesledger.schemas import BRANCH_ORDERS
from salesledger.streaming.common import FILES_PER_BATCH, append_files, file_stream


def dedup_orders(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                 copy_window: str = "1 day", files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Append each distinct order row once to ``table_dir``."""
    stream = (file_stream(spark, landing, BRANCH_ORDERS, files_per_batch=files_per_batch)
              .withWatermark("received_at", copy_window)
              .dropDuplicatesWithinWatermark(BRANCH_ORDERS.fieldNames()))
    append_files(stream, table_dir, checkpoint)
