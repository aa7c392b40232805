"""Running counts of order rows per status value (exact text, null as one value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.schemas import BRANCH_ORDERS
from salesledger.streaming.common import FILES_PER_BATCH, file_stream, latest_values, write_updates

RESULT = T.StructType([T.StructField("status", T.StringType()), T.StructField("rows", T.LongType())])


def count_statuses(spark: SparkSession, landing: str, updates_dir: str, checkpoint: str,
                   files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Update the per-status counts with every row landed since the last run.

    The state holds one counter per status value, so it stays small however long the
    stream runs; each batch writes only the statuses it changed.
    """
    counts = (file_stream(spark, landing, BRANCH_ORDERS, files_per_batch=files_per_batch)
              .groupBy("status").agg(F.count(F.lit(1)).alias("rows")))
    write_updates(counts, updates_dir, checkpoint)


def read_status_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    return latest_values(spark, updates_dir, ["status"], ["rows"], RESULT)
