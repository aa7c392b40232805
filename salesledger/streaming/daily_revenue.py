"""Per-branch daily orders and revenue from arriving files, closing each day late.

A row is late when it lands more than ``grace_days`` (8) days after 00:00 UTC of its
order date; late rows, and rows without branch or date, go to a side table instead of
the result. Because lateness is decided per row from its own two timestamps, the result
does not depend on how arrivals are split into batches.

The running totals are a stateful aggregation keyed by (branch, day) with a watermark on
the day's start: once no row of a day can still be on time, Spark drops its state, so
state holds about a week of branch days. A row dated after the day it arrived (a till
clock error) is keyed by its arrival day instead, so it cannot push the watermark past
days still open; reading the result sums such split keys back per branch and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.schemas import BRANCH_ORDERS, SUM_MONEY
from salesledger.streaming.common import FILES_PER_BATCH, append_files, file_stream, latest_values, write_updates

RESULT = T.StructType([
    T.StructField("branch_id", T.LongType()), T.StructField("order_date", T.DateType()),
    T.StructField("orders", T.LongType()), T.StructField("revenue", SUM_MONEY),
])


_DAY = 86_400_000_000  # microseconds


def _on_time(grace_days: int) -> F.Column:
    delay = F.unix_micros("received_at") - F.unix_date("order_date").cast("long") * _DAY
    return (F.col("branch_id").isNotNull() & F.col("order_date").isNotNull()
            & (delay <= grace_days * _DAY))


def track_daily_revenue(spark: SparkSession, landing: str, updates_dir: str, late_dir: str,
                        checkpoint: str, grace_days: int = 8, files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Process newly landed rows: late ones to ``late_dir``, the rest into the totals."""
    rows = file_stream(spark, landing, BRANCH_ORDERS, files_per_batch=files_per_batch)
    on_time = F.coalesce(_on_time(grace_days), F.lit(False))
    append_files(rows.where(~on_time), late_dir, f"{checkpoint}/late")
    day_start = F.unix_date("order_date").cast("long") * 86400
    arrival_day = F.floor(F.unix_seconds("received_at") / 86400) * 86400
    totals = (rows.where(on_time)
              .withColumn("event_day", F.timestamp_seconds(F.least(day_start, arrival_day)))
              .withWatermark("event_day", f"{grace_days} days")
              .groupBy("branch_id", "order_date", "event_day")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast(SUM_MONEY).alias("revenue")))
    write_updates(totals, updates_dir, f"{checkpoint}/totals")


def read_daily_revenue(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Current totals per branch and order date."""
    split_keys = T.StructType([*RESULT.fields[:2], T.StructField("event_day", T.TimestampType()),
                               *RESULT.fields[2:]])
    latest = latest_values(spark, updates_dir, ["branch_id", "order_date", "event_day"],
                           ["orders", "revenue"], split_keys)
    return (latest.groupBy("branch_id", "order_date")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("revenue").cast(SUM_MONEY).alias("revenue")))
