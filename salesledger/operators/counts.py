"""Counts over the delivered order rows, before any join or cleaning (the run log's figures)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import CANCELLED, COMPLETED, KNOWN_STATUSES, PENDING, is_status


def order_count(orders: DataFrame) -> DataFrame:
    """One row: every delivered order row, copies and corrections included."""
    return orders.agg(F.count(F.lit(1)).alias("orders"))


def _status_counters() -> list:
    return [F.count_if(is_status(COMPLETED)).alias("completed"),
            F.count_if(is_status(PENDING)).alias("pending"),
            F.count_if(is_status(CANCELLED)).alias("cancelled")]


def status_counts(orders: DataFrame) -> DataFrame:
    """Completed, pending and cancelled rows in one pass; an absent status gives 0."""
    return orders.agg(*_status_counters())


def filter_status(orders: DataFrame, status: str = PENDING) -> DataFrame:
    """Order rows whose status equals ``status`` exactly; null never matches."""
    return orders.where(F.col("status") == F.lit(status))


def branch_status_pivot(orders: DataFrame) -> DataFrame:
    """Rows per branch id (null is a group) with one column per status and ``other``."""
    other = ~(is_status(COMPLETED) | is_status(PENDING) | is_status(CANCELLED))
    return orders.groupBy("branch_id").agg(*_status_counters(),
                                           F.count_if(other).alias("other"))


def unknown_status_values(orders: DataFrame) -> DataFrame:
    """Status values outside the three known ones (null included), with their row counts."""
    known = F.col("status").isin(*KNOWN_STATUSES)
    return (orders.where(F.coalesce(~known, F.lit(True)))
            .groupBy("status").agg(F.count(F.lit(1)).alias("rows")))
