"""Backfill: rebuild the consolidated table for a range of order dates.

The consolidated table is stored partitioned by ``order_date``. A backfill recomputes
only the lines of orders dated in the range (the date filter reaches the order scan)
and replaces those dates' partitions with a dynamic partition overwrite, so every
other date stays untouched and rerunning a range gives the same table. A date of the
range that no longer has any line is overwritten with an empty partition. Rows are
rebalanced by date before the write, which groups a date's rows into few files while
adaptive execution still splits a date that holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators.consolidate import consolidate
from salesledger.plans.storage import exists, read_back
from salesledger.schemas import CONSOLIDATED
from salesledger.sources.tables import SalesTables


def backfill_dates(tables: SalesTables, table_path: str, first: dt.date | str,
                   last: dt.date | str) -> None:
    """Replace the partitions of order dates ``first`` to ``last`` (inclusive)."""
    _rebuild(tables, table_path, F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def consolidate_arrivals(tables: SalesTables, new_orders: DataFrame, new_items: DataFrame, table_path: str) -> list[dt.date]:
    """Rebuild the order dates that newly arrived rows affect; return them.

    ``tables`` already hold the new rows. A new order row affects its own date; a new line the
    dates of all orders with its number.
    """
    reached = tables.orders.join(new_items.select("order_id").distinct(), "order_id", "left_semi")
    dates = new_orders.select("order_date").union(reached.select("order_date")).where("order_date IS NOT NULL").distinct()
    days = sorted(r.order_date for r in dates.collect())
    if days:
        _rebuild(tables, table_path, F.col("order_date").isin(days))
    return days


def _rebuild(tables: SalesTables, table_path: str, chosen: Column) -> None:
    scoped = SalesTables(tables.orders.where(chosen), tables.items, tables.products,
                         tables.branches, tables.states, tables.countries)
    fresh = consolidate(scoped)
    emptied = _stored_dates(tables.orders.sparkSession, table_path, chosen)
    if emptied:
        emptied -= {r["order_date"] for r in fresh.select("order_date").distinct().collect()}
    (fresh
     .hint("rebalance", "order_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_date").parquet(table_path))
    for day in sorted(emptied):
        fresh.drop("order_date").limit(0).write.mode("overwrite").parquet(f"{table_path}/order_date={day}")


def _stored_dates(spark: SparkSession, table_path: str, chosen: Column) -> set[dt.date]:
    """The chosen dates that the table holds, at most one for each day."""
    if not exists(spark, table_path):
        return set()
    return {r["order_date"] for r in read_consolidated(spark, table_path).where(chosen).select("order_date").distinct().collect()}


def read_consolidated(spark: SparkSession, table_path: str) -> DataFrame:
    """The date-partitioned consolidated table, in the declared column order."""
    return read_back(spark, table_path, CONSOLIDATED)
