"""The current-orders and order-history tables: delivered rows merged by (branch, order number).

A table is kept in parts by a hash of branch and order number. A merge reads and rewrites only
the parts that the batch's orders fall in, keeping the latest delivery per key (see
``operators.current``), or all with their periods (see ``operators.deliveries``). The new parts
are released together (see ``plans.releases``), so an interrupted merge leaves the table as it
was and can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesledger.operators.current import merge_orders
from salesledger.operators.deliveries import extend_history
from salesledger.plans.releases import new_run, read_part_folders, release, released_parts, run_folder
from salesledger.schemas import BRANCH_ORDERS, ORDER_HISTORY

PARTS = 32
SHARES = 4  # of a part, each merged and written by one task
_TABLE = "orders"


def _merge(spark: SparkSession, table_dir: str, batch: DataFrame, schema: StructType,
           merged: Callable[[DataFrame | None, DataFrame, Sequence[str]], DataFrame]) -> list[str]:
    part = F.pmod(F.xxhash64("branch_id", "order_id"), F.lit(PARTS)).alias("part")
    share = F.pmod(F.xxhash64("order_id", "branch_id"), F.lit(SHARES)).alias("share")
    touched = sorted(str(r.part) for r in batch.select(part).distinct().collect())
    if touched:
        known, run = released_parts(spark, table_dir).get(_TABLE, {}), new_run()
        stored = read_part_folders(spark, table_dir, _TABLE, {p: known[p] for p in touched if p in known}, schema)
        rows = merged(stored.select("*", part, share), batch.select("*", part, share), ["part", "share"])
        rows.drop("share").write.partitionBy("part").parquet(run_folder(table_dir, _TABLE, run))
        release(spark, table_dir, run, {_TABLE: touched})
    return touched


def upsert_orders(spark: SparkSession, table_dir: str, batch: DataFrame) -> list[str]:
    """Merge ``batch`` into the current-orders table; return the parts that were rewritten."""
    return _merge(spark, table_dir, batch, BRANCH_ORDERS, merge_orders)


def record_versions(spark: SparkSession, table_dir: str, batch: DataFrame) -> list[str]:
    """Add the deliveries of ``batch`` to the order history; return the parts that were rewritten."""
    return _merge(spark, table_dir, batch, ORDER_HISTORY, extend_history)


def read_current(spark: SparkSession, table_dir: str, schema: StructType = BRANCH_ORDERS) -> DataFrame:
    """The table after the last merge; empty before the first."""
    return read_part_folders(spark, table_dir, _TABLE, released_parts(spark, table_dir).get(_TABLE, {}), schema)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The order history after the last merge; empty before the first."""
    return read_current(spark, table_dir, ORDER_HISTORY)
