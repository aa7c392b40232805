"""Order and line tables stored by order number, so that joining them shuffles neither.

Each table is written once in buckets of a hash of the order number, sorted within them. Every
later join on the order number then reads matching buckets side by side. That pays off where
the tables are joined more often than they are rewritten. Buckets are recorded in the session's
catalog, which must be a lasting one for other sessions to use them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salesledger.sources.tables import SalesTables


def store_by_order(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` in ``buckets`` by order number, as the catalog's table ``table``."""
    (df.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
     .option("path", path).mode("overwrite").saveAsTable(table))
    return df.sparkSession.table(table)


def with_bucketed_facts(spark: SparkSession, tables: SalesTables, path: str, name: str, buckets: int | None = None) -> SalesTables:
    """``tables`` with orders and lines stored in equal buckets, as ``<name>_orders`` and ``<name>_items``.

    Choose ``buckets`` so that one holds a few hundred megabytes (default: the session's number
    of shuffle partitions).
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return replace(tables, orders=store_by_order(tables.orders, f"{name}_orders", f"{path}/orders", buckets),
                   items=store_by_order(tables.items, f"{name}_items", f"{path}/items", buckets))
