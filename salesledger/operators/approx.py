"""Bounded-memory estimates: distinct counts, quantiles and the most frequent products.

Each estimate keeps a fixed-size sketch per group (HyperLogLog++ registers, a
Greenwald-Khanna summary, a counter per product), merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.quality import branch_product_pairs
from salesledger.schemas import MONEY

# Relative standard deviation of the distinct-count sketch (HyperLogLog++ with 2^14 registers).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_per_branch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimated number of different non-null products each branch has sold."""
    return (branch_product_pairs(orders, items).groupBy("branch_id")
            .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).alias("distinct_products")))


def approx_order_value_quantiles(located_orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile order value per country, with the exact count."""
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (located_orders.where(F.col("order_value").isNotNull())
            .groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country", "n", *[F.col("q")[i].cast(MONEY).alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_products(items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products on most lines.

    Counts are summed per task before the shuffle (one counter per product seen), so
    the memory used grows with the menu, not with the lines; the top rows are then
    taken with a bounded sort.
    """
    counts = (items.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    return counts.orderBy(F.desc("lines"), F.asc("product_id")).limit(top)
