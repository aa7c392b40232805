"""Products bought together: pair counts over order baskets, with support, confidence and lift.

A basket is the set of non-null products of one order number. A pair can only reach the
minimum basket count if each of its products does, so baskets are first cut to those
frequent products (the a-priori rule; exact, it drops no qualifying pair). Pairs are
then formed inside each basket by joining the basket table with itself on the order
number and counted with a partial aggregate. A basket holds at most one row per menu
product, so the pairs one basket yields are bounded by the menu size, not by the data.
The per-product tables are aggregates whose size is only known at run time; adaptive
execution measures them and broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def product_pair_affinity(items: DataFrame, min_share: float = 0.0005, min_baskets: int = 2) -> DataFrame:
    """Pairs (a < b) held by at least max(min_baskets, ceil(min_share * N)) baskets."""
    baskets = items.select("order_id", "product_id").distinct()
    n = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(min_baskets), F.ceil(F.lit(min_share) * n))
    holding = (baskets.where(F.col("product_id").isNotNull())
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("holding")))
    frequent = holding.where(F.col("holding") >= threshold)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= threshold))
    ha = frequent.select(F.col("product_id").alias("product_a"), F.col("holding").alias("holding_a"))
    hb = frequent.select(F.col("product_id").alias("product_b"), F.col("holding").alias("holding_b"))
    scored = pairs.join(ha, "product_a").join(hb, "product_b")
    n_d = n.cast("double")
    return scored.select(
        "product_a", "product_b", "baskets",
        (F.col("baskets") / n_d).alias("support"),
        (F.col("baskets") / F.col("holding_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("holding_b")).alias("confidence_ba"),
        (F.col("baskets") * n_d / (F.col("holding_a").cast("double") * F.col("holding_b"))).alias("lift"))
