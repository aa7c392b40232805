"""Rankings and shares over already-aggregated reports.

Windows here run after aggregation, so a window partition holds one row per product of
a country or one row per branch of a country and year, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.schemas import REPORT_MONEY


def top_products_per_country(sales: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` product names by units in each country; ties at the cut-off all kept."""
    units = (sales.groupBy("country", "product")
             .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
             .where(F.col("units_sold").isNotNull()))
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("units_sold")))
    return (units.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("country", "product", "units_sold", "rank"))


def branch_rank_in_country(yearly: DataFrame) -> DataFrame:
    """Rank of each yearly branch row by revenue within its year and country.

    Rank is 1 + the number of rows with larger revenue; null revenues share the rank
    after all non-null ones.
    """
    w = Window.partitionBy("year", "country").orderBy(F.desc_nulls_last("revenue"))
    return yearly.select("year", "country", "branch", "revenue", F.rank().over(w).cast("int").alias("rank"))


def product_revenue_share(sales: DataFrame) -> DataFrame:
    """Each product name's item revenue and its share of its country's item revenue."""
    revenue = (sales.groupBy("country", "product")
               .agg(F.sum("item_value").cast(REPORT_MONEY).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("country"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return revenue.select("country", "product", "revenue", share.alias("share"))
