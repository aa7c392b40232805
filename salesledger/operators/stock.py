"""Stock planning per branch and product, and signs of empty stock or mistyped prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import CANCELLED, is_status

PLAN_DAYS = 91
COVER_DAYS = 7
SAFETY = 1.645  # standard deviations that cover 95 % of weeks
MOST_UNITS = 100  # of one line; larger quantities are typing errors


def branch_stock_plan(current: DataFrame, orders: DataFrame, items: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """Units of each product that a branch should hold to cover a week's demand.

    Mean and deviation are over all of the last ``PLAN_DAYS`` days, those without sales included.
    """
    last = orders.agg(F.max("order_date")).scalar()
    sold = (current.where((F.col("order_date") > F.date_sub(last, PLAN_DAYS)) & ~F.coalesce(is_status(CANCELLED), F.lit(False)))
            .join(branches.select("branch_id"), "branch_id", "left_semi").select("branch_id", "order_id", "order_date"))
    lines = (items.where(F.col("quantity").between(1, MOST_UNITS)).distinct()
             .join(products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id", "quantity"))
    daily = sold.join(lines, "order_id").groupBy("branch_id", "product_id", "order_date").agg(F.sum("quantity").alias("units"))
    totals = daily.groupBy("branch_id", "product_id").agg(F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    deviation = F.sqrt(PLAN_DAYS * F.col("squares") - F.col("total") * F.col("total")) / PLAN_DAYS
    return (totals.select("branch_id", "product_id", (F.col("total") / PLAN_DAYS).alias("daily_mean"), deviation.alias("daily_sd"))
            .withColumn("target_units", COVER_DAYS * F.col("daily_mean") + SAFETY * F.col("daily_sd") * COVER_DAYS ** 0.5))


def stockout_suspects(orders: DataFrame, items: DataFrame, min_sale_days: int = 10, min_expected: float = 7) -> DataFrame:
    """Runs of a branch's open days without a product that it would usually have sold on ``min_expected`` of them."""
    dated = orders.where(F.col("branch_id").isNotNull() & F.col("order_date").isNotNull()).select("branch_id", "order_id", "order_date")
    days, branch = Window.partitionBy("branch_id").orderBy("order_date"), Window.partitionBy("branch_id")
    calendar = dated.select("branch_id", "order_date").distinct().select(
        "branch_id", "order_date", F.row_number().over(days).alias("day"), F.lag("order_date").over(days).alias("day_before"),
        F.lead("order_date").over(days).alias("gap_start"), F.max("order_date").over(branch).alias("last_date"), F.count("*").over(branch).alias("last_day"))
    sales = (dated.distinct().join(items.where(F.col("product_id").isNotNull()).select("order_id", "product_id"), "order_id")
             .select("branch_id", "product_id", "order_date").distinct().join(calendar, ["branch_id", "order_date"]))
    product = Window.partitionBy("branch_id", "product_id")
    following = product.orderBy("day")
    open_days = F.coalesce(F.lead("day").over(following), F.col("last_day") + 1) - F.col("day") - 1
    return (sales.select("branch_id", "product_id", "gap_start", F.coalesce(F.lead("day_before").over(following), "last_date").alias("gap_end"),
                         open_days.alias("open_days"), F.count("*").over(product).alias("sale_days"),
                         (F.col("last_day") - F.min("day").over(product) + 1).alias("span"))
            .withColumn("expected_days", F.col("sale_days") * F.col("open_days") / F.col("span"))
            .where((F.col("sale_days") >= min_sale_days) & (F.col("open_days") > 0) & (F.col("expected_days") >= min_expected))
            .select("branch_id", "product_id", "gap_start", "gap_end", "open_days", "expected_days"))


def line_price_alerts(items: DataFrame) -> DataFrame:
    """Order lines whose unit price is under half or over twice the product's median."""
    lines = (items.where(F.col("product_id").isNotNull() & F.col("item_value").isNotNull() & (F.col("quantity") >= 1)).distinct()
             .withColumn("unit_price", F.col("item_value").cast("double") / F.col("quantity")))
    usual = lines.groupBy("product_id").agg(F.median("unit_price").alias("usual_price")).where("usual_price > 0")
    return (lines.join(usual, "product_id").where("unit_price < usual_price / 2 OR unit_price > usual_price * 2")
            .select("order_id", "item_id", "product_id", "quantity", "item_value", "received_at", "unit_price", "usual_price"))
