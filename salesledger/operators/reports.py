"""The sales reports over consolidated lines, and their order-grain and rollup variants.

Line-grain reports follow the chain's published figures: ``sales`` counts lines and an
order's total is added once per line. The order-grain variants count each order row once.
Aggregations run as partial (map-side) and final hash aggregates, so a best-selling
product or a flagship branch never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import order_year, round_money
from salesledger.schemas import REPORT_MONEY


def _revenue(col: str = "order_value") -> F.Column:
    return round_money(F.sum(col), REPORT_MONEY).alias("revenue")


def _keys(keys: list[str], by_status: bool) -> list[str]:
    return [*keys, "status"] if by_status else keys


def product_sales(sales: DataFrame, by_status: bool = False) -> DataFrame:
    """Units and item revenue per product name, best sellers first.

    Item values are already rounded per line; their sum is not multiplied by quantity
    and not rounded again. Products sharing a name merge into one row.
    """
    keys = _keys(["product"], by_status)
    report = sales.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("item_value").cast(REPORT_MONEY).alias("revenue"))
    if by_status:
        return report
    return report.orderBy(F.desc_nulls_last("units_sold"), F.asc_nulls_last("product"))


def country_sales(sales: DataFrame, by_status: bool = False) -> DataFrame:
    """Lines and order revenue per country name (line grain)."""
    keys = _keys(["country"], by_status)
    return sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"), _revenue())


def yearly_branch_sales(sales: DataFrame, by_status: bool = False, ordered: bool = True) -> DataFrame:
    """Lines and order revenue per year, branch name and country name.

    Newest year first (null year last), then highest revenue, then names. The split by
    status, and callers that rank the rows themselves, skip the final global sort.
    """
    keys = _keys(["year", "branch", "country"], by_status)
    report = sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"), _revenue())
    if by_status or not ordered:
        return report
    return sort_yearly(report)


def sort_yearly(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("revenue"),
                          F.asc_nulls_last("branch"), F.asc_nulls_last("country"))


def country_sales_order_grain(located_orders: DataFrame) -> DataFrame:
    """Order rows and order revenue per country, each order row counted once."""
    return located_orders.groupBy("country").agg(F.count(F.lit(1)).alias("sales"), _revenue())


def yearly_branch_sales_order_grain(located_orders: DataFrame) -> DataFrame:
    """Order rows and order revenue per year, branch name and country, once per order row."""
    report = (located_orders.withColumn("year", order_year())
              .groupBy("year", "branch", "country")
              .agg(F.count(F.lit(1)).alias("sales"), _revenue()))
    return sort_yearly(report)


def monthly_product_sales(sales: DataFrame) -> DataFrame:
    """Units and item revenue per calendar month and product name."""
    return sales.groupBy("year", "month", "product").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("item_value").cast(REPORT_MONEY).alias("revenue"))


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Lines and order revenue per branch, with state, country and grand-total subtotals.

    Lines are first summed per (country, state, branch) so the rollup's row expansion
    works on one row per branch rather than on every line; the revenue is rounded only
    after the subtotals are summed, so each level is exact. ``level`` is 3 for branch
    rows down to 0 for the grand total; names below a row's level are null.
    """
    per_branch = sales.groupBy("country", "state", "branch").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("order_value").alias("order_value"))
    rolled = per_branch.rollup("country", "state", "branch").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("order_value").alias("order_value"),
        F.grouping_id().alias("gid"))
    level = (F.lit(3) - F.bit_count("gid")).cast("int")
    return rolled.select(level.alias("level"), "country", "state", "branch", "sales",
                         round_money("order_value", REPORT_MONEY).alias("revenue"))


def branch_product_mix(sales: DataFrame) -> DataFrame:
    """Each product name's share of every branch's lines and units (line grain).

    Branches are named as in the reports (branch and country names). Shares are taken
    over the branch's own lines, so a branch's line shares sum to 1.
    """
    per_product = sales.groupBy("country", "branch", "product").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units_sold"))
    branch_lines = F.sum("lines").over(Window.partitionBy("country", "branch"))
    return per_product.withColumn("line_share", F.col("lines") / branch_lines)
