"""Branch and calendar metrics over current orders (one row per branch and order number).

Every metric first reduces orders to one row per (branch, day) or (branch, month) with a
partial aggregate, so windows run over at most one row per branch and calendar day: a
flagship branch adds days, never raw rows, to its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import CANCELLED, COMPLETED, PENDING, is_status, order_month, order_year
from salesledger.schemas import SUM_MONEY


def _with_branch_and_date(current: DataFrame) -> DataFrame:
    return current.where(F.col("branch_id").isNotNull() & F.col("order_date").isNotNull())


def _money_sum(col: str = "order_value") -> F.Column:
    return F.sum(col).cast(SUM_MONEY)


def _day_number(col: str = "order_date") -> F.Column:
    return F.unix_date(F.col(col))


def daily_branch_sales(current: DataFrame) -> DataFrame:
    """Orders, revenue and completed orders per branch and business day."""
    return (_with_branch_and_date(current).groupBy("branch_id", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue"),
                 F.count_if(is_status(COMPLETED)).alias("completed")))


def monthly_branch_sales(current: DataFrame, branches: DataFrame) -> DataFrame:
    """Orders and revenue per branch and calendar month, with the branch name if known."""
    monthly = (_with_branch_and_date(current)
               .groupBy("branch_id", order_year().alias("year"), order_month().alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue")))
    return (monthly.join(branches.select("branch_id", "branch"), "branch_id", "left")
            .select("branch_id", "year", "month", "branch", "orders", "revenue"))


def channel_mix(current: DataFrame) -> DataFrame:
    """Orders, revenue and share of the branch's orders per branch and channel."""
    per_channel = (current.where(F.col("branch_id").isNotNull())
                   .groupBy("branch_id", "channel")
                   .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue")))
    branch_total = F.sum("orders").over(Window.partitionBy("branch_id"))
    return per_channel.withColumn("order_share", F.col("orders") / branch_total)


def basket_value_by_channel(located: DataFrame, items: DataFrame) -> DataFrame:
    """Mean distinct lines and mean value per order by country and channel.

    ``located`` holds current orders with their country's name. An order without lines
    counts 0 lines; missing order values are left out of the mean.
    """
    lines = items.groupBy("order_id").agg(F.count_distinct("item_id").alias("lines"))
    return (located.select("order_id", "country", "channel", "order_value").join(lines, "order_id", "left")
            .groupBy("country", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg(F.coalesce("lines", F.lit(0))).alias("mean_lines"),
                 (F.sum("order_value").cast("double") / F.nullif(F.count("order_value"), F.lit(0))).alias("mean_value")))


def average_ticket(current: DataFrame) -> DataFrame:
    """Mean order value per branch and channel (exact decimal sum, then one division)."""
    return (current.where(F.col("branch_id").isNotNull() & F.col("order_value").isNotNull())
            .groupBy("branch_id", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("total"))
            .select("branch_id", "channel", "orders",
                    (F.col("total").cast("double") / F.col("orders")).alias("avg_value")))


def delivery_fee_by_state(current: DataFrame, branches: DataFrame, states: DataFrame) -> DataFrame:
    """Deliveries (fee above 0) and fee income per state and year."""
    located = (current.where(F.col("order_date").isNotNull() & (F.col("delivery_fee") > 0))
               .join(branches.select("branch_id", "state_id"), "branch_id")
               .join(states.select("state_id", "state"), "state_id"))
    return (located.groupBy("state_id", order_year().alias("year"), "state")
            .agg(F.count(F.lit(1)).alias("deliveries"), _money_sum("delivery_fee").alias("fee_total"))
            .select("state_id", "year", "state", "deliveries", "fee_total"))


def branch_yoy_growth(current: DataFrame) -> DataFrame:
    """Revenue per branch and year against the same branch's previous calendar year."""
    yearly = (_with_branch_and_date(current).groupBy("branch_id", order_year().alias("year"))
              .agg(_money_sum().alias("revenue")))
    previous = yearly.select("branch_id", (F.col("year") + 1).alias("year"),
                             F.col("revenue").alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return (yearly.join(previous, ["branch_id", "year"], "left")
            .select("branch_id", "year", "revenue", "prev_revenue", growth.alias("growth")))


def _daily_revenue(current: DataFrame) -> DataFrame:
    return (_with_branch_and_date(current).groupBy("branch_id", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(_money_sum(), F.lit(0).cast(SUM_MONEY)).alias("revenue")))


def running_branch_revenue(current: DataFrame) -> DataFrame:
    """Each branch's daily revenue and its running total up to that day."""
    w = (Window.partitionBy("branch_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_daily_revenue(current)
            .select("branch_id", "order_date", "revenue",
                    F.sum("revenue").over(w).cast(SUM_MONEY).alias("cumulative")))


def rolling_7day_branch_sales(current: DataFrame) -> DataFrame:
    """Orders and revenue over the seven calendar days ending on each active branch day."""
    w = Window.partitionBy("branch_id").orderBy(_day_number()).rangeBetween(-6, 0)
    return (_daily_revenue(current)
            .select("branch_id", "order_date",
                    F.sum("orders").over(w).cast("bigint").alias("orders_7d"),
                    F.sum("revenue").over(w).cast(SUM_MONEY).alias("revenue_7d")))


def cancellation_rate(current: DataFrame) -> DataFrame:
    """Share of orders with status exactly 'Cancelado' per branch and month."""
    return (_with_branch_and_date(current)
            .groupBy("branch_id", order_year().alias("year"), order_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_status(CANCELLED)).alias("cancelled"))
            .withColumn("rate", F.col("cancelled") / F.col("orders")))


def pending_order_aging(current: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """Current orders still pending on ``as_of`` (default: the latest order date delivered).

    The default date is a scalar subquery, evaluated by Spark at run time.
    """
    as_of_col = (orders.agg(F.max("order_date")).scalar() if as_of is None
                 else F.lit(as_of).cast("date"))
    return (current.where(is_status(PENDING) & F.col("order_date").isNotNull()
                          & (F.col("order_date") <= as_of_col))
            .select("branch_id", "order_id", "order_date", "order_value",
                    F.datediff(as_of_col, F.col("order_date")).cast("int").alias("age_days")))


def branch_activity(current: DataFrame) -> DataFrame:
    """First and last order day, active days and orders per branch."""
    per_day = (current.where(F.col("branch_id").isNotNull())
               .groupBy("branch_id", "order_date").agg(F.count(F.lit(1)).alias("n")))
    return per_day.groupBy("branch_id").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.count("order_date").alias("active_days"), F.sum("n").cast("bigint").alias("orders"))


def weekday_sales(located_current: DataFrame) -> DataFrame:
    """Orders and revenue per country and weekday (1 = Monday ... 7 = Sunday)."""
    return (located_current.where(F.col("order_date").isNotNull())
            .groupBy("country", (F.weekday("order_date") + 1).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue")))


def order_total_reconciliation(current: DataFrame, items: DataFrame) -> DataFrame:
    """Recorded order total against the value of its distinct lines and its delivery fee."""
    lines = (items.distinct().groupBy("order_id")
             .agg(F.sum("item_value").cast(SUM_MONEY).alias("lines_total")))
    difference = (F.col("order_value") - F.col("delivery_fee") - F.col("lines_total")).cast(SUM_MONEY)
    return (current.join(lines, "order_id")
            .select("branch_id", "order_id", "order_value", "delivery_fee", "lines_total",
                    difference.alias("difference")))
