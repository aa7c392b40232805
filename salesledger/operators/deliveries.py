"""What later deliveries did to orders: refunds, restated months and the history of versions.

All take the delivered order rows of the daily files and of the closing corrections together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesledger.functions import CANCELLED, COMPLETED, is_status, order_month, order_year, utc_date
from salesledger.schemas import ORDER_COLUMNS, SUM_MONEY


def _of_order() -> WindowSpec:
    return Window.partitionBy("branch_id", "order_id")


def refund_watch(deliveries: DataFrame) -> DataFrame:
    """Orders re-sent from completed to cancelled, per branch and month of the first such cancellation.

    ``refunded_value`` sums the largest value under which each order was completed before.
    """
    rows = (deliveries.where(F.col("branch_id").isNotNull() & F.col("status").isin(COMPLETED, CANCELLED))
            .groupBy("branch_id", "order_id", "status", "received_at").agg(F.max("order_value").alias("order_value")))
    completed = F.min(F.when(is_status(COMPLETED), F.col("received_at"))).over(_of_order())
    refund = F.min(F.when(is_status(CANCELLED) & (F.col("received_at") > F.col("completed")), F.col("received_at"))).over(_of_order())
    refunded = (rows.withColumn("completed", completed).withColumn("refund", refund)
                .where(is_status(COMPLETED) & (F.col("received_at") < F.col("refund")))
                .groupBy("branch_id", "order_id", "refund").agg(F.max("order_value").alias("value")))
    day = utc_date("refund")
    return (refunded.groupBy("branch_id", F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(F.count(F.lit(1)).alias("refunds"), F.sum("value").cast(SUM_MONEY).alias("refunded_value")))


def month_close_restatement(deliveries: DataFrame) -> DataFrame:
    """Each branch's completed revenue as known when the month closed, and as known now.

    A month closes as the second day of the next one begins (UTC). A delivery stands until the
    order's next one, so it counts at the close if it came before and its successor did not.
    """
    last_first = ["received_at", "source_file", "order_date", "status", "order_value"]
    close = F.timestamp_seconds(F.unix_date(F.date_add(F.last_day("order_date"), 2)).cast("long") * 86400)
    replaced = F.lead("received_at").over(_of_order().orderBy(*last_first))
    states = (deliveries.where(F.col("branch_id").isNotNull() & F.col("order_date").isNotNull())
              .select("branch_id", "order_id", *last_first).withColumn("replaced", replaced)
              .withColumn("at_close", (F.col("received_at") < close) & (F.col("replaced").isNull() | (F.col("replaced") >= close)))
              .where(is_status(COMPLETED) & (F.col("at_close") | F.col("replaced").isNull())))

    def total(counts: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(counts, F.col("order_value"))), F.lit(0)).cast(SUM_MONEY)

    return (states.groupBy("branch_id", order_year().alias("year"), order_month().alias("month"))
            .agg(total(F.col("at_close")).alias("closed_revenue"), total(F.col("replaced").isNull()).alias("current_revenue"))
            .withColumn("difference", (F.col("current_revenue") - F.col("closed_revenue")).cast(SUM_MONEY)))


def order_history(deliveries: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Every distinct delivery of an order with the time at which a later one replaced it.

    Versions received at the same time share their period. The open version has no ``valid_to``.
    ``dealt_by`` names further columns that follow from branch and order number. Rows are then
    shuffled once, by these, and stay so in the result, which has them too.
    """
    rows = deliveries.select(*ORDER_COLUMNS, *dealt_by)
    later = Window.partitionBy(*dealt_by, "branch_id", "order_id").orderBy(-F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.repartition(*dealt_by) if dealt_by else rows).distinct().withColumn("valid_to", F.min("received_at").over(later))


def extend_history(history: DataFrame | None, batch: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """The history with a batch of deliveries added: replaced versions closed, known ones left as they are."""
    return order_history(batch if history is None else history.select(*ORDER_COLUMNS, *dealt_by).unionByName(batch), dealt_by)
