"""Alerts on branch days whose revenue departs sharply from the branch's recent normal.

For each branch day, the history is the branch's daily revenues over the previous 28
calendar days (days with orders only). The baseline is their median and the spread their
median absolute deviation from it; a day needs 14 history days to be judged. A day is
flagged when its revenue lies more than 4.4478 spreads from the baseline (3 standard
deviations for normal data, as 1.4826 * 3 = 4.4478).

The history is a bounded window (at most 28 values) gathered per row with a range frame
over daily totals. The baseline is the window's exact 50th percentile aggregate (the median); the spread is
the median of the history's deviations from it, taken with array functions. Keeping the
baseline a window output (not an inline expression) means the deviations refer to a
plain column instead of re-deriving the median once per history value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.schemas import SUM_MONEY

HISTORY_DAYS = 28
MIN_HISTORY = 14
THRESHOLD = 4.4478


def _median(values: F.Column) -> F.Column:
    s = F.array_sort(values)
    n = F.size(s)
    upper = F.try_element_at(s, (n / 2).cast("int") + 1)
    lower = F.try_element_at(s, F.greatest((n / 2).cast("int"), F.lit(1)))
    return F.when(n % 2 == 1, F.try_element_at(s, ((n + 1) / 2).cast("int"))).otherwise((lower + upper) / 2)


def sales_anomaly_alerts(current: DataFrame) -> DataFrame:
    daily = (current.where(F.col("branch_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("branch_id", "order_date")
             .agg(F.coalesce(F.sum("order_value"), F.lit(0)).cast(SUM_MONEY).alias("revenue")))
    w = (Window.partitionBy("branch_id").orderBy(F.unix_date("order_date"))
         .rangeBetween(-HISTORY_DAYS, -1))
    value = F.col("revenue").cast("double")
    with_history = (daily.select("*", F.collect_list(value).over(w).alias("history"),
                                 F.percentile(value, 0.5).over(w).alias("baseline"))
                    .where(F.size("history") >= MIN_HISTORY))
    deviations = F.transform("history", lambda x: F.abs(x - F.col("baseline")))
    scored = with_history.withColumn("spread", _median(deviations))
    distance = F.abs(F.col("revenue").cast("double") - F.col("baseline"))
    return (scored.where((F.col("spread") > 0) & (distance > THRESHOLD * F.col("spread")))
            .select("branch_id", "order_date", "revenue", "baseline", "spread",
                    F.when(F.col("revenue").cast("double") > F.col("baseline"), "high")
                    .otherwise("low").alias("direction")))
