"""When branches are busy, by the kitchen clock (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import utc_date, utc_hour
from salesledger.schemas import SUM_MONEY


def hourly_sales(current: DataFrame, times: DataFrame) -> DataFrame:
    """Orders and revenue per branch and hour in which the order was placed."""
    placed = times.groupBy("branch_id", "order_id").agg(F.min("ordered_at").alias("ordered_at")).where(F.col("ordered_at").isNotNull())
    hours = (current.join(placed, ["branch_id", "order_id"]).groupBy("branch_id", utc_hour("ordered_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast(SUM_MONEY).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("branch_id")).cast("double")
    return hours.withColumn("revenue_share", F.col("revenue").cast("double") / F.nullif(total, F.lit(0.0)))


def peak_hour_staffing(times: DataFrame) -> DataFrame:
    """Orders and the most orders open at once, per branch, weekday (1 = Monday) and hour.

    An order opens when placed and closes when ready. Openings less closings are summed up over
    each branch's days first and then within each day, so no task holds all of a branch's orders.
    """
    rows = times.distinct().where(F.col("ordered_at").isNotNull())
    opens = F.coalesce(F.col("ready_at") > F.col("ordered_at"), F.lit(False))
    moments = (rows.select("branch_id", F.col("ordered_at").alias("at"), opens.cast("int").alias("change"), F.lit(1).alias("placed"))
               .unionByName(rows.where(opens).select("branch_id", F.col("ready_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("placed")))
               .groupBy("branch_id", "at").agg(F.sum("change").alias("change"), F.sum("placed").alias("placed"))
               .withColumn("day", utc_date("at")))
    weekday = (F.weekday("day") + 1).cast("int")
    earlier = Window.partitionBy("branch").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy(F.col("branch_id").alias("branch"), F.col("day").alias("date"), weekday.alias("weekday"))
            .agg(F.sum("change").alias("left_open"), F.max("placed").alias("any"))
            .select("branch", "date", "weekday", F.coalesce(F.sum("left_open").over(earlier), F.lit(0)).alias("carried"),
                    F.count_if(F.col("any") > 0).over(Window.partitionBy("branch", "weekday")).alias("days")))
    so_far = Window.partitionBy("branch_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("open", F.sum("change").over(so_far))
            .join(days, F.col("branch_id").eqNullSafe(F.col("branch")) & (F.col("day") == F.col("date")))
            .where("placed > 0").groupBy("branch_id", "weekday", utc_hour("at").alias("hour"))
            .agg(F.sum("placed").alias("orders"), (F.sum("placed") / F.first("days")).alias("orders_per_day"),
                 F.max(F.col("open") + F.col("carried")).alias("peak_open")))
