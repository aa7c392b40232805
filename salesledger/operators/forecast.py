"""Daily demand forecast per product for stock planning.

The forecast for each of the next ``horizon`` days after the cut-off is the product's mean
daily units over the ``lookback`` days up to it, days without sales included. Each line
counts 0 to ``MOST_UNITS`` units: hand-typed quantities hold errors such as 999, which a
plain mean would chase. Only orders of those days are read, once, and joined to their lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
LOOKBACK = 91
MOST_UNITS = 10  # of one line; larger quantities are typing errors


def demand_forecast(orders: DataFrame, items: DataFrame, cutoff: dt.date | None, horizon: int = HORIZON,
                    lookback: int = LOOKBACK) -> DataFrame:
    """Forecast rows (product_id, forecast_date, forecast_units) for days cutoff+1..+horizon.

    Products listed are those with units in the ``horizon`` days up to the cut-off. Without
    a cut-off (no dated order) there is no forecast.
    """
    c = F.lit(cutoff).cast("date")
    recent = orders.where(F.col("order_date").between(F.date_sub(c, lookback - 1), c)).select("order_id", "order_date")
    lines = items.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()).select("order_id", "product_id", "quantity")
    units = F.greatest(F.lit(0), F.least("quantity", F.lit(MOST_UNITS)))
    level = (recent.join(lines, "order_id").groupBy("product_id")
             .agg((F.sum(units) / lookback).alias("level"), F.max("order_date").alias("last_sold"))
             .where(F.col("last_sold") > F.date_sub(c, horizon)))
    return level.select(
        "product_id",
        F.explode(F.sequence(F.date_add(c, 1), F.date_add(c, horizon))).alias("forecast_date"),
        F.col("level").alias("forecast_units"))
