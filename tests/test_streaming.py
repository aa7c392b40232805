"""Streaming jobs on small landed files: restart from saved progress, exactly once."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from salesledger import schemas
from salesledger.streaming import daily_revenue, status_counts
from tests.builders import BRANCHES, COUNTRIES, PRODUCTS, STATES, order

T0 = dt.datetime(2024, 3, 2, 0, 5)


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_status_counts_and_daily_revenue_survive_restart(spark, scratch):
    landing = f"{scratch}/landing"
    day = dt.date(2024, 3, 1)
    late = order(10, 9, value="5.00", day=day, received=dt.datetime(2024, 3, 9, 0, 0, 1))
    rows1 = [order(10, 1, value="10.00", day=day, received=T0), order(10, 2, value=None, day=day, status=None, received=T0)]
    rows2 = [order(10, 3, value="2.50", day=day, received=dt.datetime(2024, 3, 9)), late,
             order(None, 4, received=T0 + dt.timedelta(days=7))]

    def run():
        status_counts.count_statuses(spark, landing, f"{scratch}/s", f"{scratch}/s_ckpt")
        daily_revenue.track_daily_revenue(spark, landing, f"{scratch}/d", f"{scratch}/late", f"{scratch}/d_ckpt")

    _land(spark, rows1, schemas.BRANCH_ORDERS, landing)
    run()
    _land(spark, rows2, schemas.BRANCH_ORDERS, landing)
    run()
    run()
    counts = {r.status: r.rows for r in status_counts.read_status_counts(spark, f"{scratch}/s").collect()}
    assert counts == {"Finalizado": 4, None: 1}
    [day_row] = daily_revenue.read_daily_revenue(spark, f"{scratch}/d").collect()
    assert (day_row.branch_id, day_row.orders, day_row.revenue) == (10, 3, D("12.5000"))
    assert sorted(r.order_id for r in spark.read.parquet(f"{scratch}/late").collect()) == [4, 9]
