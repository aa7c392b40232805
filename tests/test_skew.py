"""A hot order number (a third of all rows) with skew splitting forced: results stay exact."""

from __future__ import annotations

from salesledger.operators import consolidate, reports
from tests.builders import item, order, tables

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
}


def test_hot_order_number_pairs_exactly(spark):
    # Rows made up for the test: order number 1 is reused by every branch and holds a
    # third of the order rows and of the lines.
    orders = [order(10 + (i % 3), 1, value="1.00") for i in range(60)]
    orders += [order(10 + (i % 3), 100 + i, value="2.00") for i in range(120)]
    items = [item(1, i, 1 + i % 4) for i in range(40)]
    items += [item(100 + i, 1, 1 + i % 4) for i in range(80)]
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        sales = consolidate.consolidate(tables(spark, orders, items))
        rows = reports.country_sales(sales).collect()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    pairs_hot = 60 * 40
    pairs_rest = 80
    assert sum(r.sales for r in rows) == pairs_hot + pairs_rest
    assert sum(r.revenue for r in rows) == pairs_hot * 1 + pairs_rest * 2
