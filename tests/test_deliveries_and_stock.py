"""Later deliveries, open orders, stock and prices on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesledger.operators import deliveries, kitchen, stock
from salesledger.plans import upsert
from salesledger.schemas import BRANCH_ORDERS, ORDER_ITEMS, OTHER_TABLES
from salesledger.session import run_dir
from tests.builders import item, order

DAY = dt.date(2024, 3, 30)


def at(month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute)


@pytest.fixture
def versions(spark):
    """Order 1 is cancelled after the close, order 2 before it, order 3 only ever cancelled."""
    return spark.createDataFrame([
        order(10, 1, "100.00", day=DAY, received=at(3, 31)), order(10, 1, "100.00", day=DAY, received=at(3, 31)),
        order(10, 1, "90.00", "Cancelado", day=DAY, received=at(4, 2)),
        order(10, 2, "50.00", day=DAY, received=at(3, 31)), order(10, 2, "50.00", "Cancelado", day=DAY, received=at(4, 1)),
        order(10, 3, "7.00", "Cancelado", day=DAY, received=at(3, 31)),
        order(None, 4, "9.00", day=DAY, received=at(3, 31)),
    ], BRANCH_ORDERS)


def test_refunds_count_in_the_month_of_the_cancellation(versions):
    assert [tuple(r) for r in deliveries.refund_watch(versions).collect()] == [(10, 2024, 4, 2, Decimal(150))]


def test_a_delivery_at_the_instant_of_the_close_comes_after_it(versions):
    assert [tuple(r) for r in deliveries.month_close_restatement(versions).collect()] == [(10, 2024, 3, Decimal(100), Decimal(0), Decimal(-100))]


def test_history_is_the_same_in_batches_and_when_a_batch_comes_again(spark, versions):
    table = f"{run_dir(spark, 'history-test')}/history"
    early, late = versions.where("received_at < '2024-04-01'"), versions.where("received_at >= '2024-04-01'")
    for batch in (early, late, late):
        upsert.record_versions(spark, table, batch)
    stored = upsert.read_history(spark, table)
    assert sorted(map(str, stored.collect())) == sorted(map(str, deliveries.order_history(versions).collect()))
    periods = {(r.order_id, r.status): r.valid_to for r in stored.collect()}
    assert periods[1, "Finalizado"] == at(4, 2) and periods[1, "Cancelado"] is None and len(periods) == stored.count() == 6


def test_orders_left_open_at_midnight_count_on_the_next_day(spark):
    times = spark.createDataFrame([
        (10, 1, at(3, 4, 23, 50), at(3, 5, 0, 20)), (10, 2, at(3, 5, 0, 10), at(3, 5, 0, 30)), (10, 3, at(3, 5, 0, 20), None),
        (None, 4, at(3, 5, 0, 10), at(3, 5, 0, 5)),
    ], OTHER_TABLES["order_times"])
    found = {(r.branch_id, r.weekday, r.hour): (r.orders, r.orders_per_day, r.peak_open) for r in kitchen.peak_hour_staffing(times).collect()}
    assert found == {(10, 1, 23): (1, 1.0, 1), (10, 2, 0): (2, 2.0, 2), (None, 2, 0): (1, 1.0, 0)}


def test_a_gap_needs_enough_expected_sale_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(40)]
    orders = spark.createDataFrame([order(10, n, day=d) for n, d in enumerate(days)], BRANCH_ORDERS)
    items = spark.createDataFrame([item(n, 1, 1) for n in [*range(20), *range(35, 40)]], ORDER_ITEMS)
    assert [tuple(r) for r in stock.stockout_suspects(orders, items).collect()] == [(10, 1, days[20], days[34], 15, 25 * 15 / 40)]


def test_prices_far_from_the_median_are_listed(spark):
    items = spark.createDataFrame([item(n, 1, 1, 2, "20.00") for n in range(5)] + [item(5, 1, 1, 1, "100.00"), item(6, 1, 1, 0, "1.00")], ORDER_ITEMS)
    assert [(r.order_id, r.unit_price, r.usual_price) for r in stock.line_price_alerts(items).collect()] == [(5, 100.0, 10.0)]


def test_empty_tables_give_empty_reports(spark):
    orders, items, times = (spark.createDataFrame([], s) for s in (BRANCH_ORDERS, ORDER_ITEMS, OTHER_TABLES["order_times"]))
    for report in (deliveries.refund_watch(orders), deliveries.month_close_restatement(orders), deliveries.order_history(orders),
                   kitchen.hourly_sales(orders, times), kitchen.peak_hour_staffing(times), stock.stockout_suspects(orders, items), stock.line_price_alerts(items)):
        assert report.count() == 0
