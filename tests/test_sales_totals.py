"""Daily totals kept current by batches: only touched days are rebuilt, and a stopped run changes nothing."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest

from salesledger.plans import sales_totals
from tests.builders import item, order, tables
from tests.oracle import spark_rows


def _day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def _at(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, n, 0, 5)


# Two orders a day, the second without a value on its line; order 7 belongs to two branches.
ORDERS = [order(10, n, day=_day(n // 2 + 1), received=_at(n // 2 + 2)) for n in range(8)] + [order(11, 7, day=_day(4), received=_at(5))]
ITEMS = [item(n, 1, 1 + n % 2, value="5.25" if n % 2 == 0 else None, quantity=2, received=_at(n // 2 + 2)) for n in range(8)]


def _refresh(spark, root, orders, items) -> list[dt.date]:
    t = tables(spark, orders, items)
    return sales_totals.refresh_totals(spark, root, t.orders, t.items)


def _all(spark, root) -> list:
    shown = [sales_totals.read_daily_totals(spark, root), *(sales_totals.read_yearly_totals(spark, root, t) for t in sales_totals.YEARLY)]
    return [sorted(spark_rows(df)[1], key=str) for df in shown]


def test_stopped_run_leaves_the_earlier_tables(spark, scratch, monkeypatch):
    root = f"{scratch}/totals"
    _refresh(spark, root, ORDERS[:4], ITEMS[:4])
    before = _all(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sales_totals, "release", stop)
        with pytest.raises(RuntimeError):
            _refresh(spark, root, ORDERS[4:], ITEMS[4:])
    assert _all(spark, root) == before
    assert _refresh(spark, root, ORDERS[4:], ITEMS[4:]) == [_day(3), _day(4)]
    _refresh(spark, f"{scratch}/whole", ORDERS, ITEMS)
    assert _all(spark, root) == _all(spark, f"{scratch}/whole")


def _steps(plan) -> list[str]:
    """The operators of a physical plan, those that filled a cached table left out."""
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    return [plan.nodeName(), *(step for child in below for step in _steps(child))]


def test_large_batch_is_paired_without_another_shuffle(spark, scratch, monkeypatch):
    root, plans, differences = f"{scratch}/totals", [], sales_totals._differences

    def seen(orders, lines):
        changes = differences(orders, lines)
        plans.append(_steps(changes._jdf.queryExecution().executedPlan().executedPlan()))
        return changes

    monkeypatch.setattr(sales_totals, "FEW_ROWS", 0, raising=False)
    monkeypatch.setattr(sales_totals, "_differences", seen)
    moved = order(10, 1, day=_day(4), status="Cancelado", received=_at(9))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        _refresh(spark, root, ORDERS[:4], ITEMS[:4])
        assert _refresh(spark, root, [moved, *ORDERS[4:]], ITEMS[3:]) == [_day(1), _day(3), _day(4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2
    assert all("SortMergeJoin" in steps and "Exchange" not in steps for steps in plans)

    _refresh(spark, f"{scratch}/whole", [moved, *ORDERS], ITEMS)
    assert _all(spark, root) == _all(spark, f"{scratch}/whole")
