"""Branches keep the names and states of their time; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from salesledger import schemas
from salesledger.plans.branch_history import load_snapshot, read_versions, sales_by_version, with_names_of_the_day
from tests.builders import STATES, D, order, tables

JANUARY, MARCH, MAY, JULY = (dt.date(2024, m, 1) for m in (1, 3, 5, 7))


def _load(spark, root, day, *rows):
    load_snapshot(spark, root, spark.createDataFrame(rows, schemas.BRANCHES), day)


def test_orders_keep_the_names_of_their_day(spark, scratch):
    root = f"{scratch}/history"
    _load(spark, root, JANUARY, (1, "Porto", 100), (2, None, None), (3, "Sul", 101))
    _load(spark, root, MARCH, (1, "Porto Novo", 100), (2, None, None))
    _load(spark, root, MAY, (1, "Porto", 100), (2, None, 101), (3, "Sul", 101))
    _load(spark, root, MAY, (1, "Something else", 100))  # already loaded
    with pytest.raises(ValueError, match="2024-03-02"):
        _load(spark, root, dt.date(2024, 3, 2), (1, "Porto", 100))
    _load(spark, root, JULY, (1, "Porto", 100), (2, None, 101), (3, "Sul", 101))

    versions = read_versions(spark, root)
    assert sorted(map(tuple, versions.collect()), key=str) == sorted([
        (1, JANUARY, MARCH, "Porto", 100), (1, MARCH, MAY, "Porto Novo", 100), (1, MAY, None, "Porto", 100),
        (2, JANUARY, MAY, None, None), (2, MAY, None, None, 101), (3, JANUARY, MARCH, "Sul", 101), (3, MAY, None, "Sul", 101)], key=str)

    days = [dt.date(2023, 12, 31), JANUARY, dt.date(2024, 2, 29), MARCH, MAY, None]
    rows = [order(1, n, day=day) for n, day in enumerate(days)] + [order(3, 6, day=MARCH), order(1, 1, day=JANUARY), order(1, 7, day=JULY, value=None)]
    orders = tables(spark, rows, []).orders
    named = {r.order_id: r.branch for r in with_names_of_the_day(orders, versions).collect()}
    assert named == {1: "Porto", 2: "Porto", 3: "Porto Novo", 4: "Porto", 7: "Porto"}
    sales = {(r.branch_id, r.valid_from): (r.state, r.orders, r.revenue) for r in sales_by_version(versions, spark.createDataFrame(STATES, schemas.STATES), orders).collect()}
    assert sales[1, JANUARY] == ("Estado A", 3, D(300)) and sales[1, MAY] == ("Estado A", 2, D(100)) and sales[2, JANUARY] == (None, 0, D(0))
    assert len(sales) == 7
