"""Consolidation and report semantics on small invented tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from salesledger.operators import consolidate, counts, reports
from tests.builders import item, order, tables


def test_order_total_counts_once_per_line(spark):
    t = tables(spark, [order(10, 1, "100.00")], [item(1, 1, 1), item(1, 2, 2), item(1, 3, 3)])
    sales = consolidate.consolidate(t)
    row = reports.country_sales(sales).collect()[0]
    assert (row.country, row.sales, row.revenue) == ("Alfa", 3, D("300.00"))
    grain = reports.country_sales_order_grain(consolidate.located_orders(t)).collect()[0]
    assert (grain.sales, grain.revenue) == (1, D("100.00"))


def test_reused_order_number_pairs_every_branch_and_uid_repeats(spark):
    t = tables(spark, [order(10, 7), order(11, 7)], [item(7, 1, 1)])
    rows = consolidate.consolidate(t).collect()
    assert len(rows) == 2
    assert {r.uid for r in rows} == {"7-1-2024-03-01"}
    assert {r.branch for r in rows} == {"Centro", "Norte"}


def test_item_revenue_is_not_multiplied_by_quantity(spark):
    t = tables(spark, [order(10, 1)], [item(1, 1, 1, quantity=4, value="10.00")])
    row = reports.product_sales(consolidate.consolidate(t)).collect()[0]
    assert (row.units_sold, row.revenue) == (4, D("10.00"))


def test_unmatched_rows_drop_but_still_count(spark):
    orders = [order(10, 1, status="Cancelado"), order(10, 2), order(None, 3), order(99, 4)]
    items = [item(1, 1, 1), item(3, 1, 1), item(4, 1, 1), item(1, 2, 999), item(5, 1, 1)]
    t = tables(spark, orders, items)
    rows = consolidate.consolidate(t).collect()
    assert [(r.status, r.product) for r in rows] == [("Cancelado", "Bowl")]
    assert counts.order_count(t.orders).collect()[0].orders == 4


def test_products_sharing_a_name_merge_and_ties_sort_by_name(spark):
    t = tables(spark, [order(10, 1)], [item(1, 1, 3, quantity=2), item(1, 2, 4, quantity=1),
                                       item(1, 3, 1, quantity=3), item(1, 4, 2, quantity=3)])
    rows = reports.product_sales(consolidate.consolidate(t)).collect()
    assert [(r.product, r.units_sold) for r in rows] == [("Bowl", 3), ("Poke", 3), ("Suco", 3)]


def test_status_counts_are_exact_and_never_missing(spark):
    t = tables(spark, [order(10, 1, status="finalizado"), order(10, 2, status=None),
                       order(10, 3, status="Finalizado"), order(10, 4, status=" Cancelado")], [])
    row = counts.status_counts(t.orders).collect()[0]
    assert (row.completed, row.pending, row.cancelled) == (1, 0, 0)
    pivot = counts.branch_status_pivot(t.orders).collect()[0]
    assert (pivot.completed, pivot.other) == (1, 3)


def test_null_date_gives_short_uid_and_null_year_sorts_last(spark):
    t = tables(spark, [order(10, 1, day=None, received=dt.datetime(2024, 1, 1)), order(11, 2)],
               [item(1, 1, 1), item(2, 1, 1)])
    sales = consolidate.consolidate(t)
    assert {r.uid for r in sales.collect()} == {"1-1", "2-1-2024-03-01"}
    years = [r.year for r in reports.yearly_branch_sales(sales).collect()]
    assert years == [2024, None]


def test_money_rounds_half_away_from_zero(spark):
    t = tables(spark, [order(10, 1, fee="2.125")], [item(1, 1, 1, value="1.005"), item(1, 2, 2, value="-1.005")])
    rows = sorted(consolidate.consolidate(t).collect(), key=lambda r: r.item_value)
    assert [r.item_value for r in rows] == [D("-1.01"), D("1.01")]
    assert rows[0].delivery_fee == D("2.13")


def test_rollup_subtotals_add_up(spark):
    orders = [order(10, 1, "10.00"), order(11, 2, "20.00"), order(12, 3, "30.005")]
    t = tables(spark, orders, [item(1, 1, 1), item(2, 1, 1), item(2, 2, 2), item(3, 1, 1)])
    rows = reports.sales_rollup(consolidate.consolidate(t)).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r.level, []).append(r)
    assert [r.sales for r in by_level[0]] == [4]
    assert sum(r.sales for r in by_level[1]) == sum(r.sales for r in by_level[3]) == 4
    beta = [r for r in by_level[1] if r.country == "Beta"][0]
    assert beta.revenue == D("70.01")


def test_consolidated_plan_has_no_cartesian_product_or_python(spark):
    t = tables(spark, [order(10, 1)], [item(1, 1, 1)])
    plan = consolidate.consolidate(t)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "EvalPython" not in plan
