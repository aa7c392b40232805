"""Report invariants on the sample tables: splits add up to the whole."""

from __future__ import annotations

from collections import defaultdict

import pytest

from salesledger import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_by_status_reports_add_up(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    units, revenue = defaultdict(int), defaultdict(int)
    for r in jobs.product_sales_by_status(spark, root).collect():
        units[r.product] += r.units_sold or 0
        revenue[r.product] += r.revenue or 0
    for r in jobs.product_sales(spark, root).collect():
        assert (units[r.product], revenue[r.product]) == (r.units_sold or 0, r.revenue or 0)
    sales = defaultdict(int)
    for r in jobs.country_sales_by_status(spark, root).collect():
        sales[r.country] += r.sales
    assert sales == {r.country: r.sales for r in jobs.country_sales(spark, root).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_counts_agree_across_reports(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    lines = jobs.consolidated_sales(spark, root).count()
    assert sum(r.sales for r in jobs.country_sales(spark, root).collect()) == lines
    assert sum(r.sales for r in jobs.yearly_branch_sales(spark, root).collect()) == lines
    rollup = jobs.sales_rollup(spark, root).collect()
    assert [r.sales for r in rollup if r.level == 0] == [lines]
    for level in (1, 2):
        parents = {(r.country, r.state)[:level]: r.sales for r in rollup if r.level == level}
        children = defaultdict(int)
        for r in rollup:
            if r.level == level + 1:
                children[(r.country, r.state)[:level]] += r.sales
        assert parents == dict(children)
