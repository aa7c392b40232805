"""Menu recommendations: what they promise, how often they come true, and what they learn."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import duckdb
import pytest

from salesledger import jobs
from salesledger.operators.recommendations import menu_recommendations
from tests.builders import item, order, tables


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_recommendations_come_true_about_as_often_as_bestsellers(spark, data_dir, scale):
    root, con = f"{data_dir}/{scale}", duckdb.connect()
    sales = con.sql(f"""
        SELECT branch_id, product_id, order_date FROM '{root}/branch_orders.parquet' JOIN '{root}/order_items.parquet' USING (order_id)
        WHERE order_date IS NOT NULL AND branch_id IN (SELECT branch_id FROM '{root}/branches.parquet')
          AND product_id IN (SELECT product_id FROM '{root}/products.parquet')""").fetchall()
    cut_off = max(day for *_, day in sales) - dt.timedelta(91)
    before, after, lines = defaultdict(set), defaultdict(set), defaultdict(int)
    for branch, product, day in sales:
        (before if day <= cut_off else after)[branch].add(product)
        lines[product] += day <= cut_off
    menu = [p for p, in con.sql(f"SELECT DISTINCT product_id FROM '{root}/products.parquet'").fetchall()]
    popular = sorted(menu, key=lambda p: (-lines[p], p))

    found = defaultdict(dict)
    for r in jobs.menu_recommendations(spark, root).collect():
        assert r["rank"] not in found[r.branch_id]
        found[r.branch_id][r["rank"]] = r.product_id
    assert set(found) == {b for b in before if len(before[b]) < len(menu)}
    hits = best_sellers = 0
    for branch, ranked in found.items():
        chosen = set(ranked.values())
        unsold = [p for p in popular if p not in before[branch]]
        assert sorted(ranked) == list(range(1, min(10, len(unsold)) + 1)) and len(chosen) == len(ranked) and chosen <= set(unsold)
        hits += len(chosen & after[branch])
        best_sellers += len(set(unsold[:10]) & after[branch])
    assert hits >= 0.9 * best_sellers - 2


def test_branches_learn_from_similar_ones(spark):
    """Made-up branches of two kinds, each selling its own half of the menu; the larger half's best-sellers don't suit the smaller."""
    rng, orders, items = random.Random(4), [], []
    branches = [(b, f"Branch {b}", 100) for b in range(40)]
    for branch, *_ in branches:
        own = range(20, 40) if branch % 4 == 0 else range(20)
        for day in (dt.date(2023, 1, 1), dt.date(2023, 11, 15), dt.date(2024, 1, 1)):
            number = len(orders)
            orders.append(order(branch, number, day=day))
            items += [item(number, i, p) for i, p in enumerate(rng.sample(own, 6))]
    t = tables(spark, orders, items, products=[(p, f"Dish {p}") for p in range(40)], branches=branches)
    found = menu_recommendations(t.orders, t.items, t.branches, t.products, cut_off=dt.date(2023, 12, 31), top=5).collect()
    assert len(found) == 200
    suited = sum((r.product_id >= 20) == (r.branch_id % 4 == 0) for r in found)
    assert suited >= 190


def test_no_sales_give_no_recommendations(spark):
    t = tables(spark, [], [])
    assert menu_recommendations(t.orders, t.items, t.branches, t.products).collect() == []
