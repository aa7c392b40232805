"""Estimates within their stated error, and the forecast and segment jobs' laws."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from salesledger import jobs

SCALES = ["sf0.01", "odd"]


def _exact(root: str, sql: str):
    con = duckdb.connect()
    for name in ("branch_orders", "order_items", "branches", "states", "countries", "products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_products_within_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    exact = dict(_exact(root, """SELECT o.branch_id, count(DISTINCT i.product_id) FROM branch_orders o
                                 JOIN order_items i USING (order_id) WHERE o.branch_id IS NOT NULL GROUP BY 1"""))
    est = {r.branch_id: r.distinct_products for r in jobs.approx_distinct_products_per_branch(spark, root).collect()}
    assert set(est) == set(exact)
    for b, e in exact.items():
        assert abs(est[b] - e) <= (2 if e < 40 else 0.05 * e)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_are_values_within_rank_error(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    values = {}
    for country, v in _exact(root, """SELECT c.country, o.order_value FROM branch_orders o
                                      JOIN branches b USING (branch_id) JOIN states s USING (state_id)
                                      JOIN countries c USING (country_id) WHERE o.order_value IS NOT NULL"""):
        values.setdefault(country, []).append(v)
    for r in jobs.approx_order_value_quantiles(spark, root).collect():
        vals = values[r.country]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            at_or_below = sum(1 for x in vals if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_products_law(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    counts = dict(_exact(root, "SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    t = sorted(counts.values(), reverse=True)[19]
    rows = jobs.approx_top_products(spark, root).collect()
    listed = {r.product_id: r.lines for r in rows}
    assert len(rows) == 20 == len(listed)
    assert all(p in listed for p, c in counts.items() if c > t + 0.001 * n)
    assert all(counts[p] >= t - 0.001 * n and abs(c - counts[p]) <= 0.001 * n for p, c in listed.items())


@pytest.mark.parametrize("scale", SCALES)
def test_demand_forecast_beats_last_week(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    forecast = jobs.demand_forecast(spark, root)
    rows = forecast.collect()
    assert rows and all(r.forecast_units >= 0 for r in rows)
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW act AS SELECT i.product_id, o.order_date AS d, sum(i.quantity) AS u
        FROM read_parquet('{root}/branch_orders.parquet') o JOIN read_parquet('{root}/order_items.parquet') i
        USING (order_id) WHERE o.order_date IS NOT NULL AND i.product_id IS NOT NULL AND i.quantity IS NOT NULL
        GROUP BY 1, 2""")
    con.execute("CREATE TABLE f (product_id BIGINT, d DATE, f DOUBLE)")
    con.executemany("INSERT INTO f VALUES (?, ?, ?)", [(r.product_id, r.forecast_date, r.forecast_units) for r in rows])
    c = con.sql(f"SELECT max(order_date) - 28 FROM read_parquet('{root}/branch_orders.parquet')").fetchall()[0][0]
    products = {p for (p,) in con.sql(f"SELECT DISTINCT product_id FROM act WHERE d > DATE '{c}' - 28 AND d <= DATE '{c}'").fetchall()}
    assert {r.product_id for r in rows} == products
    ours, naive, total = con.sql(f"""
        SELECT sum(abs(f.f - coalesce(a.u, 0))),
               sum(abs(coalesce(n.u, 0) - coalesce(a.u, 0))),
               sum(coalesce(a.u, 0))
        FROM f LEFT JOIN act a ON a.product_id = f.product_id AND a.d = f.d
        LEFT JOIN act n ON n.product_id = f.product_id
             AND n.d = DATE '{c}' - 6 + CAST((dayofweek(f.d) - dayofweek(DATE '{c}' - 6) + 7) % 7 AS INTEGER)""").fetchall()[0]
    assert ours / total < naive / total


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_total_is_near_the_units_sold(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    forecast = sum(r.forecast_units for r in jobs.demand_forecast(spark, root).collect())
    sold = _exact(root, """SELECT sum(greatest(0, least(10, i.quantity))) FROM branch_orders o JOIN order_items i USING (order_id)
                           WHERE i.product_id IS NOT NULL AND o.order_date > (SELECT max(order_date) - 28 FROM branch_orders)""")[0][0]
    assert abs(forecast - float(sold)) <= 0.4 * float(sold)


def test_branch_segmentation_lists_each_known_branch_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = jobs.branch_segmentation(spark, root).collect()
    ids = [r.branch_id for r in rows]
    senders = {b for (b,) in _exact(root, "SELECT DISTINCT branch_id FROM branch_orders JOIN branches USING (branch_id) WHERE order_date IS NOT NULL")}
    assert len(ids) == len(set(ids)) and set(ids) == senders
    assert len({r.segment for r in rows}) >= 3
