"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls. Each reads the Parquet tables it needs
from ``root`` (``{root}/{table}.parquet``) as their declared columns and returns a
DataFrame. Most run when the caller writes or collects the result; jobs that write tables,
fit models or need a latest date first do that work when called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators import (
    affinity, anomalies, approx, branch_metrics, consolidate as cons, counts, current, deliveries,
    forecast, kitchen, labels, quality, rankings, recommendations, reports, segmentation, stock,
)
from salesledger.plans import audit, backfill, bucketed, consolidation_run, sales_totals, snapshots, storage, upsert
from salesledger.schemas import CONSOLIDATED, INPUTS, LOOKUPS, ORDER_HISTORY
from salesledger.session import run_dir
from salesledger.sources.tables import read_table, read_tables


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return cons.consolidate(read_tables(spark, root))


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "branch_orders")


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_items")


def _current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current orders with only the named order columns (plus keys and ranking columns)."""
    return current.current_orders(_orders(spark, root), list(columns))


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of the daily files and of the corrections sent after a month closed."""
    return _orders(spark, root).unionByName(read_table(spark, root, "closing_corrections"))


# Consolidation and its building blocks.

def consolidated_sales(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated sales table: every order row paired with the lines of its order
    number, ids replaced by product, branch, state and country names."""
    return _sales(spark, root)


def join_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order rows paired with their lines on the order number, with line id, year and
    month, before any name lookup."""
    return cons.join_order_items(_orders(spark, root), _items(spark, root))


def branch_geography(spark: SparkSession, root: str) -> DataFrame:
    """Each branch with its state and country names; branches with unknown or null keys are left out."""
    t = read_tables(spark, root)
    return cons.branch_geography(t.branches, t.states, t.countries)


# Run-log counts.

def order_count(spark: SparkSession, root: str) -> DataFrame:
    """Delivered order rows before any join or cleaning (the run log's order count)."""
    return counts.order_count(_orders(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Completed, pending and cancelled order rows (exact status text), counted in one pass."""
    return counts.status_counts(_orders(spark, root))


def filter_status(spark: SparkSession, root: str, status: str = "Pendente") -> DataFrame:
    """Order rows whose status equals ``status`` exactly (default: pending)."""
    return counts.filter_status(_orders(spark, root), status)


def branch_status_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per branch with one column per known status and one for all others."""
    return counts.branch_status_pivot(_orders(spark, root))


def unknown_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Status values outside the three known ones, with their row counts."""
    return counts.unknown_status_values(_orders(spark, root))


# Sales reports over consolidated lines.

def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and item revenue per product name over consolidated lines, best sellers first."""
    return reports.product_sales(_sales(spark, root))


def country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines and order revenue per country name over consolidated lines."""
    return reports.country_sales(_sales(spark, root))


def yearly_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines and order revenue per year, branch and country; newest year and highest revenue first."""
    return reports.yearly_branch_sales(_sales(spark, root))


def _by_status(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Publish a by-status report partitioned by status and return it as read back."""
    return storage.publish(report, f"{run_dir(spark, name)}/{name}", partition_by=["status"])


def product_sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Product sales split by raw order status, so completed sales read apart from the
    rest; published partitioned by status."""
    return _by_status(spark, "product_sales_by_status",
                      reports.product_sales(_sales(spark, root), by_status=True))


def country_sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Country sales split by raw order status; published partitioned by status."""
    return _by_status(spark, "country_sales_by_status",
                      reports.country_sales(_sales(spark, root), by_status=True))


def yearly_branch_sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Yearly branch sales split by raw order status; published partitioned by status."""
    return _by_status(spark, "yearly_branch_sales_by_status",
                      reports.yearly_branch_sales(_sales(spark, root), by_status=True))


def country_sales_order_grain(spark: SparkSession, root: str) -> DataFrame:
    """Order rows and order revenue per country, each order row counted once."""
    return reports.country_sales_order_grain(cons.located_orders(read_tables(spark, root)))


def yearly_branch_sales_order_grain(spark: SparkSession, root: str) -> DataFrame:
    """Order rows and order revenue per year, branch and country, each order row counted once."""
    return reports.yearly_branch_sales_order_grain(cons.located_orders(read_tables(spark, root)))


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and item revenue per calendar month and product name."""
    return reports.monthly_product_sales(_sales(spark, root))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Lines and order revenue per branch with state, country and grand-total subtotals."""
    return reports.sales_rollup(_sales(spark, root))


def branch_product_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each product name's share of every branch's lines, to compare menus across branches."""
    return reports.branch_product_mix(_sales(spark, root))


def labelled_yearly_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Yearly branch sales with the dashboards' display labels as column names."""
    return labels.with_display_labels(reports.yearly_branch_sales(_sales(spark, root)))


def top_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling product names by units in each country, ties kept."""
    return rankings.top_products_per_country(_sales(spark, root))


def branch_rank_in_country(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each branch by yearly revenue within its country."""
    return rankings.branch_rank_in_country(reports.yearly_branch_sales(_sales(spark, root), ordered=False))


def product_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each product name's share of item revenue within its country."""
    return rankings.product_revenue_share(_sales(spark, root))


# Current orders and the branch metrics built on them.

def daily_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current orders, revenue and completed orders per branch and business day."""
    return branch_metrics.daily_branch_sales(_current(spark, root, "order_date", "order_value", "status"))


def monthly_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and revenue per branch and calendar month, with the branch name."""
    return branch_metrics.monthly_branch_sales(_current(spark, root, "order_date", "order_value"),
                                               read_table(spark, root, "branches"))


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each sales channel's orders, revenue and share of the branch's orders."""
    return branch_metrics.channel_mix(_current(spark, root, "channel", "order_value"))


def average_ticket(spark: SparkSession, root: str) -> DataFrame:
    """Mean order value per branch and channel over current orders."""
    return branch_metrics.average_ticket(_current(spark, root, "channel", "order_value"))


def basket_value_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Mean lines and value per current order by country and channel, for pricing per channel."""
    located = cons.located_orders(read_tables(spark, root), _current(spark, root, "channel", "order_value"))
    return branch_metrics.basket_value_by_channel(located, _items(spark, root))


def delivery_fee_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and delivery-fee income per state and year."""
    return branch_metrics.delivery_fee_by_state(
        _current(spark, root, "order_date", "delivery_fee"), read_table(spark, root, "branches"),
        read_table(spark, root, "states"))


def branch_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's yearly revenue against its previous calendar year."""
    return branch_metrics.branch_yoy_growth(_current(spark, root, "order_date", "order_value"))


def running_branch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's daily revenue and running total."""
    return branch_metrics.running_branch_revenue(_current(spark, root, "order_date", "order_value"))


def rolling_7day_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue over the seven calendar days ending on each active branch day."""
    return branch_metrics.rolling_7day_branch_sales(_current(spark, root, "order_date", "order_value"))


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of cancelled current orders per branch and month."""
    return branch_metrics.cancellation_rate(_current(spark, root, "order_date", "status"))


def pending_order_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Current orders still pending on ``as_of`` (default: the latest order date) and their age in days."""
    orders = _orders(spark, root)
    return branch_metrics.pending_order_aging(
        current.current_orders(orders, ["order_date", "order_value", "status"]), orders, as_of)


def branch_activity(spark: SparkSession, root: str) -> DataFrame:
    """First and last order day, active days and orders per branch."""
    return branch_metrics.branch_activity(_current(spark, root, "order_date"))


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and revenue per country and weekday (1 = Monday)."""
    t = read_tables(spark, root)
    orders = current.current_orders(t.orders, ["order_date", "order_value"])
    return branch_metrics.weekday_sales(cons.located_orders(t, orders))


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each current order's recorded total against its distinct lines' value and its delivery fee."""
    return branch_metrics.order_total_reconciliation(_current(spark, root, "order_value", "delivery_fee"),
                                                     _items(spark, root))


# Data quality.

def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows the consolidation drops, counted per reason (all nine reasons always listed)."""
    t = read_tables(spark, root)
    return quality.orphan_report(t.orders, t.items, t.products, t.branches, t.states, t.countries)


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose order number has no line at all."""
    return quality.orders_without_items(_orders(spark, root), _items(spark, root))


def unmatched_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot reach the consolidated table, with the reason (no order, no product)."""
    return quality.unmatched_item_lines(_items(spark, root), _orders(spark, root),
                                        read_table(spark, root, "products"))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each input table."""
    return quality.duplicate_rows_report(read_tables(spark, root).by_name())


def order_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers used by several branches, with those branches and the number's line count."""
    return quality.order_id_collisions(_orders(spark, root), _items(spark, root))


def uid_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Line ids carried by pairs of several branches, showing the line id is not a key."""
    return quality.uid_collisions(_orders(spark, root), _items(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Orders per month by first and last status received."""
    return quality.status_transitions(_orders(spark, root))


def product_name_merges(spark: SparkSession, root: str) -> DataFrame:
    """Product names carried by several product ids, which the product report merges."""
    return quality.product_name_merges(read_table(spark, root, "products"))


def late_arrivals(spark: SparkSession, root: str, allowed_days: int = 1) -> DataFrame:
    """Order rows received more than ``allowed_days`` calendar days after their order date."""
    return quality.late_arrivals(_orders(spark, root), allowed_days)


def branches_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Branches that sent no order row at all."""
    return quality.branches_without_orders(read_table(spark, root, "branches"), _orders(spark, root))


def missing_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Days inside each branch's active span on which it sent no order row."""
    return quality.missing_daily_files(_orders(spark, root))


def order_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose deliveries carry several status values, with the first and last received."""
    return quality.order_status_changes(_orders(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many order numbers have each number of distinct lines."""
    return quality.basket_size_distribution(_orders(spark, root), _items(spark, root))


def distinct_products_per_branch(spark: SparkSession, root: str) -> DataFrame:
    """Number of different products each branch has sold."""
    return quality.distinct_products_per_branch(_orders(spark, root), _items(spark, root))


# Estimates.

def approx_distinct_products_per_branch(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different products each branch has sold (HyperLogLog++)."""
    return approx.approx_distinct_products_per_branch(_orders(spark, root), _items(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per country."""
    return approx.approx_order_value_quantiles(cons.located_orders(read_tables(spark, root)))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products on most order lines."""
    return approx.approx_top_products(_items(spark, root))


# Models and recommendations.

def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs often bought together, with support, confidence and lift."""
    return affinity.product_pair_affinity(_items(spark, root))


def sales_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Branch days whose revenue departs sharply from the branch's last 28 days."""
    return anomalies.sales_anomaly_alerts(_current(spark, root, "order_date", "order_value"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units forecast per product for the four weeks after the cut-off (28 days
    before the latest order date), fitted only on data up to the cut-off."""
    orders = _orders(spark, root)
    cutoff = orders.agg(F.date_sub(F.max("order_date"), forecast.HORIZON)).first()[0]
    return forecast.demand_forecast(orders, _items(spark, root), cutoff)


def branch_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Branch segments by product mix and weekly rhythm (k-means)."""
    return segmentation.branch_segmentation(_current(spark, root, "order_date", "channel"),
                                            _items(spark, root),
                                            read_table(spark, root, "branches"))


# Later deliveries, busy hours and stock.

def refund_watch(spark: SparkSession, root: str) -> DataFrame:
    """Orders re-sent from completed to cancelled, per branch and month, for fraud review."""
    return deliveries.refund_watch(_deliveries(spark, root))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's completed revenue as known at the month's close, and after all deliveries."""
    return deliveries.month_close_restatement(_deliveries(spark, root))


def hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per branch and hour of the day, to see when each branch earns its money."""
    orders = _current(spark, root, "order_value").where(F.col("branch_id").isNotNull())
    return kitchen.hourly_sales(orders, read_table(spark, root, "order_times"))


def peak_hour_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Orders and most orders open at once per branch, weekday and hour, for staffing."""
    return kitchen.peak_hour_staffing(read_table(spark, root, "order_times"))


def branch_stock_plan(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product that every branch should hold to cover a week's demand."""
    return stock.branch_stock_plan(_current(spark, root, "order_date", "status"), _orders(spark, root), _items(spark, root),
                                   read_table(spark, root, "branches"), read_table(spark, root, "products"))


def menu_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each branch that it doesn't sell yet but probably would, best first."""
    return recommendations.menu_recommendations(_orders(spark, root), _items(spark, root), read_table(spark, root, "branches"),
                                                read_table(spark, root, "products"))


def stockout_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a branch sold none of a product that it usually sells."""
    return stock.stockout_suspects(_orders(spark, root), _items(spark, root))


def line_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose unit price is far from the product's usual one, hinting at typing errors."""
    return stock.line_price_alerts(_items(spark, root))


# Jobs that write: each uses a fresh folder under the session's checkpoint folder and
# returns what it reads back from its outputs.

def create_only_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write products to a new location (refusing an existing one) and read it back."""
    target = f"{run_dir(spark, 'create-only')}/products"
    storage.create_only(read_table(spark, root, "products"), target)
    return storage.read_back(spark, target, INPUTS["products"])


def dimension_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four lookup tables to silver; one row count per table read back."""
    sources = {name: read_table(spark, root, name) for name in LOOKUPS}
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in LOOKUPS]
    return snapshots.load_lookup_snapshots(spark, sources, paths, f"{run_dir(spark, 'snapshots')}/silver")


def _run(spark: SparkSession, root: str):
    base = run_dir(spark, "consolidation")
    layout = consolidation_run.RunLayout.from_roots(root, f"{base}/silver", f"{base}/gold", f"{base}/audit")
    return consolidation_run.run_consolidation(spark, layout)


def sales_consolidation_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run end to end; returns the consolidated table as written to silver."""
    sales, _ = _run(spark, root)
    return sales


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows recorded by one consolidation run."""
    _, run = _run(spark, root)
    return audit.read_audit(spark, run.path, run.run_id)


def daily_sales_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill a new date-partitioned consolidated table year by year, out of order,
    with one year run twice; the result equals the consolidated lines with a date."""
    tables = read_tables(spark, root)
    table_path = f"{run_dir(spark, 'backfill')}/consolidated_sales"
    span = tables.orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], CONSOLIDATED)
    years = list(range(span["first"].year, span["last"].year + 1))
    order = years[1::2] + years[0::2] + years[-1:]
    for year in order:
        backfill.backfill_dates(tables, table_path, dt.date(year, 1, 1), dt.date(year, 12, 31))
    return backfill.read_consolidated(spark, table_path)


def bucketed_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Country sales over orders and lines stored by order number, which their join need not shuffle."""
    path = run_dir(spark, "bucketed")
    tables = bucketed.with_bucketed_facts(spark, read_tables(spark, root), path, path.rsplit("/", 1)[1].replace("-", "_"))
    return reports.country_sales(cons.consolidate(tables))


def order_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge delivered order rows into a current-orders table in received_at batches
    (one per received year), reapply the last batch, and return the final table."""
    orders = _orders(spark, root)
    table_dir = f"{run_dir(spark, 'current-orders')}/current_orders"
    span = orders.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], INPUTS["branch_orders"])
    years = list(range(span["first"].year, span["last"].year + 1))
    received_year = F.year("received_at")
    batches = [orders.where(received_year == y) for y in years]
    for batch in batches + batches[-1:]:
        upsert.upsert_orders(spark, table_dir, batch)
    return upsert.read_current(spark, table_dir)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Record every delivered version of every order with the period in which it was valid, in
    batches by received year with the last one applied twice, and return the stored table."""
    rows = _deliveries(spark, root)
    table_dir = f"{run_dir(spark, 'order-history')}/order_history"
    span = rows.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], ORDER_HISTORY)
    years = list(range(span["first"].year, span["last"].year + 1))
    for year in years + years[-1:]:
        upsert.record_versions(spark, table_dir, rows.where(F.year("received_at") == year))
    return upsert.read_history(spark, table_dir)


def sales_totals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily sales totals current over batches of two received years, the last one given twice."""
    rows, items = _deliveries(spark, root), _items(spark, root)
    table_dir = f"{run_dir(spark, 'sales-totals')}/totals"
    received = rows.select("received_at").union(items.select("received_at"))
    span = received.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    firsts = list(range(span["first"].year, span["last"].year + 1, 2)) if span["first"] else []
    for first in firsts + firsts[-1:]:
        in_years = F.year("received_at").between(first, first + 1)
        sales_totals.refresh_totals(spark, table_dir, rows.where(in_years), items.where(in_years))
    return sales_totals.read_daily_totals(spark, table_dir)
