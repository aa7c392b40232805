"""Consolidation: order rows paired with their lines, ids replaced by names.

The chain's line files carry no branch, so an order row and a line pair up on the order
number alone; a number reused by two branches pairs both order rows with all its lines.
Unmatched keys drop the pair (inner joins) and nothing is deduplicated: a file delivered
twice multiplies its lines. ``orphan_report`` makes those drops visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesledger.functions import line_uid, order_month, order_year, round_money
from salesledger.schemas import CONSOLIDATED_COLUMNS
from salesledger.sources.tables import SalesTables

GEOGRAPHY_COLUMNS = ["branch_id", "branch", "state_id", "state", "country_id", "country"]

JOINED_COLUMNS = [
    "branch_id", "order_id", "channel", "order_date", "order_value", "delivery_address",
    "delivery_fee", "status", "item_id", "product_id", "quantity", "item_value", "note",
    "uid", "year", "month",
]


def branch_geography(branches: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """Each branch with its state and country names; unknown or null keys drop the branch.

    Spark broadcasts whichever side its files show to be small.
    """
    return (branches
            .join(states, "state_id")
            .join(countries, "country_id")
            .select(*GEOGRAPHY_COLUMNS))


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every (order row, line) pair with equal order id, with line id, year and month."""
    return (orders.drop("source_file", "received_at")
            .join(items.drop("received_at"), "order_id")
            .select(*[c for c in JOINED_COLUMNS if c not in ("uid", "year", "month")],
                    line_uid().alias("uid"), order_year().alias("year"),
                    order_month().alias("month")))


def consolidate(tables: SalesTables) -> DataFrame:
    """The consolidated sales table (16 columns, one row per matching order row and line).

    Branches, states and countries join the orders one by one, so Spark knows each one's
    size from its files and broadcasts it while it is small: orders of unknown branches
    leave before the one large join, and orders are shuffled once, by order id, for the
    join with lines. That join runs as a sort-merge join with adaptive skew splitting.
    Products, a fixed menu, then join the same way. Money is rounded once, half away from zero.
    """
    orders = with_geography(tables.orders.drop("source_file", "received_at"), tables.branches, tables.states, tables.countries)
    lines = (orders.join(tables.items.drop("received_at"), "order_id")
             .join(tables.products, "product_id"))
    return lines.select(
        line_uid().alias("uid"), "channel", "order_date", "order_value", "delivery_address",
        round_money("delivery_fee").alias("delivery_fee"), "status", "quantity",
        round_money("item_value").alias("item_value"), "note",
        order_year().alias("year"), order_month().alias("month"),
        "product", "branch", "state", "country",
    ).select(*CONSOLIDATED_COLUMNS)


def with_geography(orders: DataFrame, branches: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """Order rows with branch, state and country names; unknown or null keys drop the row."""
    return (orders.join(branches, "branch_id").join(states, "state_id")
            .join(countries, "country_id").drop("state_id"))


def located_orders(tables: SalesTables, orders: DataFrame | None = None) -> DataFrame:
    """Order rows whose branch, state and country are all found, with their names."""
    return with_geography(tables.orders if orders is None else orders, tables.branches, tables.states, tables.countries)
