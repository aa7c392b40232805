"""Declared schemas of the six input tables and of the consolidated sales table.

Inputs are read as these columns and types: a file without one of them is refused, and money stays exact as decimal(18,4).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
ROUNDED_MONEY = T.DecimalType(18, 2)
REPORT_MONEY = T.DecimalType(38, 2)
SUM_MONEY = T.DecimalType(38, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRANCH_ORDERS = _schema(
    ("branch_id", T.LongType()),
    ("order_id", T.LongType()),
    ("channel", T.StringType()),
    ("order_date", T.DateType()),
    ("order_value", MONEY),
    ("delivery_address", T.StringType()),
    ("delivery_fee", MONEY),
    ("status", T.StringType()),
    ("source_file", T.StringType()),
    ("received_at", T.TimestampType()),
)

ORDER_ITEMS = _schema(
    ("order_id", T.LongType()),
    ("item_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("item_value", MONEY),
    ("note", T.StringType()),
    ("received_at", T.TimestampType()),
)

PRODUCTS = _schema(("product_id", T.LongType()), ("product", T.StringType()))

BRANCHES = _schema(("branch_id", T.LongType()), ("branch", T.StringType()), ("state_id", T.LongType()))

STATES = _schema(("state_id", T.LongType()), ("country_id", T.StringType()), ("state", T.StringType()))

COUNTRIES = _schema(("country_id", T.StringType()), ("country", T.StringType()))

# Table name -> declared schema, in the order a run reads them.
INPUTS = {
    "branch_orders": BRANCH_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "branches": BRANCHES,
    "states": STATES,
    "countries": COUNTRIES,
}

# Tables outside a consolidation: orders re-sent after their month closed, and the kitchen clock.
OTHER_TABLES = {
    "closing_corrections": BRANCH_ORDERS,
    "order_times": _schema(("branch_id", T.LongType()), ("order_id", T.LongType()),
                           ("ordered_at", T.TimestampType()), ("ready_at", T.TimestampType())),
}

ORDER_HISTORY = T.StructType([*BRANCH_ORDERS.fields, T.StructField("valid_to", T.TimestampType(), True)])

LOOKUPS = ("products", "branches", "states", "countries")

# The consolidated sales table, one row per (order row, order line) pair with names.
CONSOLIDATED = _schema(
    ("uid", T.StringType()),
    ("channel", T.StringType()),
    ("order_date", T.DateType()),
    ("order_value", MONEY),
    ("delivery_address", T.StringType()),
    ("delivery_fee", ROUNDED_MONEY),
    ("status", T.StringType()),
    ("quantity", T.LongType()),
    ("item_value", ROUNDED_MONEY),
    ("note", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("product", T.StringType()),
    ("branch", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
)

ORDER_COLUMNS = BRANCH_ORDERS.fieldNames()
ITEM_COLUMNS = ORDER_ITEMS.fieldNames()
CONSOLIDATED_COLUMNS = CONSOLIDATED.fieldNames()
