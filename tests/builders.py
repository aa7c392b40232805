"""Small invented tables for semantic tests, built with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesledger import schemas
from salesledger.sources.tables import SalesTables

D = Decimal


def order(branch_id, order_id, value="100.00", status="Finalizado", day=dt.date(2024, 3, 1),
          fee="0.00", channel="Balcão", address="--", source=None, received=None):
    received = received or dt.datetime.combine(day or dt.date(2024, 3, 1), dt.time(0, 5)) + dt.timedelta(days=1)
    source = source or f"vendas_u{branch_id}_{day}.csv"
    return (branch_id, order_id, channel, day, None if value is None else D(value), address,
            None if fee is None else D(fee), status, source, received)


def item(order_id, item_id, product_id, quantity=1, value="10.00", note=None,
         received=dt.datetime(2024, 3, 2, 0, 10)):
    return (order_id, item_id, product_id, quantity, None if value is None else D(value), note, received)


# Lookup rows made up for the tests: two countries, three states, three branches, four products.
PRODUCTS = [(1, "Bowl"), (2, "Poke"), (3, "Suco"), (4, "Suco")]
BRANCHES = [(10, "Centro", 100), (11, "Norte", 101), (12, "Sul", 102)]
STATES = [(100, "AA", "Estado A"), (101, "BB", "Estado B"), (102, "BB", "Estado C")]
COUNTRIES = [("AA", "Alfa"), ("BB", "Beta")]


def tables(spark, orders, items, products=PRODUCTS, branches=BRANCHES, states=STATES,
           countries=COUNTRIES) -> SalesTables:
    return SalesTables(
        spark.createDataFrame(orders, schemas.BRANCH_ORDERS),
        spark.createDataFrame(items, schemas.ORDER_ITEMS),
        spark.createDataFrame(products, schemas.PRODUCTS),
        spark.createDataFrame(branches, schemas.BRANCHES),
        spark.createDataFrame(states, schemas.STATES),
        spark.createDataFrame(countries, schemas.COUNTRIES),
    )
