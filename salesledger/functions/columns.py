"""Scalar column expressions, all built-in Spark functions so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesledger.schemas import ROUNDED_MONEY

# The three order status values the branches' tills emit, compared as exact text:
# completed, pending and cancelled.
COMPLETED = "Finalizado"
PENDING = "Pendente"
CANCELLED = "Cancelado"
KNOWN_STATUSES = (COMPLETED, PENDING, CANCELLED)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_uid(order_id="order_id", item_id="item_id", order_date="order_date") -> Column:
    """Order id, line id and ISO order date joined by '-', null parts skipped.

    The branch is not part of it, so two branches reusing an order number on one day
    share line ids: it labels a line, it is not a key.
    """
    return F.concat_ws("-", _col(order_id).cast("string"), _col(item_id).cast("string"),
                       F.date_format(_col(order_date), "yyyy-MM-dd"))


def round_money(c, dtype=ROUNDED_MONEY) -> Column:
    """Round half away from zero to 2 decimals (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_col(c), 2).cast(dtype)


def order_year(c="order_date") -> Column:
    return F.year(_col(c)).cast("int")


def order_month(c="order_date") -> Column:
    return F.month(_col(c)).cast("int")


def is_status(value: str, c="status") -> Column:
    """Exact, case- and blank-sensitive status match; a null status never matches."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_hour(c) -> Column:
    """The UTC hour of a timestamp, 0 to 23."""
    return (F.floor(F.unix_seconds(_col(c)) / 3600) % 24).cast("int")
