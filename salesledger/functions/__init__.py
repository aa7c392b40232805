"""Column expressions shared by the jobs: line id, money rounding, calendar parts, statuses."""

from salesledger.functions.columns import (
    CANCELLED,
    COMPLETED,
    KNOWN_STATUSES,
    PENDING,
    is_status,
    line_uid,
    order_month,
    order_year,
    round_money, utc_date, utc_hour,
)

__all__ = [
    "CANCELLED", "COMPLETED", "KNOWN_STATUSES", "PENDING", "is_status", "line_uid",
    "order_month", "order_year", "round_money", "utc_date", "utc_hour",
]
