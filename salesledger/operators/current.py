"""Current orders: one row per (branch, order number), the delivery received last.

Branches re-send pending orders days later with their final status, and files are
sometimes delivered twice. The current version of an order is its row with the latest
``received_at``; ties go to the larger ``source_file`` (a re-sent file's name sorts after
the original's), and remaining ties to the larger row, so the choice is deterministic.
A null branch id is a key value of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.schemas import ORDER_COLUMNS

KEY = ["branch_id", "order_id"]
RANK = ["received_at", "source_file"]


def current_orders(orders: DataFrame, columns: list[str] | None = None, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Reduce order rows to the latest delivery per (branch_id, order_id).

    ``columns`` names the order columns the caller needs (default: all); only those and
    the two ranking columns are read, so a metric over dates and values never scans
    addresses. A struct max keeps the winning row's values; it runs as one shuffle on
    the key with a map-side partial aggregate, so copies collapse before they cross the
    network. The needed columns break any remaining tie, so the output is deterministic.
    """
    wanted = [c for c in ORDER_COLUMNS if c not in KEY and (columns is None or c in columns or c in RANK)]
    ranked = RANK + [c for c in wanted if c not in RANK]
    latest = F.max(F.struct(*[F.col(c) for c in ranked])).alias("latest")
    return ((orders.repartition(*dealt_by) if dealt_by else orders).groupBy(*dealt_by, *KEY).agg(latest)
            .select(*dealt_by, *KEY, *[F.col(f"latest.{c}").alias(c) for c in wanted]))


def merge_orders(current: DataFrame | None, batch: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Apply a batch of delivered rows to a current-orders table.

    Reducing ``current`` and ``batch`` together gives the same table as one pass over
    all rows, and reapplying a batch changes nothing, because the latest-delivery rule
    is associative, commutative and idempotent.
    """
    rows = batch if current is None else current.select(*ORDER_COLUMNS, *dealt_by).unionByName(batch)
    return current_orders(rows, dealt_by=dealt_by)
