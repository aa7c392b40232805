"""Current orders: latest delivery wins; merging in batches equals one pass."""

from __future__ import annotations

import datetime as dt

from salesledger import schemas
from salesledger.operators.current import current_orders, merge_orders
from tests.builders import order

T0 = dt.datetime(2024, 3, 2, 0, 5)


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r.branch_id is None, r.branch_id or 0, r.order_id))


def test_latest_delivery_wins_and_ties_go_to_larger_file(spark):
    rows = [
        order(10, 1, status="Pendente", received=T0),
        order(10, 1, status="Finalizado", received=T0 + dt.timedelta(days=3), source="b_reenvio.csv"),
        order(10, 2, status="Pendente", received=T0, source="a.csv"),
        order(10, 2, status="Cancelado", received=T0, source="b.csv"),
        order(None, 3, status="Pendente", received=T0),
        order(None, 3, status="Finalizado", received=T0 + dt.timedelta(hours=1)),
        order(11, 3, status="Pendente", received=T0),
        order(11, 3, status="Pendente", received=T0),
    ]
    cur = _rows(current_orders(spark.createDataFrame(rows, schemas.BRANCH_ORDERS)))
    assert [(r.branch_id, r.order_id, r.status) for r in cur] == [
        (10, 1, "Finalizado"), (10, 2, "Cancelado"), (11, 3, "Pendente"), (None, 3, "Finalizado")]


def test_batches_and_reapplied_batches_give_the_one_pass_table(spark):
    rows = [order(b, o, status=s, received=T0 + dt.timedelta(days=d), source=f"f{d}.csv")
            for b, o, s, d in [(10, 1, "Pendente", 0), (10, 1, "Finalizado", 2), (11, 1, "Pendente", 1),
                               (None, 2, "Pendente", 0), (None, 2, "Cancelado", 3), (10, 3, "Finalizado", 1)]]
    df = spark.createDataFrame(rows, schemas.BRANCH_ORDERS)
    one_pass = _rows(current_orders(df))
    first = df.where(df.received_at < T0 + dt.timedelta(days=1))
    second = df.where(df.received_at >= T0 + dt.timedelta(days=1))
    merged = merge_orders(merge_orders(merge_orders(None, first), second), second)
    assert _rows(merged) == one_pass
