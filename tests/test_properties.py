"""Property tests: the overlap guard and batch-split invariance of the current-orders merge."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesledger import schemas
from salesledger.functions import line_uid, round_money
from salesledger.operators.current import current_orders, merge_orders
from salesledger.plans.storage import OverlappingPathError, refuse_overlaps
from tests.builders import order

segment = st.sampled_from(["a", "b", "raw", "silver", "x y"])
paths = st.lists(segment, min_size=1, max_size=4).map(lambda parts: "/" + "/".join(parts))


@given(paths, paths)
def test_overlap_guard_matches_path_nesting(spark, src, out):
    nested = out == src or out.startswith(src + "/") or src.startswith(out + "/")
    try:
        refuse_overlaps(spark, [src], [out])
        refused = False
    except OverlappingPathError:
        refused = True
    assert refused == nested


T0 = dt.datetime(2024, 3, 2)
deliveries = st.lists(
    st.tuples(st.sampled_from([10, 11, None]), st.integers(1, 3),
              st.sampled_from(["Pendente", "Finalizado", "Cancelado", None]), st.integers(0, 5),
              st.sampled_from(["a.csv", "b.csv"])),
    min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries, st.integers(1, 5))
def test_merging_in_batches_equals_one_pass(spark, rows, cut):
    df = spark.createDataFrame(
        [order(b, o, status=s, received=T0 + dt.timedelta(days=d), source=f) for b, o, s, d, f in rows],
        schemas.BRANCH_ORDERS)
    split = T0 + dt.timedelta(days=cut)
    early, late = df.where(df.received_at < split), df.where(df.received_at >= split)
    merged = merge_orders(merge_orders(merge_orders(None, early), late), late)
    assert sorted(merged.collect(), key=str) == sorted(current_orders(df).collect(), key=str)


money = st.decimals(min_value=-10**8, max_value=10**8, places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(money, min_size=1, max_size=40))
def test_round_money_is_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,4)")
    got = [r.r for r in df.select(round_money("v").alias("r")).collect()]
    assert got == [v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 10**12), st.integers(1, 50),
                          st.one_of(st.none(), st.dates(dt.date(1990, 1, 1), dt.date(2099, 12, 31)))),
                min_size=1, max_size=20))
def test_line_uid_joins_present_parts(spark, rows):
    df = spark.createDataFrame(rows, "order_id bigint, item_id bigint, order_date date")
    got = [r.uid for r in df.select(line_uid().alias("uid")).collect()]
    assert got == ["-".join(str(p) for p in (o, i, d.isoformat() if d else None) if p is not None)
                   for o, i, d in rows]
