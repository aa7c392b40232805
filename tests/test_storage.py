"""Writes: overlap refusal, create-only locations, the consolidation run and its audit."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import AnalysisException

from salesledger import schemas
from salesledger.plans import backfill, storage, upsert
from salesledger.plans.snapshots import load_lookup_snapshots, read_snapshot
from salesledger.sources.tables import read_table
from tests.builders import PRODUCTS, item, order, tables


@pytest.mark.parametrize("out", ["/data/raw", "/data/raw/silver", "/data", "file:///data/raw/", "/data//raw", "/data/x/../raw", "file:/data/raw"])
def test_overlapping_outputs_are_refused(spark, out):
    with pytest.raises(storage.OverlappingPathError):
        storage.refuse_overlaps(spark, ["/data/raw"], [out])


def test_relative_output_is_compared_by_its_full_path(spark):
    with pytest.raises(storage.OverlappingPathError):
        storage.refuse_overlaps(spark, [f"{os.getcwd()}/raw"], ["raw"])


def test_separate_outputs_are_accepted(spark):
    storage.refuse_overlaps(spark, ["/data/raw"], ["/data/raw2", "/data/silver"])


def test_create_only_refuses_existing_location_and_keeps_it(spark, scratch):
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    target = f"{scratch}/products"
    storage.create_only(products, target)
    with pytest.raises(AnalysisException, match="products"):
        storage.create_only(products.limit(1), target)
    assert sorted(storage.read_back(spark, target, schemas.PRODUCTS).collect()) == sorted(products.collect())


def test_snapshots_refuse_overlap_before_writing(spark, scratch):
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    with pytest.raises(storage.OverlappingPathError):
        load_lookup_snapshots(spark, {"products": products}, [f"{scratch}/silver/products"], f"{scratch}/silver")


def test_backfill_replaces_only_the_given_dates(spark, scratch):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    before = tables(spark, [order(10, 1, day=d1), order(10, 2, day=d2)], [item(1, 1, 1), item(2, 1, 1)])
    path = f"{scratch}/consolidated"
    backfill.backfill_dates(before, path, d1, d2)
    after = tables(spark, [order(10, 1, day=d1, value="5.00"), order(10, 2, day=d2, value="7.00")],
                   [item(1, 1, 1), item(2, 1, 1)])
    backfill.backfill_dates(after, path, d2, d2)
    backfill.backfill_dates(after, path, d2, d2)
    rows = {r.order_date: r.order_value for r in backfill.read_consolidated(spark, path).collect()}
    assert rows == {d1: before.orders.collect()[0].order_value, d2: after.orders.collect()[1].order_value}


@pytest.mark.parametrize("merge, operator", [(upsert.upsert_orders, "merge_orders"), (upsert.record_versions, "extend_history")])
def test_merge_shuffles_each_row_once(spark, scratch, monkeypatch, capsys, merge, operator):
    plain, merged = getattr(upsert, operator), []
    monkeypatch.setattr(upsert, operator, lambda *given: merged.append(plain(*given)) or merged[-1])
    batch = spark.createDataFrame([order(10, n) for n in range(50)], schemas.BRANCH_ORDERS)
    for _ in range(2):
        merge(spark, f"{scratch}/orders", batch)
    capsys.readouterr()
    merged[-1].explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_snapshots_replace_the_previous_copy_and_keep_types(spark, scratch):
    first = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    second = spark.createDataFrame(PRODUCTS[:2], schemas.PRODUCTS)
    silver = f"{scratch}/silver"
    load_lookup_snapshots(spark, {"products": first}, [f"{scratch}/raw/products.parquet"], silver)
    counts = load_lookup_snapshots(spark, {"products": second}, [f"{scratch}/raw/products.parquet"], silver)
    assert [(r.table_name, r.rows) for r in counts.collect()] == [("products", 2)]
    snap = read_snapshot(spark, silver, "products")
    assert [(f.name, f.dataType) for f in snap.schema] == [(f.name, f.dataType) for f in schemas.PRODUCTS]
    assert sorted(snap.collect()) == sorted(second.collect())


def test_backfill_moves_an_order_to_its_new_date(spark, scratch):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    path = f"{scratch}/consolidated"
    backfill.backfill_dates(tables(spark, [order(10, 1, day=d2)], [item(1, 1, 1)]), path, d1, d2)
    backfill.backfill_dates(tables(spark, [order(10, 1, day=d1)], [item(1, 1, 1)]), path, d1, d2)
    assert [r.order_date for r in backfill.read_consolidated(spark, path).collect()] == [d1]


def test_arrivals_rebuild_only_the_dates_they_affect(spark, scratch):
    """An order is sent again under another date, and a late line reaches an order of a third date."""
    days = [dt.date(2024, 3, n) for n in range(1, 6)]
    orders, items = [order(10, n, day=day) for n, day in enumerate(days)], [item(n, 1, 1) for n in range(5)]
    path, before = f"{scratch}/consolidated", tables(spark, orders, items)
    assert backfill.consolidate_arrivals(before, before.orders, before.items, path) == days
    untouched = {day: os.stat(f"{path}/order_date={day}").st_ino for day in days}

    new = tables(spark, [order(10, 0, day=days[1]), order(10, 9, day=None)], [item(2, 2, 3)])
    now = tables(spark, [*orders, order(10, 0, day=days[1]), order(10, 9, day=None)], [*items, item(2, 2, 3)])
    assert backfill.consolidate_arrivals(now, new.orders, new.items, path) == days[1:3]
    assert [d for d in days if os.stat(f"{path}/order_date={d}").st_ino == untouched[d]] == [days[0], *days[3:]]
    backfill.backfill_dates(now, f"{scratch}/whole", days[0], days[-1])
    whole, stored = (sorted(map(str, backfill.read_consolidated(spark, p).collect())) for p in (f"{scratch}/whole", path))
    assert stored == whole and len(whole) == 7


def test_input_without_a_declared_column_is_refused(spark, scratch):
    t = tables(spark, [order(10, 1)], [item(1, 1, 1)])
    t.orders.withColumnRenamed("order_value", "value").write.parquet(f"{scratch}/branch_orders.parquet")
    with pytest.raises(AnalysisException, match="order_value"):
        read_table(spark, scratch, "branch_orders")
