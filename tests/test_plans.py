"""Physical plans: no cartesian or nested-loop joins, no Python evaluation, pushed filters."""

from __future__ import annotations

import inspect

import pytest

from salesledger import jobs

WRITING = {"create_only_sink", "dimension_snapshot_load", "sales_consolidation_run", "run_audit",
           "daily_sales_backfill", "order_upsert", "order_history", "branch_segmentation", "product_sales_by_status",
           "country_sales_by_status", "yearly_branch_sales_by_status"}
PLAIN = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
               if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in WRITING)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_plan_has_no_cross_join_or_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_status_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.filter_status(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Pendente)]" in plan


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.country_sales(spark, f"{data_dir}/sf0.001"))
    orders_scan = [line for line in plan.splitlines() if "branch_orders.parquet" in line][0]
    assert "delivery_address" not in orders_scan and "source_file" not in orders_scan
