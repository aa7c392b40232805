"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from salesledger import jobs
from tests.oracle import SQL_ROOT, assert_same_rows, reference_sql

SQL_NAMES = sorted(p.stem for p in SQL_ROOT.rglob("*.sql"))
ORDERED = {"product_sales", "yearly_branch_sales", "yearly_branch_sales_order_grain"}
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", SQL_NAMES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    job = getattr(jobs, name, None)
    if job is None:
        pytest.skip(f"{name} is not a plain table job")
    root = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, root), root, reference_sql(name))
