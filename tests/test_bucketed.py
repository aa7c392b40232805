"""Facts stored by order number join without a shuffle and give the same table."""

from __future__ import annotations

import re
import uuid

from salesledger.operators.consolidate import consolidate
from salesledger.plans.bucketed import with_bucketed_facts
from salesledger.sources.tables import read_tables


def test_stored_facts_are_joined_without_a_shuffle(spark, data_dir, scratch):
    plain = read_tables(spark, f"{data_dir}/sf0.01")
    stored = with_bucketed_facts(spark, plain, scratch, f"t_{uuid.uuid4().hex[:8]}", buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")  # small lookups only, as with large fact tables
        joined = consolidate(stored)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [order_id" in plan and not re.search(r"Exchange hashpartitioning\(order_id", plan)
        assert "Exchange hashpartitioning(order_id" in consolidate(plain)._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, joined.collect())) == sorted(map(str, consolidate(plain).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
