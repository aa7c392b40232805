"""Cutting a job's lineage with a copy that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesledger.session import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the written rows, so they neither repeat the work nor depend on an
    executor that may be lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def in_small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs``, with its session set to hand Python at most ``rows`` rows at a time.

    Spark's own 10,000 rows suit numbers; as many long texts would crowd a task's memory.
    A smaller setting of the session stays.
    """
    conf = docs.sparkSession.conf
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))
    return docs
