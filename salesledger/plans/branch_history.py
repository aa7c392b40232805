"""Every name and state that a branch has had, and sales under those valid on the order's day.

The branch table of the operational database only knows today's names. Each dated snapshot of
it is compared with the open versions: a changed or missing branch closes its version, a
changed or new one opens another. The versions and the list of loaded snapshots are released
together (see ``plans.releases``), so loading a snapshot again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.plans.releases import new_run, read_released, release, released_parts, run_folder
from salesledger.schemas import SUM_MONEY

VERSIONS = "branch_id long, valid_from date, valid_to date, branch string, state_id long"
_TABLE, _LOADED = "branch_versions", "branch_snapshots"


def extend_versions(versions: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """``versions`` brought up to date with the branch table as it was on ``day``."""
    own = F.struct("branch", "state_id").alias("own")
    versions = versions.select("branch_id", "valid_from", "valid_to", own)
    now = snapshot.select("branch_id", own.alias("new"))
    opened = versions.where("valid_to IS NULL").join(now, "branch_id", "full")
    same, day = F.col("own").eqNullSafe(F.col("new")), F.lit(day)

    def version(needed: F.Column, start: F.Column, end: F.Column, names: str) -> F.Column:
        return F.when(needed, F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"), F.col(names).alias("own")))

    known = version(F.col("own").isNotNull(), F.col("valid_from"), F.when(~same, day), "own")
    added = version(F.col("new").isNotNull() & ~same, day, F.lit(None), "new")
    found = opened.select("branch_id", F.explode(F.array_compact(F.array(known, added))).alias("v")).select("branch_id", "v.*")
    return versions.where("valid_to IS NOT NULL").unionByName(found).select("branch_id", "valid_from", "valid_to", "own.*")


def load_snapshot(spark: SparkSession, root: str, snapshot: DataFrame, day: dt.date) -> None:
    """Take in the branch table as it was on ``day``; snapshots must come in order of their dates."""
    loaded = sorted(released_parts(spark, root).get(_LOADED, {}))
    if day.isoformat() in loaded:
        return
    if loaded and day.isoformat() < loaded[-1]:
        raise ValueError(f"the snapshot of {day} comes after that of {loaded[-1]}")
    run = new_run()
    extend_versions(read_versions(spark, root), snapshot, day).write.parquet(run_folder(root, _TABLE, run))
    release(spark, root, run, {_TABLE: [""], _LOADED: [day.isoformat()]})


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of each branch; the current one has no ``valid_to``."""
    return read_released(spark, root, _TABLE, VERSIONS)


def with_names_of_the_day(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """``orders`` with the branch name and state valid on their date; without such a version they are left out."""
    dated = versions.withColumnRenamed("branch_id", "_branch_id")
    valid = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    return orders.join(dated, (F.col("branch_id") == F.col("_branch_id")) & valid).drop("_branch_id")


def sales_by_version(versions: DataFrame, states: DataFrame, orders: DataFrame) -> DataFrame:
    """Each version with its state's name, and the orders and revenue of the days on which it was valid."""
    daily = orders.groupBy("branch_id", "order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"))
    sales = (with_names_of_the_day(daily, versions.select("branch_id", "valid_from", "valid_to"))
             .groupBy("branch_id", "valid_from").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    return (versions.join(states.select("state_id", "state"), "state_id", "left").join(sales, ["branch_id", "valid_from"], "left")
            .select("branch_id", "valid_from", "valid_to", "branch", "state_id", "state", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue")))
