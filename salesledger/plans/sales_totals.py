"""Daily sales totals kept current as orders, lines and corrections arrive.

The totals are sums, so a batch changes them by what its orders count for now, less what they
counted for before. Only the days that these orders leave or enter are written anew, and the
yearly totals take the same differences. The result equals a full rebuild, however the rows
are batched.

Of the kept orders and lines, a small batch looks up only those that it names. A large one is
compared with all of them, as finding the named ones would shuffle them all once more.

Kept under ``root`` and released together (see ``plans.releases``): the versions of current
orders and the distinct lines; the daily totals, each day from the run that last wrote it; and
the yearly totals per product and per branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.plans.releases import new_run, read_released, read_runs, release, released_parts, run_folder
from salesledger.schemas import ITEM_COLUMNS

FEW_ROWS = 1_000_000  # the order numbers of a batch of so many rows fit in the memory of every executor
RANK = ["received_at", "source_file", "order_date", "status"]  # the latest delivery of an order counts
KEY = ["order_date", "branch_id", "status", "product_id"]
SUMS = ["lines", "units", "known_units", "revenue", "known_revenue"]
_SUMS = "lines long, units long, known_units long, revenue decimal(38,4), known_revenue long"
YEARLY = {"product_years": "product_id", "branch_years": "branch_id"}
SCHEMAS = {
    "orders": "branch_id long, order_id long, received_at timestamp, source_file string, order_date date, status string",
    "lines": "order_id long, item_id long, product_id long, quantity long, item_value decimal(18,4), note string, received_at timestamp",
    "days": f"order_date date, branch_id long, status string, product_id long, {_SUMS}, run string",
    **{table: f"year int, {of} long, {_SUMS}" for table, of in YEARLY.items()},
}


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums per key; keys that no line is left for disappear."""
    sums = [F.sum(c).cast("decimal(38,4)" if c == "revenue" else "long").alias(c) for c in SUMS]
    return rows.groupBy(*keys).agg(*sums).where(" OR ".join(f"{c} <> 0" for c in SUMS))


def _differences(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What each line of a changed order counts for now, and less what it counted for before."""
    counted = F.col("before").isNotNull() & F.col("known_line")
    same = F.col("before.order_date").eqNullSafe(F.col("now.order_date")) & F.col("before.status").eqNullSafe(F.col("now.status"))

    def version(name: str) -> Column:
        return F.when(F.col("sign") > 0, F.col(f"now.{name}")).otherwise(F.col(f"before.{name}")).alias(name)

    changes = (orders.join(lines, "order_id").where(~(counted & same)).withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1)).cast("array<long>")))
               .where((F.col("sign") > 0) | counted)
               .select("branch_id", "product_id", "quantity", "item_value", "sign", version("order_date"), version("status")).where("order_date IS NOT NULL"))
    quantity, value = F.coalesce("quantity", F.lit(0)), F.coalesce("item_value", F.lit(0).cast("decimal(18,4)"))
    return changes.select(
        *KEY, F.col("sign").alias("lines"), (F.col("sign") * quantity).alias("units"), F.when(F.col("quantity").isNotNull(), F.col("sign")).otherwise(0).alias("known_units"),
        F.when(F.col("sign") > 0, value).otherwise(-value).alias("revenue"), F.when(F.col("item_value").isNotNull(), F.col("sign")).otherwise(0).alias("known_revenue"))


def refresh_totals(spark: SparkSession, root: str, deliveries: DataFrame, items: DataFrame) -> list[dt.date]:
    """Take in a batch of delivered order rows and lines; return the days whose totals were written anew.

    Deliveries without a branch are left out. A batch given again changes nothing.
    """
    places, run = released_parts(spark, root), new_run()
    new = {"orders": deliveries.where("branch_id IS NOT NULL").select("branch_id", "order_id", *RANK), "lines": items.select(*ITEM_COLUMNS)}
    named = new["orders"].select("order_id").union(new["lines"].select("order_id"))
    few = named.count() <= FEW_ROWS

    def with_known(table: str) -> DataFrame:
        """The batch's rows and the kept ones, dealt out by order number for all that follows."""
        kept = read_runs(spark, root, table, places.get(table, {}).values(), SCHEMAS[table])
        if few:
            kept = kept.join(F.broadcast(named.distinct()), "order_id", "left_semi").select(*kept.columns)
        return new[table].withColumn("known", F.lit(False)).unionByName(kept.withColumn("known", F.lit(True))).repartition("order_id")

    def write(df: DataFrame, table: str) -> None:
        df.write.parquet(run_folder(root, table, run))

    def write_new(df: DataFrame, table: str) -> None:
        """Few rows are gathered in few files; many stay where they are."""
        write(df.hint("rebalance") if few else df, table)

    latest = F.struct(*RANK)
    orders = with_known("orders").groupBy("order_id", "branch_id").agg(
        F.max(latest).alias("now"), F.max(F.when(F.col("known"), latest)).alias("before")).persist()
    lines = with_known("lines").groupBy(*ITEM_COLUMNS).agg(F.bool_or("known").alias("known_line")).persist()
    write_new(orders.where(~F.col("now").eqNullSafe(F.col("before"))).select("branch_id", "order_id", "now.*"), "orders")
    write_new(lines.where(~F.col("known_line")).drop("known_line"), "lines")

    write_new(_differences(orders, lines.drop("received_at")), "differences")
    changes = read_runs(spark, root, "differences", [run], SCHEMAS["days"]).drop("run")
    days = [r.order_date for r in changes.select("order_date").distinct().collect()]
    # Ranges of days serve both the sums and the files, so rows are shuffled once.
    write(_summed(_current_days(spark, root, places.get("days", {}), days).unionByName(changes).repartitionByRange(*KEY), *KEY)
          .sortWithinPartitions("order_date"), "days")
    for table, of in YEARLY.items():
        yearly = changes.select(F.year("order_date").alias("year"), of, *SUMS)
        write(_summed(read_released(spark, root, table, SCHEMAS[table]).unionByName(yearly), "year", of), table)

    release(spark, root, run, {"orders": [run], "lines": [run], "days": [d.isoformat() for d in days], **{table: [""] for table in YEARLY}})
    for df in (orders, lines):
        df.unpersist()
    return sorted(days)


def _current_days(spark: SparkSession, root: str, places: dict[str, str], days: list[dt.date] | None = None) -> DataFrame:
    """The totals of ``days`` (default: all), each from the run that last wrote it; other days are not read."""
    wanted = places if days is None else {d.isoformat(): places[d.isoformat()] for d in days if d.isoformat() in places}
    # One row per day, so this table is always small.
    place = spark.createDataFrame([(dt.date.fromisoformat(d), run) for d, run in wanted.items()], "order_date date, run string")
    rows = read_runs(spark, root, "days", wanted.values(), SCHEMAS["days"])
    if wanted and days is not None:
        rows = rows.where(F.col("order_date").isin(sorted(map(dt.date.fromisoformat, wanted))))
    return rows.join(F.broadcast(place), ["order_date", "run"]).select(*KEY, *SUMS)


def _shown(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.select(*keys, "lines", F.when(F.col("known_units") > 0, F.col("units")).alias("units"), F.when(F.col("known_revenue") > 0, F.col("revenue")).alias("revenue"))


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per order date, branch, status and product."""
    return _shown(_current_days(spark, root, released_parts(spark, root).get("days", {})), *KEY)


def read_yearly_totals(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Lines, units and revenue per year and product or branch; ``table`` is a key of ``YEARLY``."""
    return _shown(read_released(spark, root, table, SCHEMAS[table]), "year", YEARLY[table])
