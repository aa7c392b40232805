"""Continuous consolidation: order rows and lines joined as their files arrive.

An order row and a line pair up only when they arrived at most ``window`` (24 hours) apart.
Each micro-batch joins what arrived with the rows that still wait for partners, as one
sort-merge join that may spill to disk. A row waits until no partner can arrive any more, given
how far both streams have come and the lateness allowed, so about a day of rows is kept.
Lookups are static tables joined to each micro-batch. A batch's pairs and waiting rows have
folders of their own, which a replay of the batch overwrites: each pair is appended once to the
silver consolidated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import line_uid, order_month, order_year, round_money
from salesledger.operators.consolidate import with_geography
from salesledger.plans.storage import hadoop_path, read_back
from salesledger.schemas import BRANCH_ORDERS, CONSOLIDATED_COLUMNS, ORDER_ITEMS
from salesledger.streaming.common import FILES_PER_BATCH, file_stream, run_to_end

SIDES = {"orders": BRANCH_ORDERS, "lines": ORDER_ITEMS}


def _still_waiting(sides: dict[str, DataFrame], wait: str) -> dict[str, DataFrame]:
    """The rows of both sides that arrived at most ``wait`` before the side that is behind; all while one is empty."""
    latest = [rows.agg(F.unix_micros(F.max("received_at"))).first()[0] for rows in sides.values()]
    if None in latest:
        return sides
    return {side: rows.where(F.col("received_at") >= F.timestamp_micros(F.lit(min(latest))) - F.expr(wait)) for side, rows in sides.items()}


def consolidate_streams(spark: SparkSession, orders_landing: str, items_landing: str,
                        products: DataFrame, branches: DataFrame, states: DataFrame,
                        countries: DataFrame, table_dir: str, checkpoint: str,
                        window_hours: int = 24, lateness: str = "1 hour",
                        files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Append every newly completed (order row, line) pair, with names, to ``table_dir``.

    Waiting rows are kept under ``checkpoint``. Those of a run's last two batches stay there.
    """
    window = f"INTERVAL {int(window_hours)} HOURS"
    kept: list[str] = []

    def pair_up(batch: DataFrame, batch_id: int) -> None:
        def waiting(number: int) -> str:
            return f"{checkpoint}/waiting/batch={number:09d}"

        sides = {side: batch.where(F.col(side).isNotNull()).select(f"{side}.*", F.lit(False).alias("waited")) for side in SIDES}
        if batch_id:
            sides = {side: rows.unionByName(read_back(batch.sparkSession, f"{waiting(batch_id - 1)}/{side}", SIDES[side]).withColumn("waited", F.lit(True)))
                     for side, rows in sides.items()}
        orders = with_geography(sides["orders"].drop("source_file"), branches, states, countries).alias("orders")
        lines = sides["lines"].join(products, "product_id").alias("lines")
        apart = F.col("lines.received_at").between(F.col("orders.received_at") - F.expr(window), F.col("orders.received_at") + F.expr(window))
        pairs = orders.join(lines, "order_id").where(apart & ~(F.col("orders.waited") & F.col("lines.waited")))
        pairs.select(
            line_uid().alias("uid"), "channel", "order_date", "order_value", "delivery_address",
            round_money("delivery_fee").alias("delivery_fee"), "status", "quantity",
            round_money("item_value").alias("item_value"), "note",
            order_year().alias("year"), order_month().alias("month"),
            "product", "branch", "state", "country",
        ).select(*CONSOLIDATED_COLUMNS).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:09d}")

        for side, rows in _still_waiting(sides, f"{window} + INTERVAL {lateness}").items():
            rows.drop("waited").write.mode("overwrite").parquet(f"{waiting(batch_id)}/{side}")
        kept.append(waiting(batch_id))
        if len(kept) > 2:  # a restart replays this batch at most, from the rows that the one before left
            folder, store = hadoop_path(spark, kept.pop(0))
            store.delete(folder, True)

    # One stream of both, so that a batch and the saved progress cover both.
    landings = {"orders": orders_landing, "lines": items_landing}
    arrived = [file_stream(spark, landings[side], schema, files_per_batch=files_per_batch).select(
        *[F.struct("*").alias(s) if s == side else F.lit(None).cast(SIDES[s]).alias(s) for s in SIDES]) for side, schema in SIDES.items()]
    run_to_end(arrived[0].unionByName(arrived[1]).writeStream.foreachBatch(pair_up)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
