"""Data-quality reports: what the consolidation drops, repeats or cannot tell apart.

Anti and semi joins against the distinct keys of the other side keep each check to one
shuffle of the large table; key sets are deduplicated before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import line_uid

ORPHAN_KINDS = [
    "order_without_lines", "line_without_order", "line_null_product", "line_unknown_product",
    "order_null_branch", "order_unknown_branch", "branch_null_state", "branch_unknown_state",
    "state_unknown_country",
]


def _keys(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Distinct non-null values of ``col`` with a true ``flag`` column, for left joins."""
    return df.where(F.col(col).isNotNull()).select(col).distinct().withColumn(flag, F.lit(True))


def _unpivot(counts: DataFrame, kinds: list[str]) -> DataFrame:
    return counts.unpivot([], kinds, "kind", "rows")


def orphan_report(orders, items, products, branches, states, countries) -> DataFrame:
    """Rows the consolidation silently drops, per reason; all nine reasons always listed."""
    flagged_orders = (orders.select("order_id", "branch_id")
                      .join(_keys(items, "order_id", "has_lines"), "order_id", "left")
                      .join(_keys(branches, "branch_id", "known_branch"), "branch_id", "left"))
    order_counts = flagged_orders.agg(
        F.count_if(F.col("has_lines").isNull()).alias("order_without_lines"),
        F.count_if(F.col("branch_id").isNull()).alias("order_null_branch"),
        F.count_if(F.col("branch_id").isNotNull() & F.col("known_branch").isNull())
        .alias("order_unknown_branch"))
    flagged_items = (items.select("order_id", "product_id")
                     .join(_keys(orders, "order_id", "has_order"), "order_id", "left")
                     .join(_keys(products, "product_id", "known_product"), "product_id", "left"))
    item_counts = flagged_items.agg(
        F.count_if(F.col("has_order").isNull()).alias("line_without_order"),
        F.count_if(F.col("product_id").isNull()).alias("line_null_product"),
        F.count_if(F.col("product_id").isNotNull() & F.col("known_product").isNull())
        .alias("line_unknown_product"))
    branch_counts = (branches.select("state_id")
                     .join(_keys(states, "state_id", "known_state"), "state_id", "left")
                     .agg(F.count_if(F.col("state_id").isNull()).alias("branch_null_state"),
                          F.count_if(F.col("state_id").isNotNull() & F.col("known_state").isNull())
                          .alias("branch_unknown_state")))
    state_counts = (states.select("country_id")
                    .join(_keys(countries, "country_id", "known_country"), "country_id", "left")
                    .agg(F.count_if(F.col("known_country").isNull()).alias("state_unknown_country")))
    parts = [
        _unpivot(order_counts, ["order_without_lines", "order_null_branch", "order_unknown_branch"]),
        _unpivot(item_counts, ["line_without_order", "line_null_product", "line_unknown_product"]),
        _unpivot(branch_counts, ["branch_null_state", "branch_unknown_state"]),
        _unpivot(state_counts, ["state_unknown_country"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("kind", F.col("rows").cast("bigint").alias("rows"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows whose order number has no line at all (copies kept)."""
    return orders.join(items.select("order_id").distinct(), "order_id", "left_anti").select(*orders.columns)


def unmatched_item_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with no order row ('no_order') or with a null or unknown product ('no_product')."""
    flagged = (items.join(_keys(orders, "order_id", "has_order"), "order_id", "left")
               .join(_keys(products, "product_id", "known_product"), "product_id", "left"))
    reason = (F.when(F.col("has_order").isNull(), "no_order")
              .when(F.col("known_product").isNull(), "no_product"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*items.columns, "reason"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows for each named table (null equals null)."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(F.lit(name).alias("table_name"),
                                F.sum("n").cast("bigint").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                      "distinct_rows",
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                      .alias("repeated_rows"))


def _shared_order_ids(orders: DataFrame) -> DataFrame:
    """Order numbers used by two or more distinct non-null branch ids, with those ids."""
    pairs = orders.where(F.col("branch_id").isNotNull()).select("order_id", "branch_id").distinct()
    return (pairs.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("branches"),
                 F.array_sort(F.collect_list("branch_id")).alias("branch_ids"))
            .where(F.col("branches") >= 2))


def order_id_collisions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order numbers used by several branches, whose lines cannot be told apart."""
    shared = _shared_order_ids(orders)
    lines = (items.join(shared.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines")))
    return (shared.join(lines, "order_id", "left")
            .select("order_id", "branches", "branch_ids",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def uid_collisions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Line ids carried by pairs of two or more branches.

    A line id embeds the order number, so only numbers shared by several branches can
    collide; both sides are cut to those numbers and counted per key before the join,
    and a pair count is the product of the two sides' counts.
    """
    shared = _shared_order_ids(orders).select("order_id")
    order_side = (orders.join(shared, "order_id", "left_semi")
                  .groupBy("order_id", "order_date", "branch_id").agg(F.count(F.lit(1)).alias("n_orders")))
    item_side = (items.join(shared, "order_id", "left_semi")
                 .groupBy("order_id", "item_id").agg(F.count(F.lit(1)).alias("n_items")))
    per_branch = (order_side.join(item_side, "order_id")
                  .groupBy(line_uid().alias("uid"), "branch_id")
                  .agg(F.sum(F.col("n_orders") * F.col("n_items")).alias("pairs")))
    return (per_branch.groupBy("uid")
            .agg(F.count("branch_id").alias("branches"), F.sum("pairs").cast("bigint").alias("pairs"))
            .where(F.col("branches") >= 2))


def product_name_merges(products: DataFrame) -> DataFrame:
    """Product names (exact text, null as one value) carried by two or more product ids."""
    return (products.groupBy("product")
            .agg(F.array_sort(F.collect_list("product_id")).alias("ids"),
                 F.count(F.lit(1)).alias("id_count"))
            .where(F.col("id_count") >= 2))


def utc_date(col: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def late_arrivals(orders: DataFrame, allowed_days: int = 1) -> DataFrame:
    """Order rows received more than ``allowed_days`` calendar days (UTC) after their date."""
    received_day = utc_date("received_at")
    lateness = F.datediff(received_day, F.col("order_date")).cast("int")
    return (orders.where(F.col("order_date").isNotNull())
            .select("branch_id", "order_id", "order_date", "received_at", "source_file",
                    lateness.alias("lateness_days"))
            .where(F.col("lateness_days") > allowed_days))


def branches_without_orders(branches: DataFrame, orders: DataFrame) -> DataFrame:
    """Branches that sent no order row at all."""
    senders = orders.where(F.col("branch_id").isNotNull()).select("branch_id").distinct()
    return branches.join(senders, "branch_id", "left_anti").select(*branches.columns)


def missing_daily_files(orders: DataFrame) -> DataFrame:
    """Calendar days inside each branch's active span on which it sent no order row."""
    days = (orders.where(F.col("branch_id").isNotNull() & F.col("order_date").isNotNull())
            .select("branch_id", "order_date").distinct())
    spans = days.groupBy("branch_id").agg(F.min("order_date").alias("first"),
                                          F.max("order_date").alias("last"))
    expected = spans.select("branch_id", F.explode(F.sequence("first", "last")).alias("missing_date"))
    return expected.join(days.withColumnRenamed("order_date", "missing_date"),
                         ["branch_id", "missing_date"], "left_anti")


def order_status_changes(orders: DataFrame) -> DataFrame:
    """Orders whose deliveries carry two or more status values, first and last received.

    The first status is that of the earliest delivery and the last that of the latest;
    ties on the time go to the larger file name. Both are struct maxima, so no group is
    ever collected.
    """
    distinct_rows = orders.where(F.col("branch_id").isNotNull()).distinct()
    latest = F.max(F.struct("received_at", "source_file", "status"))
    earliest = F.max(F.struct((-F.unix_micros("received_at")).alias("t"), "source_file", "status"))
    return (distinct_rows.groupBy("branch_id", "order_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct(F.struct("status")).alias("statuses"),
                 earliest.alias("first"), latest.alias("last"))
            .where(F.col("statuses") >= 2)
            .select("branch_id", "order_id", "versions",
                    F.col("first.status").alias("first_status"),
                    F.col("last.status").alias("last_status")))


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many order numbers have each number of distinct lines (0 when none)."""
    numbers = orders.select("order_id").distinct()
    sizes = (items.select("order_id", "item_id").distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines")))
    return (numbers.join(sizes, "order_id", "left")
            .groupBy(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
            .agg(F.count(F.lit(1)).alias("orders")))


def branch_product_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (branch, product) pairs of the order-line pairing, deduplicated per side first."""
    order_side = orders.where(F.col("branch_id").isNotNull()).select("order_id", "branch_id").distinct()
    item_side = items.select("order_id", "product_id").distinct()
    return order_side.join(item_side, "order_id").select("branch_id", "product_id")


def distinct_products_per_branch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Different non-null products (known or not) each branch has sold."""
    return (branch_product_pairs(orders, items).distinct()
            .groupBy("branch_id").agg(F.count("product_id").alias("distinct_products")))


def status_transitions(orders: DataFrame) -> DataFrame:
    """How orders end up: first and last status received, per month of the order date.

    Over orders with a branch; an order's first and last status are those of its
    earliest and latest delivery (ties to the larger file name), as in
    ``order_status_changes``. One row per (year, month, first_status, last_status) with
    the number of orders, so re-sent pending orders show how many ended completed or
    cancelled.
    """
    keyed = orders.where(F.col("branch_id").isNotNull())
    latest = F.max(F.struct("received_at", "source_file", "status"))
    earliest = F.max(F.struct((-F.unix_micros("received_at")).alias("t"), "source_file", "status"))
    first_day = F.min("order_date")
    per_order = keyed.groupBy("branch_id", "order_id").agg(
        earliest.alias("first"), latest.alias("last"), first_day.alias("order_date"))
    return (per_order.groupBy(F.year("order_date").cast("int").alias("year"),
                              F.month("order_date").cast("int").alias("month"),
                              F.col("first.status").alias("first_status"),
                              F.col("last.status").alias("last_status"))
            .agg(F.count(F.lit(1)).alias("orders")))
