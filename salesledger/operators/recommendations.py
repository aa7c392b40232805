"""Products that a branch doesn't sell yet but probably would, learnt from branches with similar sales.

Each branch is a row of product sales. A linear model predicts every product of a row from
the branch's other products, so what similar branches sell together weighs most. How far the
model trusts such likeness over plain popularity is chosen on the last quarter before the
cut-off. The model is a matrix of products by products: the menu is a fixed list, so it goes
to every task, while branches and their sales stay distributed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.session import checkpoint_root

HOLD_OUT_DAYS = 91
BRANCHES = 10_000  # that one task sums up; each task hands on a matrix of products by products
# How many typical branches of evidence it takes to trust a likeness; infinity leaves popularity alone.
CAUTION = (0.1, 0.5, 2.0, 10.0, float("inf"))


def _daily_sales(orders: DataFrame, items: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows paired with their lines, counted per known branch, known product and date."""
    known = orders.where("order_date IS NOT NULL").join(branches.select("branch_id"), "branch_id", "left_semi")
    lines = items.join(products.select("product_id"), "product_id", "left_semi")
    return (known.select("order_id", "branch_id", "order_date").join(lines.select("order_id", "product_id"), "order_id")
            .groupBy("branch_id", "product_id", "order_date").agg(F.count(F.lit(1)).alias("n")))


def _profile(column: pa.ListArray, field: str, menu: np.ndarray) -> np.ndarray:
    """One row per branch and one column per product of the menu, with ``field`` of its sales."""
    sales = column.flatten()
    out = np.zeros((len(column), len(menu)))
    at = np.searchsorted(menu, sales.field("product_id").to_numpy())
    out[np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), at] = sales.field(field).to_numpy()
    return out


def _likeness(profiles: DataFrame, menu: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the sales before and after the hold-out: products by products, summed over branches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(menu), len(menu)))
        for batch in batches:
            for i, field in enumerate(("earlier", "n")):
                weight = np.log1p(_profile(batch.column(1), field, menu))
                total[i] += weight.T @ weight
        a, b = np.nonzero(total[1])
        yield pa.record_batch([pa.array(a), pa.array(b), pa.array(total[0][a, b]), pa.array(total[1][a, b])], names=["a", "b", "earlier", "n"])

    sums = profiles.mapInArrow(run, "a long, b long, earlier double, n double").groupBy("a", "b").agg(F.sum("earlier"), F.sum("n")).toArrow()
    out = np.zeros((2, len(menu), len(menu)))
    for i in range(2):
        out[i][sums["a"].to_numpy(), sums["b"].to_numpy()] = sums.column(2 + i).to_numpy()
    return out[0], out[1]


def _weights(likeness: np.ndarray, popularity: np.ndarray, caution: float) -> np.ndarray:
    """How much each product (row) sold at a branch speaks for each other one (column)."""
    if np.isinf(caution):
        return np.tile(popularity, (len(popularity), 1))
    inverse = np.linalg.inv(likeness + caution * max(np.trace(likeness), 1.0) / 10 * np.eye(len(likeness)))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights


def _best(sold: np.ndarray, weights: np.ndarray, popularity: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` best unsold products of each branch, -1 where fewer are left."""
    score = np.round(np.log1p(sold) @ weights, 9)
    score = np.where(sold > 0, -np.inf, score)
    order = np.lexsort((np.broadcast_to(-popularity, score.shape), -score), axis=1)[:, :top]
    return np.where(np.isinf(np.take_along_axis(score, order, 1)), -1, order)


def _hits(profiles: DataFrame, menu: np.ndarray, popularity: np.ndarray, models: list[np.ndarray], top: int) -> np.ndarray:
    """How many products recommended before the hold-out were then sold in it, for each model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier, now = (_profile(batch.column(1), field, menu) for field in ("earlier", "n"))
            known = earlier.any(1)
            for i, weights in enumerate(models):
                best = _best(earlier[known], weights, popularity, top)
                hits = (np.take_along_axis(now[known], best, 1) > 0) & (best >= 0)
                yield pa.record_batch([pa.array([i]), pa.array([int(hits.sum())])], names=["model", "hits"])

    out = np.zeros(len(models), np.int64)
    for r in profiles.mapInArrow(run, "model long, hits long").groupBy("model").agg(F.sum("hits").alias("hits")).collect():
        out[r.model] = r.hits
    return out


def menu_recommendations(orders: DataFrame, items: DataFrame, branches: DataFrame, products: DataFrame,
                         cut_off: dt.date | None = None, top: int = 10) -> DataFrame:
    """For each branch, the ``top`` unsold products that it would most probably sell, best first.

    Only sales up to ``cut_off`` count (default: 91 days before the latest one). Branches
    without any get no rows; those that lack fewer than ``top`` products get all they lack.
    """
    checkpoint_root(orders.sparkSession)
    daily = _daily_sales(orders, items, branches, products).checkpoint()
    cut_off = cut_off or daily.agg(F.date_sub(F.max("order_date"), HOLD_OUT_DAYS)).first()[0]
    earlier = F.sum(F.when(F.col("order_date") <= F.date_sub(F.lit(cut_off).cast("date"), HOLD_OUT_DAYS), F.col("n")).otherwise(0)).alias("earlier")
    profiles = (daily.where(F.col("order_date") <= F.lit(cut_off).cast("date")).groupBy("branch_id", "product_id").agg(earlier, F.sum("n").alias("n"))
                .groupBy("branch_id").agg(F.collect_list(F.struct("product_id", "earlier", "n")).alias("sales")).checkpoint())
    profiles = profiles.coalesce(max(1, -(-profiles.count() // BRANCHES)))

    menu = np.array(sorted(r[0] for r in products.select("product_id").distinct().where("product_id IS NOT NULL").collect()), np.int64)
    sold = {r[0]: r[1:] for r in profiles.select(F.explode("sales").alias("s")).groupBy("s.product_id").agg(F.sum("s.earlier"), F.sum("s.n")).collect()}
    popular = [np.array([sold.get(p, (0, 0))[i] for p in menu.tolist()], float) for i in range(2)]
    before, now = _likeness(profiles, menu)
    hits = _hits(profiles, menu, popular[0], [_weights(before, popular[0], c) for c in CAUTION], top)
    caution = CAUTION[len(CAUTION) - 1 - int(np.argmax(hits[::-1]))]
    weights = _weights(now, popular[1], caution)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = _best(_profile(batch.column(1), "n", menu), weights, popular[1], top)
            branch, rank = np.nonzero(best >= 0)
            yield pa.record_batch([batch.column(0).take(pa.array(branch)), pa.array(menu[best[branch, rank]]), pa.array(rank + 1, pa.int32())],
                                  names=["branch_id", "product_id", "rank"])

    return profiles.mapInArrow(run, "branch_id long, product_id long, rank int")
