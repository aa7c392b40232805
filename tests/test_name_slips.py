"""Names a few typing errors apart, against the plain edit distance of all pairs."""

from __future__ import annotations

import itertools
import random

from salesledger import schemas
from salesledger.operators.name_slips import product_name_slips, similar_names
from tests.builders import item


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    """Made-up short names over few letters, so that many are close in many ways."""
    rng = random.Random(6)
    names = {"".join(rng.choice("aé ") for _ in range(rng.randint(0, 9))) for _ in range(220)} | {"x" * 150, "x" * 148, "x" * 147}
    wanted = {(a, b, d) for a, b in itertools.combinations(sorted(names), 2) if (d := _distance(a, b)) <= 2}
    found = [tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_slips_of_products(spark):
    products = spark.createDataFrame([(1, "Poke  Salmão"), (2, "poke salmão "), (3, "Poke Salmo"), (4, "Suco"), (5, None), (6, "Suco"), (7, "Poke Salmão X L")], schemas.PRODUCTS)
    items = spark.createDataFrame([item(1, 1, 1), item(2, 1, 1), item(3, 1, 3)], schemas.ORDER_ITEMS)
    found = {(r.product_a, r.product_b): (r.distance, r.lines_a, r.lines_b) for r in product_name_slips(products, items).collect()}
    assert found == {(1, 2): (0, 2, 0), (1, 3): (1, 2, 1), (2, 3): (1, 0, 1)}
