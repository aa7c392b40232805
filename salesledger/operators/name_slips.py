"""Product names that differ only by a typing error and so split one product's sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(name: Column) -> Column:
    """A name in lower case with single blanks between its words."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def similar_names(names: DataFrame, most: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of ``name`` that at most ``most`` edits turn into each other.

    Cut into one part more than there are edits, the shorter name has a part that no edit
    touches; the longer one holds it at nearly the same place. So only names that share such a
    part are compared, and no pair is missed.
    """
    parts = most + 1

    def edge(length: Column, part: Column) -> Column:
        return F.floor(length * part / parts).cast("int")

    names = names.select("name").distinct().withColumn("length", F.length("name"))
    cut = names.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most))))
    start, end = edge(F.col("length"), F.col("part")), edge(F.col("length"), F.col("part") + 1)
    shorter = cut.select("length", "part", F.substring("name", start + 1, end - start).alias("text"), F.col("name").alias("a"))

    near = names.select(F.col("name").alias("b"), F.explode(F.sequence(F.greatest(F.lit(0), F.col("length") - most), F.col("length"))).alias("length"))
    near = near.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most)))).withColumn("shift", F.explode(F.sequence(F.lit(-most), F.lit(most))))
    place = start + F.col("shift")
    longer = near.where((place >= 0) & (place + end - start <= F.length("b"))).select(
        "length", "part", F.substring("b", place + 1, end - start).alias("text"), "b").distinct()

    pairs = shorter.join(longer, ["length", "part", "text"]).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", most)).where("distance >= 0")


def product_name_slips(products: DataFrame, items: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of products whose names differ, but by at most ``most`` characters, with the lines of each.

    Case and blanks don't count as differences between names. The name on fewer lines is the likelier slip.
    """
    named = products.where("product IS NOT NULL").select("product_id", "product", comparable(F.col("product")).alias("name"))
    similar = similar_names(named, most)
    similar = similar.union(similar.select("b", "a", "distance")).union(named.select("name", F.col("name").alias("b"), F.lit(0)).distinct())
    lines = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    counted = named.join(lines, "product_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))

    def side(end: str) -> DataFrame:
        return counted.select(F.col("product_id").alias(f"product_{end}"), F.col("product").alias(f"name_{end}"), F.col("name").alias(end), F.col("lines").alias(f"lines_{end}"))

    return (side("a").join(similar, "a").join(side("b"), "b").where("product_a < product_b AND name_a <> name_b")
            .select("product_a", "product_b", "name_a", "name_b", "distance", "lines_a", "lines_b"))
