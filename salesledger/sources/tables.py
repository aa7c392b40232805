"""Read the six input tables from a folder of Parquet tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.schemas import INPUTS, OTHER_TABLES


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` as the table's declared columns and types.

    The file's own columns are looked at first: one that is missing stops the job with an
    error that names it, where a declared schema alone would read nulls.
    """
    schema = (INPUTS | OTHER_TABLES)[name]
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), schema)


@dataclass(frozen=True)
class SalesTables:
    """The six inputs of a consolidation: two fact tables and four lookups."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    branches: DataFrame
    states: DataFrame
    countries: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"branch_orders": self.orders, "order_items": self.items, "products": self.products,
                "branches": self.branches, "states": self.states, "countries": self.countries}


def read_tables(spark: SparkSession, root: str) -> SalesTables:
    """All six inputs from one folder, lazily: nothing is scanned until an action runs."""
    return SalesTables(*(read_table(spark, root, name) for name in INPUTS))
