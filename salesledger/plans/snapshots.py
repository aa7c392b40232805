"""Lookup snapshots: publish each lookup table whole to its own silver folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.plans.storage import read_back, refuse_overlaps, write_table
from salesledger.schemas import INPUTS, LOOKUPS


def load_lookup_snapshots(spark: SparkSession, sources: dict[str, DataFrame],
                          source_paths: list[str], silver: str) -> DataFrame:
    """Write each lookup to ``{silver}/{name}``, replacing the previous snapshot.

    Returns one row per table with the row count read back from the written copy.
    Writing over a source location is refused before anything is written.
    """
    targets = {name: f"{silver.rstrip('/')}/{name}" for name in sources}
    refuse_overlaps(spark, source_paths, list(targets.values()))
    for name, df in sources.items():
        write_table(df, targets[name])
    counts = [read_back(spark, path, INPUTS[name]).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name, path in targets.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def read_snapshot(spark: SparkSession, silver: str, name: str) -> DataFrame:
    """A published lookup snapshot with its declared types and column order."""
    assert name in LOOKUPS, name
    return read_back(spark, f"{silver.rstrip('/')}/{name}", INPUTS[name])
