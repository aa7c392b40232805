"""Writing and reading back tables, and the guard against writing over inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OverlappingPathError(ValueError):
    """An output location equals, contains or lies inside an input location."""


def _qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``: file system, absolute folder, no ``..`` or double slashes."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    home = hadoop.FileSystem.get(conf).getWorkingDirectory()
    uri = hadoop.Path(path).makeQualified(hadoop.FileSystem.getDefaultUri(conf), home).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}"


def _nested(a: str, b: str) -> bool:
    """True when the full address ``a`` equals ``b`` or one lies inside the other."""
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def refuse_overlaps(spark: SparkSession, inputs: list[str], outputs: list[str]) -> None:
    """Raise before anything is written if an output and an input overlap.

    Overwriting a folder that holds inputs still to be read deletes them first; a parent
    folder of an input is refused for the same reason. Paths are compared as the session's
    file systems resolve them, so another spelling of the same place is the same place.
    """
    full = {path: _qualified(spark, path) for path in [*inputs, *outputs]}
    for out in outputs:
        for src in inputs:
            if _nested(full[out], full[src]):
                raise OverlappingPathError(f"output {out!r} overlaps input {src!r}")
    for i, a in enumerate(outputs):
        for b in outputs[i + 1:]:
            if _nested(full[a], full[b]):
                raise OverlappingPathError(f"outputs {a!r} and {b!r} overlap")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; ``mode='errorifexists'`` refuses an existing location."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_only(df: DataFrame, path: str) -> None:
    """Write to a new location; fail, naming it, if it already holds data.

    Spark checks the location before any task starts, so a refused write leaves the
    existing files untouched. There is no retry in another mode.
    """
    write_table(df, path, mode="errorifexists")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema and column order.

    Partition columns come back last and would have their types inferred from folder
    names; the declared schema fixes both.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def row_counts(spark: SparkSession, paths: dict[str, str]) -> dict[str, int]:
    """The number of rows stored at each path, from the Parquet footers, in one job."""
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows")) for name, path in paths.items()]
    return {r.name: r.rows for r in reduce(DataFrame.union, counts).collect()}


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as the JVM's objects."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target, store = hadoop_path(spark, path)
    return store.exists(target)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table as read back, with
    ``df``'s own column order and types."""
    write_table(df, path, partition_by=partition_by)
    return read_back(df.sparkSession, path, df.schema)
