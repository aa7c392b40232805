"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is one operator of ``salesledger.llm`` over all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.identifiers import mask_identifiers
from salesledger.llm.packing import pack_documents
from salesledger.llm.quality_classifier import score_documents
from salesledger.llm.simhash import without_near_duplicates
from salesledger.llm.substring_dedup import remove_repeated_passages
from salesledger.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the good labels in ``labels``."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    bad = score_documents(docs, good).where("predicted = 0").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; ``n_chars`` follows the text."""
    cleaned = remove_repeated_passages(docs).withColumn("text", F.when(F.col("n_removed") > 0, F.trim("kept_text")).otherwise(F.col("kept_text")))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[columns.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def hide_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal identifiers masked; ``n_chars`` follows the text."""
    masked = mask_identifiers(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("identifier masking", hide_identifiers),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
