"""The operators over the tables of a folder: ``(spark, root) -> DataFrame``, whole tables each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.llm.html_text import with_main_text
from salesledger.llm.identifiers import identifier_report
from salesledger.llm.labelled_pages import default_model
from salesledger.llm.merkle import edit_report
from salesledger.llm.ngram_rules import apply_rules
from salesledger.llm.packing import pack_documents
from salesledger.llm.quality_classifier import quality_report
from salesledger.llm.secret_scan import secret_report
from salesledger.llm.sentencepiece_codec import encoding_report, read_model
from salesledger.llm.simhash import near_duplicate_groups
from salesledger.llm.source_divergence import source_divergence
from salesledger.llm.spelling_variants import spelling_report
from salesledger.llm.substring_dedup import passage_report
from salesledger.llm.warc import archive_report
from salesledger.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Personal identifiers in every document, counted by kind and with their places."""
    return identifier_report(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the good labels."""
    return quality_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of an earlier one, and a digest of the rest."""
    return passage_report(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place in a training sequence of 2048 tokens for every piece of every document."""
    return pack_documents(_table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict for every document, trusted text being what ``labels`` calls good."""
    return apply_rules(_table(spark, root, "documents"), _table(spark, root, "labels").where("quality = 1"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return edit_report(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder, as read back from them."""
    return archive_report(_table(spark, root, "pages"), run_dir(spark, "warc"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return with_main_text(_table(spark, root, "pages"), default_model())


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and a digest of what they decode to."""
    return encoding_report(_table(spark, root, "documents"), read_model())


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, counted by kind and with their places."""
    return secret_report(_table(spark, root, "documents"))


def word_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Each longer word of all documents, typing errors added, with the common word it is a slip of."""
    return spelling_report(_table(spark, root, "documents"))


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How each source's vocabulary differs from the others of its language, and its marking terms."""
    return source_divergence(_table(spark, root, "documents"))
