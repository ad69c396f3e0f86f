"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` over what the stage before
it kept. All but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.language import keep_identified, train
from shelfspark.llm.near_duplicates import one_per_component
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.quality_rules import apply_quality_rules
from shelfspark.llm.storage import stored
from shelfspark.llm.substrings import remove_repeats
from shelfspark.sources.tables import read_table


def _with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where it is a column, as the changed texts have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return _with_size(apply_quality_rules(docs))


def language_identification(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a main language, learned from the documents' own labels."""
    return keep_identified(docs, train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_component(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has; every document stays."""
    return _with_size(remove_repeats(docs, removed=None))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; each one's result is stored."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
