"""Corpus jobs over a folder of tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bpe import decode, encode
from shelfspark.llm.decontamination import benchmark_overlap
from shelfspark.llm.language import identify_languages, train
from shelfspark.llm.near_duplicates import near_duplicate_components
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.quality_rules import quality_report
from shelfspark.llm.storage import new_folder
from shelfspark.llm.substrings import remove_repeats
from shelfspark.llm.token_alignment import align_documents
from shelfspark.llm.token_counts import count_tokens
from shelfspark.llm.warc import RECORDS, read_archives, write_archives
from shelfspark.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its component of near duplicates."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict of every document."""
    return quality_report(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels.

    ``held_out`` marks the third that the model has not seen.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "language.*"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as counts and digests.

    Comparing ``decoded_sha256`` with the text's own digest shows whether a
    document survives the round trip.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    encoded = docs.select("doc_id", encode(spark, "text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(spark, "ids"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context length."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        count_tokens(spark, "text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: what each record states."""
    archives = new_folder(spark, "archives")
    written = write_archives(read_table(spark, folder, "pages", ["page_id", "url", "html"]), archives)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    if not written:
        return spark.createDataFrame([], RECORDS).select(*columns)
    return read_archives(spark, archives).select(*columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which items."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    overlap = benchmark_overlap(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]))
    return overlap.drop("passages").withColumn("contaminated", F.col("n_hit") > 0)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document in two vocabularies correspond."""
    return align_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))
