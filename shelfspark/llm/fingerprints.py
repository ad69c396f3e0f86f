"""Document fingerprints and search for close ones.

The terms of a text are its runs of words. Each term's hash votes for or against
every bit with the term's length as weight, since long terms tell more than short ones.
Texts that share most of their terms get fingerprints that agree in most bits.

The search finds all fingerprints within a radius of given ones. Those within
``r`` bits agree exactly on one of ``r + 1`` blocks of bits at least, so each block
has a table keyed by its value, made by moving that block to the front, and a
query meets only what shares a key. Copies share a fingerprint and are counted
once with their number.

Everything is built from Spark expressions.

Defined results for odd input:

- null, empty and blank texts have fingerprint 0;
- rows with equal keys and texts give one row, with the fingerprint of one;
- an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.simhash import BITS, distance, shingles, vote, words

TERM_WORDS = 2
RADIUS = 3


def fingerprint_texts(texts: DataFrame, keys: list[str], term_words: int = TERM_WORDS) -> DataFrame:
    """The ``fingerprint`` of the text of each row, which ``keys`` tell apart from other texts."""
    terms = shingles(texts, keys, words(F.lower("text")), term_words)
    return vote(terms, keys, F.length("term"))


def likeness(left: Column, right: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - distance(left, right) / F.lit(float(BITS))


def _blocks(codes: DataFrame, radius: int) -> DataFrame:
    """A row per block table: ``block``, its bits as ``value``, and the other columns."""
    cuts = [round(BITS * i / (radius + 1)) for i in range(radius + 2)]
    keys = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
        )
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ]
    return codes.select("*", F.explode(F.array(*keys)).alias("key")).select("*", "key.*").drop("key")


def find_close(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All different ``fingerprint`` values within ``radius`` (at least 1) bits of each queried one.

    Returns ``query``, ``fingerprint``, ``bits`` (their distance) and
    ``documents`` (how many rows of ``fingerprints`` have that value).
    """
    asked = _blocks(queries.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "query")
    held = _blocks(fingerprints.groupBy("fingerprint").agg(F.count("*").alias("documents")), radius)
    bits = distance(F.col("query"), F.col("fingerprint"))
    return (
        asked.join(held, ["block", "value"])
        .where(bits <= radius)
        .select("query", "fingerprint", bits.alias("bits"), "documents")
        .distinct()
    )
