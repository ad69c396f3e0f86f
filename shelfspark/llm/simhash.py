"""Words, shingles and SimHash fingerprints as Spark expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# ASCII white space; every other character belongs to a word.
WORD_BREAK = r"[\x20\x09-\x0D]+"
# The lowest bit of each 32-bit half of a long.
HALVES = 0x0000_0001_0000_0001


def words(text: Column) -> Column:
    """The words of a text in order; null for a null text."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def shingles(texts: DataFrame, keys: list[str], word_list: Column, size: int) -> DataFrame:
    """One row per run of ``size`` words, space-joined, in column ``term``.

    A text with fewer words gives its whole sequence; one without words gives
    a single row with a null term, so that no text is lost.
    """
    listed = texts.select(*keys, word_list.alias("_words")).select(
        *keys, "_words", F.posexplode_outer("_words").alias("_at", "_word")
    )
    starts = listed.where(
        F.col("_at").isNull() | (F.col("_at") == 0) | (F.col("_at") <= F.size("_words") - size)
    )
    following = [F.get("_words", F.col("_at") + i) for i in range(1, size)]
    term = F.concat_ws(" ", "_word", *following) if following else F.col("_word")
    return starts.select(*keys, F.when(F.col("_word").isNotNull(), term).alias("term"))


def vote(terms: DataFrame, keys: list[str], weight: Column | None = None) -> DataFrame:
    """The 64-bit fingerprint of each key's terms.

    Every term's XXH64 hash votes with the term's weight for its set bits and
    against the others; a bit is set where the votes for it prevail. Two bits
    are counted in one long, so the weights of a text must sum to less than
    2**32, which text lengths ensure. Null terms have no vote, and a key with
    no other terms has fingerprint 0.
    """
    weight = F.lit(1).cast("long") if weight is None else weight.cast("long")
    hashed = terms.select(
        *keys,
        F.when(F.col("term").isNull(), F.lit(0).cast("long")).otherwise(weight).alias("_weight"),
        F.xxhash64("term").alias("_hash"),
    )
    ballots = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(HALVES)) * F.col("_weight")).alias(f"_{i}")
        for i in range(BITS // 2)
    ]
    counted = hashed.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *ballots)
    fingerprint = F.lit(0).cast("long")
    for i in range(BITS // 2):
        for bit, votes in (
            (i, F.col(f"_{i}").bitwiseAND(F.lit(0xFFFF_FFFF))),
            (i + BITS // 2, F.shiftrightunsigned(f"_{i}", 32)),
        ):
            prevails = (votes * 2 > F.col("_total")).cast("long")
            fingerprint = fingerprint.bitwiseOR(F.shiftleft(prevails, bit))
    return counted.select(*keys, fingerprint.alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def distance(left: Column, right: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))
