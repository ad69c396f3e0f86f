"""Near-duplicate documents by SimHash of word shingles.

A document's fingerprint is the majority vote of its shingle hashes. Two
documents are linked if their fingerprints differ in few bits, and documents
that links connect form one component.

Fingerprints within ``d`` bits agree exactly on at least one of ``d + 1``
blocks of bits. Each block value is a top node of the index; a node with many
fingerprints is divided again in the same way by its remaining bits, so that no
task gets a large node whole. Below, each task searches its nodes in Gray order
(see ``gray_index``) and returns only a spanning forest of the links.

Defined results for odd input:

- null, empty and blank texts have fingerprint 0 and are linked like any other;
- rows that repeat both id and text give one row; an id with several texts
  gives a row for each;
- a component whose documents all lack an id has a null ``component_id``;
- an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.components import component_roots
from shelfspark.llm.gray_index import forest
from shelfspark.llm.simhash import BITS, as_hex, lower_ascii, shingles, vote, words
from shelfspark.llm.storage import stored
from shelfspark.llm.workers import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Index nodes with more fingerprints than this are divided by further bits.
LARGE_NODE = 20_000
# Rows that a task searches together; a node is never divided by this.
ROWS_AT_ONCE = 200_000


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a long) of every document."""
    keys = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return vote(shingles(texts, keys, words(lower_ascii(F.col("text"))), shingle_words), keys)


def _cuts(width: int, parts: int) -> list[int]:
    return [round(width * i / parts) for i in range(parts + 1)]


def _bits(code: Column, low: int, high: int) -> Column:
    return F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def _nodes(codes: DataFrame, max_distance: int) -> DataFrame:
    """Index nodes (``node``) with their fingerprints, large nodes divided once more."""
    code = F.col("fingerprint")
    cuts = _cuts(BITS, max_distance + 1)
    top = codes.select(
        "fingerprint",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("block"), _bits(code, low, high).alias("value"))
                    for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
                ]
            )
        ).alias("top"),
    ).select("fingerprint", "top.block", "top.value")
    large = (
        top.groupBy("block", "value")
        .count()
        .where(F.col("count") > LARGE_NODE)
        .select("block", "value", F.lit(True).alias("large"))
    )
    sized = top.join(large, ["block", "value"], "left")
    rest = F.lit(None)
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        # The bits outside this block, moved together.
        below = _bits(code, 0, low) if low else F.lit(0).cast("long")
        above = _bits(code, high, BITS) if high < BITS else F.lit(0).cast("long")
        rest = F.when(F.col("block") == i, below.bitwiseOR(F.shiftleft(above, low))).otherwise(rest)
    narrowest = min(high - low for low, high in zip(cuts, cuts[1:]))
    inner = _cuts(BITS - narrowest, max_distance + 1)
    divided = F.array(
        *[
            F.struct(F.lit(i).alias("inner_block"), _bits(F.col("rest"), low, high).alias("inner_value"))
            for i, (low, high) in enumerate(zip(inner, inner[1:]))
        ]
    )
    whole = F.array(
        F.struct(F.lit(-1).alias("inner_block"), F.lit(0).cast("long").alias("inner_value"))
    )
    return (
        sized.withColumn("rest", rest)
        .select("fingerprint", "block", "value", F.explode(F.when(F.col("large"), divided).otherwise(whole)).alias("i"))
        .select("fingerprint", F.struct("block", "value", "i.inner_block", "i.inner_value").alias("node"))
        .select("fingerprint", F.xxhash64("node").alias("node"))
    )


def _search(max_distance: int):
    """Links within each node of a partition sorted by node."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        codes, roots = forest(
            rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy(), max_distance
        )
        return pd.DataFrame({"a": codes.view(np.int64), "b": roots.view(np.int64)})

    def search(batches):
        held, enough = [], ROWS_AT_ONCE
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < enough:
                continue
            rows = pd.concat(held)
            # The last node may go on in the next batch.
            unfinished = rows["node"] == rows["node"].iloc[-1]
            yield links(rows[~unfinished])
            held = [rows[unfinished]]
            enough = ROWS_AT_ONCE + 2 * len(held[0])
        if held:
            yield links(pd.concat(held))

    return search


def near_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fingerprint`` values within the distance."""
    ship_package(codes.sparkSession)
    return (
        _nodes(codes, max_distance)
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInPandas(_search(max_distance), "a long, b long")
    )


def _components(docs: DataFrame, shingle_words: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Document fingerprints, and for each fingerprint the first document of its component."""
    prints = stored(document_fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    codes = prints.groupBy("fingerprint").agg(first.alias("first"))
    roots = component_roots(near_links(prints.select("fingerprint").distinct(), max_distance))
    rooted = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints, rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach.
    """
    prints, firsts = _components(docs, shingle_words, max_distance)
    return prints.join(firsts, "fingerprint").select(
        "doc_id",
        as_hex(F.col("fingerprint")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def one_per_component(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each near-duplicate component.

    The smallest ``doc_id`` stays (a document without an id only where no other
    has one), and one row of it if rows repeat.
    """
    columns = docs.columns
    _, firsts = _components(docs, shingle_words, max_distance)
    no_id = F.lit(-(2**63))
    kept = firsts.select(
        F.coalesce("first.doc_id", no_id).alias("_id"), F.col("first.text_hash").alias("_text")
    ).distinct()
    keyed = docs.select(
        F.coalesce("doc_id", no_id).alias("_id"), F.xxhash64("text").alias("_text"), *[F.col(f"`{c}`") for c in columns]
    )
    return keyed.join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select(
        *[F.col(f"`{c}`") for c in columns]
    )
