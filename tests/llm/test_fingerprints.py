"""Fingerprints and the block-table search against brute force."""

from __future__ import annotations

import itertools

from helpers import documents, prose, with_odd_columns
from pyspark.sql import functions as F

from shelfspark.llm.fingerprints import find_close, fingerprint_texts, likeness


def test_equal_texts_agree_and_similar_ones_mostly(spark):
    base = prose(1, 300)
    texts = [base, base, base.replace(base.split()[5], "zz", 1), prose(2, 300), None, "", "one", prose(3, 20_000)]
    docs = with_odd_columns(documents(spark, list(enumerate(texts))))
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprint_texts(docs, ["doc_id"]).collect()}
    assert len(prints) == len(texts)
    assert prints[0] == prints[1] and prints[4] == prints[5] == 0 and prints[6] != 0
    pairs = spark.createDataFrame([(prints[0], prints[2]), (prints[0], prints[3])], "a long, b long")
    near, far = (row[0] for row in pairs.select(likeness(F.col("a"), F.col("b"))).collect())
    assert near > 0.9 > 0.8 > far


def test_search_finds_exactly_what_is_close(spark):
    base = [0, -1, 0x0123_4567_89AB_CDEF]
    codes = [code ^ sum(1 << bit for bit in bits) for code in base for bits in [(), (3,), (3, 20), (3, 20, 40), (1, 17, 33, 49), (5, 6, 7, 8)]]
    signed = [code - 2**64 if code >= 2**63 else code for code in codes]
    table = spark.createDataFrame([(code,) for code in [*signed, signed[1]]], "fingerprint long")
    found = {(r["query"], r["fingerprint"]): (r["bits"], r["documents"]) for r in find_close(table, table).collect()}
    apart = {(a, b): ((a ^ b) & (2**64 - 1)).bit_count() for a, b in itertools.product(signed, signed)}
    assert found == {pair: (bits, 1 + (pair[1] == signed[1])) for pair, bits in apart.items() if bits <= 3}


def test_empty_table(spark):
    assert fingerprint_texts(documents(spark, []), ["doc_id"]).count() == 0
