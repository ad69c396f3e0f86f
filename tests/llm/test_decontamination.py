"""Benchmark passages in documents, against a comparison of all word runs."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from helpers import documents, prose, with_odd_columns

from shelfspark.llm.decontamination import benchmark_overlap, without_benchmark
from shelfspark.llm.jobs import benchmark_leaks


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def compared(text, items):
    """Words, hit words and items of one text, by looking for every run of every item."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        listed = words(item)
        size = min(10, len(listed))
        runs = {tuple(listed[i : i + size]) for i in range(len(listed) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at : at + size]) in runs:
                hit.update(range(at, at + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, words string")


def rows_of(overlap):
    return [(r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in overlap.collect()]


def test_random_word_runs(spark):
    rng = random.Random(3)

    def text(size):
        # Three words only, so that runs repeat and overlap everywhere.
        return " ".join(rng.choice(["Ab", "cd", "é"]) for _ in range(size))

    items = [(i, text(size), "") for i, size in enumerate([1, 4, 9, 10, 12, 25])]
    items = [*items, (6, None, ""), (7, " -- ", ""), (None, "cd " * 11, ""), (3, items[3][1], "")]
    shared = items[5][1].split()
    docs = [(i, text(rng.randrange(1, 60))) for i in range(40)]
    docs += [(50, " ".join(["x", *shared[3:14], "y", *shared[5:14]])), (51, None), (52, ""), (None, items[4][1]), (0, docs[0][1])]
    for chosen in (items, items[3:]):
        found = benchmark_overlap(with_odd_columns(documents(spark, docs)), benchmark(spark, chosen))
        expected = [(doc_id, *compared(own, [item[:2] for item in chosen])) for doc_id, own in docs]
        assert sorted(rows_of(found), key=str) == sorted(expected, key=str)


def test_leaking_documents_go(spark):
    item = prose(1, 30)
    docs = [(1, prose(2, 40)), (2, prose(3, 20) + " " + item), (3, " ".join(item.split()[:9])), (None, None), (2, "a")]
    kept = without_benchmark(with_odd_columns(documents(spark, docs)), benchmark(spark, [(1, item, "")]))
    assert sorted([(r["doc_id"], r["text"]) for r in kept.collect()], key=str) == sorted([docs[0], *docs[2:]], key=str)


def test_empty_tables_and_a_long_text(spark):
    items = benchmark(spark, [(1, prose(1, 30), "")])
    assert benchmark_overlap(documents(spark, []), items).count() == 0
    long = documents(spark, [(1, prose(5, 60_000) + " " + prose(1, 30))])
    assert rows_of(benchmark_overlap(long, items))[0][1:4] == (60_030, 30, 1)
    assert rows_of(benchmark_overlap(long, benchmark(spark, [])))[0][1:4] == (60_030, 0, 0)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_given_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    items = [tuple(r) for r in spark.read.parquet(f"{path}/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    found = benchmark_leaks(spark, path)
    assert sorted(rows_of(found)) == sorted((r["doc_id"], *compared(r["text"], items)) for r in docs)
