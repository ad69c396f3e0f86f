"""The corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from helpers import documents, prose, with_odd_columns

from shelfspark.llm.storage import stored


def test_stages_pass_documents_on(spark):
    good = [(i, prose(i, 120), "aa", "s") for i in range(12)]
    rows = [*good, (20, good[0][1], "aa", None), (21, "too short", "aa", "s"), (22, None, None, None), (None, prose(77, 90), None, "s"), good[1]]
    docs = with_odd_columns(documents(spark, rows))
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "test")
        assert docs.columns == columns
        left.append(docs.count())
    assert left == [15, 15, 13, 13]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {row["doc_id"] for row in packed.collect()} == {*range(12), None}


def test_no_documents(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "test")
    assert docs.count() == 0
