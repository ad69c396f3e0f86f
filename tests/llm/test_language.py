"""Language identification: held-out accuracy, mixtures and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import documents, prose, with_odd_columns
from pyspark.sql import functions as F

from shelfspark.llm import language
from shelfspark.llm.jobs import document_languages
from shelfspark.llm.language import identify_languages, keep_identified, sample_bound, train


def test_held_out_documents(spark, mid_dir):
    found = document_languages(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang", "text")
    judged = found.join(labels, "doc_id").where("held_out AND lang IS NOT NULL AND text IS NOT NULL").collect()
    assert found.count() == labels.count()
    assert sum(row["lang"] == row["lang_pred"] for row in judged) >= 0.98 * len(judged) > 0


def test_mixtures_and_odd_texts(spark):
    rows = [(i, prose(i, 60, lang), lang, None) for i in range(40) for lang in ("aa", "bb")]
    model = train(documents(spark, [*rows, (99, "x", None, None), (98, None, "aa", None)]))
    mixed = f"{prose(90, 200, 'aa')} {prose(91, 100, 'bb')}"
    texts = [prose(80, 50, "bb"), mixed, None, "", "12 !?", "fi", "Ωμέγα", prose(81, 60_000, "aa")]
    found = {
        r["doc_id"]: r["language"]
        for r in identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    }
    assert [found[i]["lang_pred"] for i in range(8)] == ["bb", "aa", "und", "und", "und", "aa", "aa", "aa"]
    assert found[0]["languages"] == ["bb"] and found[1]["languages"] == ["aa", "bb"]
    assert abs(found[1]["shares"][1] - 1 / 3) < 0.1
    assert found[2]["score"] == 0 and found[6]["score"] == 0.5


def test_any_column_passes_the_filter(spark):
    rows = [(i, prose(i, 60, lang), lang, None) for i in range(9) for lang in ("aa", "bb")]
    docs = with_odd_columns(documents(spark, [*rows, (50, "1")])).withColumns(
        {name: F.lit("own") for name in ("language", "document", "found")}
    )
    kept = keep_identified(docs, train(docs))
    assert kept.columns == docs.columns and kept.count() == len(rows)
    assert kept.select("language", "document", "found").distinct().collect() == [("own", "own", "own")]


def test_a_rare_language_has_trigrams_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(language, "TRIGRAMS", 20)
    rows = [(i, prose(i, 300, "aa"), "aa", None) for i in range(60)] + [(99, prose(99, 60, "bb"), "bb", None)]
    model = train(documents(spark, rows))
    found = identify_languages(documents(spark, [(1, prose(7, 60, "bb"))]), model).first()["language"]
    assert found["lang_pred"] == "bb" and found["score"] > 0.9


@pytest.mark.parametrize("documents", [0, 1, 8_000, 10**6, 10**11, 10**15])
def test_the_sample_stays_the_same_size(documents):
    expected = documents * (sample_bound(documents) + 2**63 + 1) / 2**64
    assert expected == pytest.approx(min(documents, language.TRAINING_DOCUMENTS), rel=0.01)


def test_shares_equal_a_plain_expectation_maximisation():
    rng = np.random.default_rng(4)
    likelihoods = rng.dirichlet(np.ones(30), size=3)
    counts = np.stack([rng.multinomial(400, mix @ likelihoods) for mix in ([1, 0, 0], [0.5, 0.5, 0], [0.2, 0.3, 0.5])])
    found = language.language_shares(counts.astype(float), likelihoods)
    for row, shares in zip(counts, found):
        best = None
        kept = np.flatnonzero(shares)
        mix = np.where(np.isin(np.arange(3), kept), 1 / len(kept), 0)
        for _ in range(language.STEPS):
            parts = [[mix[k] * likelihoods[k][g] for k in range(3)] for g in range(30)]
            best = [sum(row[g] * parts[g][k] / sum(parts[g]) for g in range(30)) / row.sum() for k in range(3)]
            mix = np.array(best)
        assert np.allclose(mix, shares)


def test_without_labels(spark):
    docs = documents(spark, [(1, "some text")])
    assert identify_languages(docs, train(docs)).first()["language"]["lang_pred"] == "und"
    assert identify_languages(documents(spark, []), train(docs)).count() == 0


def test_only_identified_documents_stay(spark):
    labelled = documents(spark, [(i, prose(i, 60, lang), lang) for i in range(20) for lang in ("aa", "bb")])
    docs = with_odd_columns(documents(spark, [(1, prose(1, 40)), (1, prose(1, 40)), (2, "7"), (None, prose(3, 40))]))
    kept = keep_identified(docs, train(labelled))
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "1", "None"]
