"""Language identification as a mixture of languages per document.

Byte trigrams of lower-cased text are counted against a fixed set: the most
frequent ones of each language. From labelled documents each language gets a
smoothed distribution over that set. A document is then modelled as drawn from a mixture of them:
expectation-maximisation estimates the proportions, once for each number of
languages, and the set with the best likelihood less a penalty per language
(half the logarithm of the trigram count, as in the Bayesian information
criterion) is chosen. The language with the largest share is the prediction.

Defined results for odd input:

- a null text or one without a letter is ``und`` with score 0, as is every text
  if no labelled document exists;
- a text with letters but without any known trigram has equal shares of all languages;
- rows without a language label are not learned from;
- equal shares go to the language first in alphabetical order;
- repeated rows are returned as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored
from shelfspark.llm.workers import ship_package

UNDETERMINED = "und"
# About this many documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
# Trigrams that each language adds to the model: its own most frequent ones.
TRIGRAMS = 512
STEPS = 12
# Texts whose trigram counts are held together, to bound memory.
TEXTS_AT_ONCE = 256
SMOOTHING = 0.5

LANGUAGE_COLUMNS = "lang_pred string, score double, languages array<string>, shares array<double>"


class LanguageModel(NamedTuple):
    """Trigram distributions: ``likelihoods`` has a row per language, a column per code."""

    languages: list[str]
    codes: np.ndarray
    likelihoods: np.ndarray

    def columns(self) -> np.ndarray:
        """The column of every possible trigram; one past the last for unknown ones."""
        found = np.full(1 << 24, len(self.codes), dtype=np.min_scalar_type(len(self.codes)))
        found[self.codes] = np.arange(len(self.codes))
        return found


def _trigram_codes(text: str) -> np.ndarray:
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    return data[:-2] << 16 | data[1:-1] << 8 | data[2:]


def _count_codes(rows):
    """Trigram counts per language of each batch of labelled texts."""
    for batch in rows:
        for language, texts in batch.dropna().groupby("lang")["text"]:
            codes, counts = np.unique(_trigram_codes("  ".join(texts)), return_counts=True)
            yield pd.DataFrame({"lang": language, "code": codes.astype(np.int64), "n": counts})


def sample_bound(documents: int) -> int:
    """Of ``documents`` evenly spread signed 64-bit hashes, about TRAINING_DOCUMENTS are at most this."""
    return min(2**63 - 1, 2**64 * TRAINING_DOCUMENTS // max(1, documents) - 2**63)


def train(docs: DataFrame) -> LanguageModel:
    """A model of the non-null ``lang`` labels of ``docs``.

    A documented bound applies to training only: about TRAINING_DOCUMENTS
    documents are read, so the trigram counts fit the driver at any size.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # Documents without an id are chosen by their text.
    chosen = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))) <= sample_bound(labelled.count())
    counted = (
        labelled.where(chosen)
        .select("lang", "text")
        .mapInPandas(_count_codes, "lang string, code long, n long")
        .groupBy("code", "lang")
        .agg(F.sum("n").alias("n"))
    )
    counted = stored(counted, "trigrams")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    frequent = counted.withColumn("rank", rank).where(F.col("rank") <= TRIGRAMS).select("code").distinct()
    table = counted.join(frequent, "code").select("code", "lang", "n").toPandas()
    counts = table.pivot_table(index="lang", columns="code", values="n", fill_value=0).sort_index()
    smoothed = counts.to_numpy(dtype=float) + SMOOTHING
    codes = counts.columns.to_numpy(dtype=np.int64)
    return LanguageModel(list(counts.index), codes, smoothed / smoothed.sum(axis=1, keepdims=True))


def _mixture(counts: np.ndarray, likelihoods: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each row of ``counts`` and their log-likelihood."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        shares = shares * ((counts / (shares @ likelihoods)) @ likelihoods.T) / total
    return shares, (counts * np.log(shares @ likelihoods)).sum(axis=1)


def language_shares(counts: np.ndarray, likelihoods: np.ndarray) -> np.ndarray:
    """Shares of the language set with the best penalised likelihood, for each row."""
    languages = len(likelihoods)
    shares, fit = _mixture(counts, likelihoods, np.ones((len(counts), languages)))
    penalty = np.log(counts.sum(axis=1)) / 2
    best, best_fit = shares, fit - penalty * languages
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    for size in range(languages - 1, 0, -1):
        shares, fit = _mixture(counts, likelihoods, (rank < size).astype(float))
        better = fit - penalty * size > best_fit
        best = np.where(better[:, None], shares, best)
        best_fit = np.where(better, fit - penalty * size, best_fit)
    return best


def _trigram_counts(texts: list[str], columns: np.ndarray, known: int) -> np.ndarray:
    """How often each known trigram is in each text."""
    return np.stack(
        [
            np.bincount(columns[_trigram_codes(text)], minlength=known + 1)[:known]
            for text in texts
        ]
    ).astype(float)


def identify(texts: pd.Series, model: LanguageModel, columns: np.ndarray) -> pd.DataFrame:
    """Prediction, score, and the chosen languages with their shares, for each text."""
    found = [(UNDETERMINED, 0.0, [], [])] * len(texts)
    readable = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
    for start in range(0, len(readable) if model.languages else 0, TEXTS_AT_ONCE):
        rows = readable[start : start + TEXTS_AT_ONCE]
        counts = _trigram_counts([texts.iloc[i] for i in rows], columns, len(model.codes))
        some = counts.sum(axis=1) > 0
        found_shares = np.full((len(rows), len(model.languages)), 1 / len(model.languages))
        if some.any():
            found_shares[some] = language_shares(counts[some], model.likelihoods)
        for i, shares in zip(rows, found_shares):
            order = [k for k in np.argsort(-shares, kind="stable") if shares[k] > 0]
            names = [model.languages[k] for k in order]
            found[i] = (names[0], float(min(1.0, shares[order[0]])), names, shares[order].tolist())
    return pd.DataFrame(found, columns=["lang_pred", "score", "languages", "shares"])


def _language(docs: DataFrame, model: LanguageModel) -> Column:
    """The struct of LANGUAGE_COLUMNS for the ``text`` of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(LANGUAGE_COLUMNS)
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = shared.value.columns()
        for texts in batches:
            yield identify(texts, shared.value, columns)

    return language("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the struct column ``language`` (see LANGUAGE_COLUMNS) from ``text`` alone."""
    return docs.withColumn("language", _language(docs, model))


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents of which one language makes up at least ``min_score``, with all their columns."""
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    identified = docs.select(whole.alias("document"), _language(docs, model).alias("found"))
    kept = identified.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= min_score))
    return kept.select("document.*")
