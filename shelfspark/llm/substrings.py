"""Removal of passages that repeat within or across documents.

Texts are cut into sentences, each line on its own. Sentences are normalised and
hashed, and the hashes are grouped over the whole corpus. The occurrence in the
document with the smallest id stays, the first one there; the others go if
they stand in a run of repeated sentences of at least MIN_RUN_WORDS words. A
shorter sentence repeats only if it follows the same one as before, so that common
phrases which happen to stand side by side are left alone. What was removed is
returned as spans of the original text.

Defined results for odd input:

- a null text stays null, an empty one empty; a text may become empty;
- documents without an id rank after all others; texts that share an id (or
  have none) rank by a hash of the text;
- rows that repeat id and text are changed alike and all returned;
- a very long text is cut like any other, and its sentences are compared in many tasks;
- an empty table gives an empty result; other columns are passed through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored
from shelfspark.llm.workers import ship_package

def _sentence(ends: str) -> str:
    """A pattern for text up to and with its end marks and white space."""
    return rf"[^{ends}\n]+[{ends} \t\n\x0B\f\r]*|[{ends} \t\n\x0B\f\r]+"


SENTENCE = _sentence(".!?")
# With the end marks of other scripts. It is much slower, so only texts in these are cut by it:
# those with more than one and a half bytes a character.
SENTENCE_OTHER_SCRIPTS = _sentence(".!?。！？｡।؟۔")
MARGIN = " \t\n\x0b\f\r"
MIN_RUN_WORDS = 11

LAST_RANK = 2**63 - 1
KEY = ["_rank", "_text_hash"]
CLEANED = "text string, removed array<struct<start int, length int>>"


def _key() -> list[Column]:
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_RANK)).alias("_rank")
    return [rank, F.xxhash64("text").alias("_text_hash")]


def _sentences(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per sentence that isn't blank: its document, place and digest.

    The digest of a sentence with less than ``min_words`` words covers the one before it too.
    """
    cut = F.when(
        2 * F.octet_length("text") > 3 * F.length("text"), F.regexp_extract_all("text", F.lit(SENTENCE_OTHER_SCRIPTS), F.lit(0))
    ).otherwise(F.regexp_extract_all("text", F.lit(SENTENCE), F.lit(0)))
    placed = F.transform(cut, lambda s, at: F.struct(at.alias("at"), F.lower(F.btrim(s, F.lit(MARGIN))).alias("s")))
    listed = docs.select(*_key(), F.filter(placed, lambda one: one["s"] != "").alias("_all"))
    each = listed.select(*KEY, "_all", F.posexplode_outer("_all").alias("_i", "_one")).where("_one IS NOT NULL")
    s = F.col("_one.s")
    # Scripts without spaces take three bytes a character; two characters count as a word.
    spaces = F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))
    n_words = F.when(F.octet_length(s) > 2 * F.length(s), F.expr("length(_one.s) div 2")).otherwise(spaces + 1)
    unit = F.when(n_words >= min_words, s).otherwise(
        F.concat(F.coalesce(F.get("_all", F.col("_i") - 1)["s"], F.lit("")), F.lit("\n"), s)
    )
    normal = each.select(*KEY, F.col("_one.at").alias("at"), unit.alias("s"))
    # Together 96 bits, so that different sentences hardly ever meet.
    return normal.select(*KEY, "at", F.xxhash64("s").alias("h1"), F.hash("s").alias("h2"))


def repeated_sentences(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """For each document, the places of its sentences that an earlier document has."""
    sentences = _sentences(docs, min_words)
    document = F.struct(*KEY)
    shared = (
        sentences.groupBy("h1", "h2")
        .agg(F.min(document).alias("first"), F.max(document).alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("h1", "h2", "first")
    )
    # Stored, so that Spark can split a very common sentence over several tasks.
    shared = stored(shared, "repeated-sentences")
    return (
        sentences.join(shared, ["h1", "h2"])
        .where(document > F.col("first"))
        .groupBy(*KEY)
        .agg(F.collect_set("at").alias("_repeated"))
    )


def _words(sentence: str) -> int:
    return len(sentence) // 2 if len(sentence.encode()) > 2 * len(sentence) else sentence.count(" ") + 1


def without_repeats(text: str, repeated: set[int], min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its long runs of repeated sentences, and the spans of these."""
    seen: set[str] = set()
    spans: list[tuple[int, int]] = []
    start = words = 0
    before = ""
    other = 2 * len(text.encode()) > 3 * len(text)
    for at, match in enumerate(re.finditer(SENTENCE_OTHER_SCRIPTS if other else SENTENCE, text)):
        normal = match[0].strip(MARGIN).lower()
        size = _words(normal)
        unit = normal if size >= min_words else f"{before}\n{normal}"
        if at in repeated or unit in seen:
            words += size if normal else 0
        elif normal:
            if words >= min_words:
                spans.append((start, match.start() - start))
            start, words = match.end(), 0
        if normal:
            seen.add(unit)
            before = normal
    if words >= min_words:
        spans.append((start, len(text) - start))
    kept, end = [], 0
    for start, length in spans:
        kept.append(text[end:start])
        end = start + length
    return "".join([*kept, text[end:]]), spans


def remove_repeats(docs: DataFrame, min_words: int = MIN_RUN_WORDS, removed: str | None = "removed") -> DataFrame:
    """``docs`` with cleaned texts, and in column ``removed`` the spans cut from each original.

    Without a name for it the column is left out.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(CLEANED)
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            rows = [
                (None, []) if text is None else without_repeats(text, set() if places is None else set(places), min_words)
                for text, places in zip(texts, repeated)
            ]
            yield pd.DataFrame(rows, columns=["text", "removed"])

    # The documents' own columns may have any name.
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    marked = docs.select(whole, *_key()).join(repeated_sentences(docs, min_words), KEY, "left")
    found = marked.select("document", cleaned("document.text", "_repeated").alias("cleaned"))
    return found.select(
        *[F.col("cleaned.text") if name == "text" else F.col(f"document.`{name}`") for name in docs.columns],
        *([F.col("cleaned.removed").alias(removed)] if removed else []),
    )
