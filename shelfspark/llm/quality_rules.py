"""Quality rules for documents: text statistics and lines that a host repeats.

Base rules reject texts that are short or repeat themselves. The cross-document
rule finds boilerplate: lines are normalised and hashed, and a line that more
than a limit of a host's documents hold is removed from them. A document of
which too little is left is rejected.

Copies of one document hold the same lines without these being boilerplate. They
are told from pages of one template by what they say besides the frequent lines:
pages say something of their own, copies nothing but a frequent line with some
words changed. Documents that consist mostly of frequent lines are compared by
that, and those that agree count as one; the copies are left to deduplication.

Everything is built from Spark expressions.

Defined results for odd input:

- a null, empty or blank text has no words and fails the base rules;
- documents without a source share one host;
- rows that repeat id and text are judged alike and all returned;
- an empty table gives an empty result; other columns are passed through by
  ``apply_quality_rules`` and not read by ``quality_report``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.simhash import shingles, words
from shelfspark.llm.storage import stored

MIN_WORDS = 50
# Largest share of words in repeated three-word windows, in percent.
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = r"[#*$%&|<>]"
# A line in more of a host's documents than this is boilerplate.
MAX_LINE_DOCUMENTS = 20
# Documents with a smaller share of frequent lines are counted one by one.
MOSTLY_FREQUENT = 0.5
# A line with at least this share of its word pairs in frequent lines is a changed one.
CHANGED_SHARE = 0.5
# Documents keep at least this share of their characters, or are rejected.
MIN_SHARE_LEFT = 0.2

STATISTICS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
]
NO_ID = -(2**63)
KEY = ["_id", "_text_hash"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _normalised(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(" \t\x0b\x0c\r")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the base rules use, and ``base_failed``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``. The text is split once; windows are
    sorted only in texts where one repeats.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns]
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *columns,
        words(text).alias("_words"),
        F.transform(
            F.filter(_lines(text), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""), lambda line: F.xxhash64(line)
        ).alias("_line_hashes"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW_WORDS - 1), F.lit(0))),
        lambda word, at: F.xxhash64(word, *[F.get("_words", at + i) for i in range(1, WINDOW_WORDS)]),
    )
    counted = split.select(
        *columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_line_hashes") - F.size(F.array_distinct("_line_hashes"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    by_window = F.array_sort(F.transform("_windows", lambda window, at: F.struct(window.alias("w"), at.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = counted.withColumn("_windows", F.when(repeats, by_window))
    repeated = F.filter(
        "_windows",
        lambda x, i: F.coalesce(x["w"] == F.get("_windows", i - 1)["w"], F.lit(False))
        | F.coalesce(x["w"] == F.get("_windows", i + 1)["w"], F.lit(False)),
    )
    starts = ordered.withColumn("_windows", F.array_sort(F.transform(repeated, lambda x: x["at"])))
    # Each repeated window adds the words up to the next one's start.
    covered = F.aggregate(
        F.transform(
            "_windows",
            lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_windows", i + 1) - at, F.lit(WINDOW_WORDS))),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).select(
        *columns,
        *STATISTICS[:-1],
        (
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
    )


def _key() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
        F.xxhash64("text").alias("_text_hash"),
    ]


def _host() -> Column:
    return F.coalesce("source", F.lit("")).alias("_host")


def _document_lines(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: its document and that one's size, its host, place, hash, text and length."""
    lines = docs.select(
        *_key(), _host(), F.length("text").alias("size"),
        F.posexplode(F.transform(_lines(F.col("text")), _normalised)).alias("at", "l"),
    )
    return lines.where("l != ''").select(
        *KEY, "_host", "size", "at", F.xxhash64("l").alias("line"), "l", F.length("l").alias("chars")
    )


def _word_pairs(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``pair``, the hash of two neighbouring words, or of the only word, of each line ``l``."""
    return shingles(lines, keys, words(F.col("l")), 2).select(*keys, F.xxhash64("term").alias("pair"))


def _own_content(docs: DataFrame, places: DataFrame, frequent: DataFrame) -> DataFrame:
    """``content`` of each text that is mostly frequent lines: equal if they say the same besides.

    Lines that resemble a frequent line of the host are left out; ``content`` is 0 if
    none other is left.
    """
    text, line = ["_text_hash", "_host"], ["_host", "line"]
    mostly = stored(
        places.groupBy(*KEY, "_host", "size")
        .agg(F.sum("chars").alias("chars"))
        .where(F.col("chars") >= MOSTLY_FREQUENT * F.col("size"))
        .select(*text)
        .distinct(),
        "mostly-frequent",
    )
    known = _word_pairs(places.groupBy(*line).agg(F.first("l").alias("l")), ["_host"]).distinct()
    known = stored(known.withColumn("known", F.lit(1)), "frequent-pairs")
    lines = _document_lines(docs).join(mostly, text, "left_semi").join(frequent, line, "left_anti")
    own = lines.select(*text, "line", "l").dropDuplicates([*text, "line"])
    pairs = _word_pairs(own, [*text, "line"]).join(known, ["_host", "pair"], "left")
    said = (
        pairs.groupBy(*text, "line")
        .agg((F.count("known") < CHANGED_SHARE * F.count("*")).alias("own"))
        .where("own")
        .groupBy(*text)
        .agg(F.bit_xor("line").alias("content"))
    )
    return mostly.join(said, text, "left").select(*text, F.coalesce("content", F.lit(0).cast("long")).alias("content"))


def _boilerplate(docs: DataFrame, max_documents: int) -> DataFrame:
    """The places of boilerplate: rows of ``_document_lines`` whose line is above the limit.

    Tables of frequent lines are stored, so that Spark knows their size: it sends small
    ones to all tasks and otherwise can split a very common line over several.
    """
    line = ["_host", "line"]
    lines = _document_lines(docs)
    # Only lines that stand often enough can be held by enough documents.
    often = lines.groupBy(*line).agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    places = stored(lines.join(stored(often.select(*line), "often"), line), "lines")
    many = (
        places.select(*line, "_text_hash").distinct().groupBy(*line).agg(F.count("*").alias("n"))
    ).where(F.col("n") > max_documents)
    many = stored(many.select(*line), "frequent")
    places = places.join(many, line)
    content = stored(_own_content(docs, places, many), "content")
    frequent = (
        places.select(*line, "_text_hash")
        .distinct()
        .join(content, ["_text_hash", "_host"], "left")
        .select(*line, F.coalesce("content", "_text_hash").alias("content"))
        .distinct()
        .groupBy(*line)
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents)
    )
    return places.join(stored(frequent.select(*line), "boilerplate"), line)


def _removed(docs: DataFrame, max_documents: int) -> DataFrame:
    """For each document with boilerplate: its lines to remove and their characters."""
    return (
        _boilerplate(docs, max_documents)
        .groupBy(*KEY, "_host", "at")
        .agg(F.max("chars").alias("chars"))
        .groupBy(*KEY, "_host")
        .agg(F.sum("chars").alias("removed_chars"), F.sort_array(F.collect_set("at")).alias("removed_lines"))
    )


def _judged(docs: DataFrame, max_documents: int) -> DataFrame:
    """The statistics and verdict of every row, and its lines to remove."""
    used = docs.select("doc_id", "text", "source")
    rated = text_statistics(used).select(
        "doc_id", *_key(), _host(), F.length("text").alias("_chars"), *STATISTICS
    )
    left = F.col("_chars") - F.coalesce("removed_chars", F.lit(0))
    return rated.join(_removed(used, max_documents), [*KEY, "_host"], "left").withColumn(
        "kept", ~F.col("base_failed") & (left >= MIN_SHARE_LEFT * F.col("_chars"))
    )


def quality_report(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed`` and the verdict ``kept`` of every document.

    ``removed_chars`` counts the characters of its boilerplate lines.
    """
    removed = F.coalesce("removed_chars", F.lit(0)).cast("long").alias("removed_chars")
    return _judged(docs, max_documents).select("doc_id", *STATISTICS, "kept", removed)


def apply_quality_rules(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """The documents that the rules keep, without their boilerplate lines.

    Verdicts are stored before texts are joined to them, so that the statistics
    are computed once and on narrow rows.
    """
    verdicts = stored(
        _judged(docs, max_documents).select(*KEY, "_host", "kept", "removed_lines"), "quality"
    )
    kept = verdicts.where("kept").groupBy(*KEY, "_host").agg(F.first("removed_lines").alias("removed_lines"))
    text = F.col("document.text")
    left = F.filter(_lines(text), lambda _, at: ~F.array_contains("removed_lines", at))
    cleaned = F.when(F.col("removed_lines").isNull(), text).otherwise(F.array_join(left, "\n"))
    # The document's own columns may have any name.
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    return (
        docs.select(whole, *_key(), _host())
        .join(kept, [*KEY, "_host"])
        .select(*[cleaned.alias(name) if name == "text" else F.col(f"document.`{name}`") for name in docs.columns])
    )
