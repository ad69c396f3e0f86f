"""Documents that repeat passages of benchmark items, found by winnowing.

A passage is a run of SPAN_WORDS words, or a whole item that has fewer. Of the
hashed word runs in each passage only the smallest is kept as its fingerprint.
Equal passages keep equal fingerprints, so joining the fingerprints of documents
and benchmark misses no shared passage, however it is placed. Each match is then
extended to the passages around it, and these are compared by a digest of their
words. Everything is built from Spark expressions.

Defined results for odd input:

- a null, empty or wordless text has no words, and such an item no passage;
- documents without an id and rows that repeat id and text are all returned, each
  judged by its own text;
- an item without an id marks words but isn't named; repeated items count once;
- an empty table gives an empty result, an empty benchmark no hit; other columns
  are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.simhash import lower_ascii
from shelfspark.llm.storage import stored

SPAN_WORDS = 10
# Everything in ASCII but digits and small letters separates words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEY = ["_id", "_text_hash"]


def benchmark_words(text: Column) -> Column:
    """The words of a text without regard to case, marks or white space."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def _window(span: int) -> tuple[int, int]:
    """Words in a hashed run, and runs in a passage of ``span`` words."""
    run = (span + 1) // 2
    return run, span - run + 1


def fingerprints(texts: DataFrame, keys: list[str], span: int) -> DataFrame:
    """The smallest run hash of each passage: ``keys``, ``at`` (its first word) and ``print``.

    ``texts`` has a column ``words``. Neighbouring passages often keep the same
    run; it is returned once for up to as many passages as there are runs in one.
    """
    run, runs = _window(span)
    hashed = texts.select(
        *keys, F.size("words").alias("_n"), F.transform("words", lambda word: F.xxhash64(word)).alias("_words")
    )
    run_hash = F.transform(
        "_words", lambda word, at: F.xxhash64(word, *[F.get("_words", at + i) for i in range(1, run)])
    )
    # The outer form, since Spark would filter by the others' size and compute the array for that too.
    listed = hashed.select(*keys, "_n", run_hash.alias("_runs")).select(
        *keys, "_n", "_runs", F.posexplode_outer("_runs").alias("at", "_run")
    )

    def smallest(first: int) -> Column:
        among = [F.get("_runs", F.col("at") + first + i) for i in range(runs)]
        return F.least(*among) if runs > 1 else among[0]

    changed = (F.col("at") % runs == 0) | (smallest(0) != smallest(-1))
    return listed.where((F.col("at") <= F.col("_n") - span) & changed).select(*keys, "at", smallest(0).alias("print"))


def _digest(span: Column | int) -> Column:
    return F.md5(F.array_join(F.slice("words", F.col("at") + 1, span), " ").cast("binary"))


def _passages(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each passage's ``span``, ``digest`` and ``item_set``; and the items of each set."""
    starts = F.sequence(F.lit(0), F.size("words") - F.col("span"))
    held = (
        items.select("item_id", "span", "words", F.explode(starts).alias("at"))
        .select("item_id", "span", _digest(F.col("span")).alias("digest"))
        .groupBy("span", "digest")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
        .withColumn("item_set", F.md5(F.array_join("item_ids", ",").cast("binary")))
    )
    held = stored(held, "benchmark-passages")
    return held.select("span", "digest", "item_set"), held.select("item_set", "item_ids").distinct()


def _key() -> list[Column]:
    return [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash")]


def _matches(texts: DataFrame, items: DataFrame, spans: list[int]) -> DataFrame:
    """For each text with matching fingerprints: the passages around them, as spans and places."""
    found = None
    for span in spans:
        known = stored(
            fingerprints(items.where(F.col("span") == span), [], span).select("print").distinct(), "benchmark-prints"
        )
        matched = fingerprints(texts, KEY, span).join(known, "print", "left_semi").select(
            *KEY, F.struct(F.lit(span).alias("span"), "at").alias("match")
        )
        found = matched if found is None else found.union(matched)
    return stored(found.groupBy(*KEY).agg(F.collect_set("match").alias("matches")), "matches")


def _covered(passages: Column) -> Column:
    """How many words passages given as (start, end), in order, cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(total: Column, passage: Column) -> Column:
        new = F.greatest(F.lit(0), passage["end"] - F.greatest(passage["start"], total["end"]))
        return F.struct(F.greatest(total["end"], passage["end"]).alias("end"), (total["words"] + new).alias("words"))

    return F.aggregate(passages, start, add, lambda total: total["words"])


def _named(found: DataFrame, sets: DataFrame) -> DataFrame:
    """``found`` with the distinct items of its ``item_sets``, worked out once per combination."""
    distinct = found.select("item_sets").distinct()
    items = (
        distinct.select("item_sets", F.explode("item_sets").alias("item_set"))
        .join(sets, "item_set")
        .select("item_sets", F.explode("item_ids").alias("item_id"))
        .groupBy("item_sets")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    digests = items.select(
        "item_sets",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
    )
    return found.join(digests, "item_sets", "left").drop("item_sets")


def _overlap(docs: DataFrame, benchmark: DataFrame, span_words: int) -> DataFrame:
    items = benchmark.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = stored(items.withColumn("span", F.least(F.size("words"), F.lit(span_words))), "benchmark-items")
    # At most ``span_words`` different lengths.
    spans = sorted(row["span"] for row in items.select("span").distinct().collect())
    texts = docs.select(*_key(), benchmark_words(F.col("text")).alias("words"))
    sizes = docs.select("doc_id", *_key(), F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words"))
    none = {
        "n_hit": F.lit(0).cast("long"),
        "passages": F.array().cast("array<struct<start int, end int>>"),
        "n_items": F.lit(0).cast("long"),
        "items_sha256": F.sha2(F.lit("").cast("binary"), 256),
    }
    if not spans:
        return sizes.withColumns(none)
    found = _shared(texts, items, spans)
    same = [sizes[name].eqNullSafe(found[name]) for name in KEY]
    return sizes.join(found, same, "left").select(
        sizes["*"], *[F.coalesce(name, value).alias(name) for name, value in none.items()]
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """What every document shares with the benchmark.

    Columns: ``doc_id``; ``n_words``; ``n_hit``, its words inside shared passages;
    ``passages``, these as ``(start, end)`` in words; ``n_items``, the items that
    they come from, and ``items_sha256``, a digest of their ids.
    """
    return _overlap(docs, benchmark, span_words).drop(*KEY)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.0) -> DataFrame:
    """The documents of which at most ``max_share`` of the words stand in benchmark passages."""
    overlap = _overlap(docs, benchmark, SPAN_WORDS)
    leaking = overlap.where(F.col("n_hit") > max_share * F.col("n_words")).select(*KEY).distinct()
    same = [F.col("doc_id").eqNullSafe(leaking["_id"]), F.xxhash64("text") == leaking["_text_hash"]]
    return docs.join(leaking, same, "left_anti")


def _shared(texts: DataFrame, items: DataFrame, spans: list[int]) -> DataFrame:
    """The shared passages and items of each text that has any."""
    known, sets = _passages(items)
    matches = _matches(texts, items, spans)
    runs = F.create_map(*[F.lit(value) for span in spans for value in (span, _window(span)[1])])
    around = F.transform(
        F.filter("matches", lambda m: m["at"] + m["span"] <= F.size("words")),
        lambda m: F.transform(
            F.sequence(m["at"], F.least(m["at"] + runs[m["span"]] - 1, F.size("words") - m["span"])),
            lambda at: F.struct(m["span"].alias("span"), at.alias("at")),
        ),
    )
    same = [texts[name].eqNullSafe(matches[name]) for name in KEY]
    candidates = (
        texts.join(matches, same)
        .select(*[matches[name] for name in KEY], "words", F.explode(F.array_distinct(F.flatten(around))).alias("p"))
        .select(*KEY, "words", "p.span", "p.at")
        .select(*KEY, "span", "at", _digest(F.col("span")).alias("digest"))
    )
    passage = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("span")).alias("end"))
    found = (
        candidates.join(known, ["span", "digest"])
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set(passage)).alias("passages"),
            F.sort_array(F.collect_set("item_set")).alias("item_sets"),
        )
        .withColumn("n_hit", _covered(F.col("passages")))
    )
    return _named(stored(found, "shared-passages"), sets)
