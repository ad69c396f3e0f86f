"""Conversations from reply trees, formatted for training chat models.

Messages name the message they reply to. Self-joins double the reach of every
message's link to its ancestors until all reach a root; along the way they add
up scores and depths, and the links of each doubling are kept. Leaves are then
ranked by the mean score of their branch, and the chosen leaves' paths are listed
by following the kept links, in as many joins as a path's length has binary
digits.

Each path becomes one text. Turns are marked as in ``<|im_start|>role``, a line
break, the text, ``<|im_end|>`` and a line break. Control strings inside texts are escaped by a
backslash after their first character, and one more where backslashes follow
already, so that ``unescape`` restores every text.

Everything is built from Spark expressions.

Defined results for odd input:

- a null text or role is formatted like an empty one;
- messages whose parent is missing are roots; those in a circle of replies reach
  no root and are left out;
- equally scored branches rank by their leaf's id;
- a repeated conversation and message id must not occur (``turn_messages``
  gives each row its own); an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
# Strings that mark structure for the tokenizers of common chat models.
CONTROL = r"\|im_start\||\|im_end\||\|endoftext\||/?s>|/?INST\]|/?SYS>>"
ESCAPABLE = rf"([<\[]|<<)(\\*)({CONTROL})"
ESCAPED = rf"([<\[]|<<)\\(\\*)({CONTROL})"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` restores it."""
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _from_one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def turn_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees of one branch: each turn replies to the one before.

    ``conv_id``, ``turn``, ``role`` and ``text`` become ``tree``, ``id``,
    ``parent``, ``role``, ``text`` and ``score``. Rows without a turn come first;
    rows that share a turn follow each other by role and text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), "turn", "role", "text"
    ).select(
        "tree", at.alias("id"), F.when(at > 1, at - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def _links(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestor links by doubling reach, and each message's depth and total score.

    Messages that have reached their root take no part in later joins, so a few
    deep trees don't make the others' messages go round again.
    """
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    columns = ["tree", "id", "up", "depth", "total"]
    reach = stored(
        messages.select("tree", "id", "parent", "score")
        .join(known, ["tree", "parent"], "left")
        .select(
            "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"),
            F.lit(1).cast("long").alias("depth"), F.coalesce("score", F.lit(0.0)).alias("total"),
        ),
        "replies",
    )
    rooted, climbing = reach.where("up IS NULL"), reach.where("up IS NOT NULL")
    links, size = [], messages.count()
    while climbing.limit(1).count() and 2 ** len(links) <= size:
        links.append(climbing.select("tree", "id", "up"))
        above = rooted.unionByName(climbing).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"),
            F.col("depth").alias("more"), F.col("total").alias("added"),
        )
        reach = stored(
            climbing.join(above, ["tree", "up"]).select(
                "tree", "id", F.col("next").alias("up"),
                (F.col("depth") + F.col("more")).alias("depth"), (F.col("total") + F.col("added")).alias("total"),
            ),
            "replies",
        )
        rooted = rooted.unionByName(reach.where("up IS NULL").select(*columns))
        climbing = reach.where("up IS NOT NULL")
    return links, rooted


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best ``per_tree`` root-to-leaf paths of every tree, a row per message.

    ``tree``, ``leaf`` (the path's last message), ``rank`` from 1, ``above`` (how
    far above the leaf a message stands) and its ``id``.
    """
    links, rooted = _links(messages)
    answered = messages.select("tree", F.col("parent").alias("id")).distinct()
    leaves = rooted.join(answered, ["tree", "id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "id"))
    chosen = leaves.select("tree", F.col("id").alias("leaf"), rank.alias("rank")).where(F.col("rank") <= per_tree)
    path = chosen.select("tree", "leaf", "rank", F.lit(0).cast("long").alias("above"), F.col("leaf").alias("id"))
    for power, link in enumerate(links):
        higher = path.join(link, ["tree", "id"]).select(
            "tree", "leaf", "rank", (F.col("above") + 2**power).alias("above"), F.col("up").alias("id")
        )
        path = stored(path.unionByName(higher), "paths")
    return path


def format_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``rank``, ``segments`` and ``formatted``.

    ``formatted`` joins the texts of ``segments``; those with ``learned`` true,
    the assistant's texts, are what a model is trained to produce.
    """
    messages = stored(messages, "messages")
    turns = branches(messages, per_tree).join(messages.select("tree", "id", "role", "text"), ["tree", "id"])
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = turns.groupBy("tree", "leaf", "rank").agg(
        F.sort_array(
            F.collect_list(
                F.struct((-F.col("above")).alias("at"), escape(_one_line(role)).alias("role"), escape(text).alias("text"))
            )
        ).alias("turns")
    )

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda turn: F.array(
                segment(F.concat(F.lit(START), turn["role"], F.lit("\n")), F.lit(False)),
                segment(turn["text"], turn["role"] == LEARNED_ROLE),
                segment(F.lit(END + "\n"), F.lit(False)),
            ),
        )
    )
    return ordered.select("tree", "leaf", "rank", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")
    return F.transform(
        marked,
        lambda part: F.struct(
            _from_one_line(unescape(F.substring_index(part, "\n", 1))).alias("role"),
            unescape(
                F.substr(
                    part,
                    F.length(F.substring_index(part, "\n", 1)) + 2,
                    F.length(part) - F.length(F.substring_index(part, "\n", 1)) - (len(END) + 2),
                )
            ).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text that a model is trained to produce, in order."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
