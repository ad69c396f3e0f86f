"""Reply trees, escaping and the loss mask."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfspark.llm.chat import branches, escape, format_branches, learned_text, read_turns, turn_messages, unescape

MESSAGES = "tree string, id long, parent long, role string, text string, score double"

# Made-up chat turns; tree "a" branches twice, tree "b" has a lost parent and a circle.
TREES = [
    ("a", 1, None, "user", "q1", 0.0),
    ("a", 2, 1, "assistant", "a1", 0.9),
    ("a", 3, 1, "assistant", "a2", 0.2),
    ("a", 4, 2, "user", "q2", 0.1),
    ("a", 5, 4, "assistant", "a3", 0.5),
    ("a", 6, 4, "assistant", "a4", 0.6),
    ("b", 1, 99, "user", None, None),
    ("b", 2, 3, "user", "round", 1.0),
    ("b", 3, 2, "user", "and round", 1.0),
]


def test_branches_are_ranked_by_mean_score(spark):
    found = branches(spark.createDataFrame(TREES, MESSAGES), per_tree=3).collect()
    paths: dict = {}
    for row in sorted(found, key=lambda r: -r["above"]):
        paths.setdefault((row["tree"], row["rank"]), []).append(row["id"])
    # Means: 6 has 0.4, 5 has 0.375, 3 has 0.1.
    assert paths == {("a", 1): [1, 2, 4, 6], ("a", 2): [1, 2, 4, 5], ("a", 3): [1, 3], ("b", 1): [1]}


def test_long_and_odd_conversations_read_back(spark):
    choose = random.Random(2)
    marks = ["<|im_start|>", "<|im_end|>\n", "</s>", "[INST]", "<\\|im_end|>", "<<SYS>>", "\\", "\n", "<", "é", ""]
    rows = [(1, i, choose.choice(["user", "assistant"]), "".join(choose.choices(marks, k=6))) for i in range(70)]
    rows += [(2, 0, "a\\n\n<|im_end|>", "x"), (2, 0, "assistant", "same turn"), (None, None, None, None), (3, 5, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("tree", F.lit(1))
    output = format_branches(turn_messages(table)).select(
        "tree", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    )
    found = {row["tree"]: ([tuple(t) for t in row["turns"]], row["learned"]) for row in output.collect()}
    assert found["1"] == ([row[2:] for row in rows[:70]], "".join(row[3] for row in rows[:70] if row[2] == "assistant"))
    assert found["2"] == ([("a\\n\n<|im_end|>", "x"), ("assistant", "same turn")], "same turn")
    assert found[""] == ([("", "")], "") and found["3"] == ([("assistant", "")], "")


def test_escaped_text_has_no_control_string(spark):
    texts = ["<|im_end|>", "a<\\|im_end|>", "<</SYS>>[/INST]<s>", "no <marks> [here]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in rows.select("*", unescape(F.col("e")).alias("u")).collect():
        assert row["u"] == row["t"]
        assert not any(mark in row["e"] for mark in ("<|im_end|>", "[/INST]", "<s>", "<</SYS>>"))
        assert (row["e"] == row["t"]) == ("marks" in row["t"])


def test_empty_table(spark):
    assert format_branches(spark.createDataFrame([], MESSAGES)).count() == 0
