"""Repeated passages: hand-made cases."""

from __future__ import annotations

from helpers import documents, prose, with_odd_columns
from pyspark.sql import functions as F

from shelfspark.llm.substrings import remove_repeats

PASSAGE = ". ".join(prose(i, 12).capitalize() for i in range(5)) + "."


def own(seed: int) -> str:
    return prose(1000 + seed, 40).capitalize() + ". "


def test_the_earliest_passage_stays(spark):
    short = prose(3, 10).capitalize() + "."
    rows = [
        (1, own(1) + short), (2, own(2) + PASSAGE), (3, own(3) + PASSAGE.upper() + "\n" + own(33)), (4, PASSAGE),
        (5, own(5) + short), (6, None), (7, ""), (8, own(8) + PASSAGE + " " + PASSAGE), (None, own(9) + PASSAGE),
        (4, PASSAGE), (10, own(10) * 2),
    ]
    docs = with_odd_columns(documents(spark, rows))
    result = remove_repeats(docs)
    assert result.columns == [*docs.columns, "removed"]
    found = result.collect()
    assert len(found) == len(rows)
    texts = {row["doc_id"]: row["text"] for row in found}
    assert texts == {
        1: rows[0][1], 2: rows[1][1], 3: own(3) + own(33), 4: "", 5: rows[4][1], 6: None, 7: "", 8: own(8),
        None: own(9), 10: own(10),
    }
    originals = dict(rows)
    for row in found:
        left, end = "", 0
        for span in row["removed"]:
            left, end = left + originals[row["doc_id"]][end : span["start"]], span["start"] + span["length"]
        assert row["text"] == (None if row["text"] is None else left + originals[row["doc_id"]][end:])


def test_a_passage_set_into_sentences_does_not_stay_whole(spark):
    inner = prose(71, 21).capitalize() + ". "
    passage = f"{prose(70, 15)}. {inner}{prose(72, 15).capitalize()}"
    texts = {i: f"{prose(80 + i, 20)} {passage} {prose(90 + i, 20)}." for i in (1, 2)}
    found = {r["doc_id"]: r["text"] for r in remove_repeats(documents(spark, list(texts.items()))).collect()}
    assert len(passage.split()) == 51
    assert found == {1: texts[1], 2: texts[2].replace(inner, "")}


def test_texts_without_an_id_or_with_the_same_one_are_compared(spark):
    for doc_id in (None, 7):
        rows = [(doc_id, own(i) + PASSAGE) for i in range(3)]
        texts = [row["text"] for row in remove_repeats(documents(spark, rows)).collect()]
        assert sum(PASSAGE in text for text in texts) == 1
        assert all(any(text.startswith(own(i)) for text in texts) for i in range(3))


def test_sentences_from_different_documents_are_no_passage(spark):
    phrases = [prose(600 + i, 5).capitalize() + ". " for i in range(4)]
    rows = [(i, own(i) + phrase + own(50 + i)) for i, phrase in enumerate(phrases)]
    rows.append((9, own(9) + "".join(phrases) + own(59)))
    assert {r["doc_id"]: r["text"] for r in remove_repeats(documents(spark, rows)).collect()} == dict(rows)


def test_repeated_passages_of_short_sentences_go(spark):
    passage = "".join(prose(620 + i, 4).capitalize() + ". " for i in range(6))
    rows = [(1, own(1) + passage + own(2)), (2, own(3) + passage + own(4))]
    found = {r["doc_id"]: r["text"] for r in remove_repeats(documents(spark, rows)).collect()}
    # The first one follows another sentence than before.
    assert found == {1: rows[0][1], 2: own(3) + prose(620, 4).capitalize() + ". " + own(4)}


def test_scripts_without_spaces(spark):
    # Made up for the test: characters in a row, not sentences.
    line = "".join(chr(0x4E00 + 7 * i) for i in range(40)) + "。"
    rows = [(i, f"{chr(0x5E00 + i) * 30}。{line}") for i in range(3)]
    found = {r["doc_id"]: r["text"] for r in remove_repeats(documents(spark, rows)).collect()}
    assert found == {0: rows[0][1], 1: chr(0x5E01) * 30 + "。", 2: chr(0x5E02) * 30 + "。"}


def test_long_texts_and_columns_of_any_name(spark):
    long = ". ".join(prose(5000 + i, 12) for i in range(4000)) + ". "
    rows = [(1, own(1) + long), (2, own(2) + long + own(3))]
    docs = documents(spark, rows).withColumns({name: F.lit("own") for name in ("removed", "document", "cleaned", "_repeated")})
    found = remove_repeats(docs, removed=None)
    assert found.columns == docs.columns and found.select("removed", "document").distinct().collect() == [("own", "own")]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: rows[0][1], 2: own(2) + own(3)}


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
