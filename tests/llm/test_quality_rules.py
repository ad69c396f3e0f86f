"""Quality rules against a plain version, and hand-made boilerplate."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from helpers import documents, prose, with_odd_columns
from pyspark.sql import functions as F

from shelfspark.llm.quality_rules import STATISTICS, apply_quality_rules, quality_report


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), failed,
    )


def test_statistics_match_a_plain_version(spark):
    texts = [
        None, "", " \n ", "a", "a b c a b c", "x x x x x x", "a\nb\na\n a\n\na", "é# 漢*\x0b$ <b> a&b | 50%",
        prose(1, 80), prose(1, 30) + " " + prose(1, 30), "\n".join([prose(2, 20)] * 4), prose(4, 3000),
    ]
    rows = quality_report(documents(spark, list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[name] for name in STATISTICS) == plain_statistics(texts[row["doc_id"]])
        assert row["kept"] == (not row["base_failed"])


def test_boilerplate_goes_and_copies_are_not_boilerplate(spark):
    footer = "All  RIGHTS reserved by nobody"
    pages = [(i, f"{prose(i, 60)}\n{footer if i % 2 else footer.lower()}", None, "a") for i in range(6)]
    copies = [(10 + i, f"{prose(99, 60)}\n{prose(98, 60)}", None, "a") for i in range(6)]
    elsewhere = [(20, f"{prose(50, 60)}\n{footer}", None, None)]
    hollow = [(30, "\n".join([footer] * 3 + [prose(97, 1)]), None, "a")]
    docs = with_odd_columns(documents(spark, [*pages, *copies, *elsewhere, *hollow, pages[0]]))
    docs = docs.withColumns({name: F.lit("own") for name in ("removed_lines", "document", "kept", "_host")})
    kept = apply_quality_rules(docs, max_documents=4)
    assert kept.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in kept.collect()}
    assert texts == {
        **{i: prose(i, 60) for i in range(6)}, **{row[0]: row[1] for row in copies}, 20: elsewhere[0][1]
    }
    assert kept.where("doc_id = 0").count() == 2


def test_a_document_left_with_little_is_rejected(spark):
    shared = [prose(i, 30) for i in range(3)]
    mixed = [(i, "\n".join([*shared, prose(100 + i, 200)]), None, "a") for i in range(6)]
    hollow = (9, "\n".join([*shared, prose(200, 2)]), None, "a")
    verdicts = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_report(documents(spark, [*mixed, hollow]), 4).collect()}
    assert verdicts == {**{i: (False, True) for i in range(6)}, 9: (False, False)}


def test_lines_that_stand_together_are_boilerplate(spark):
    shared = [prose(300 + i, 12) for i in range(10)]
    pages = [(i, "\n".join([*shared, *[prose(1000 + 5 * i + k, 12) for k in range(5)]]), None, "a") for i in range(40)]
    thin = [(100 + i, "\n".join([*shared[:5], prose(2000 + i, 12)]), None, "a") for i in range(40)]
    report = {r["doc_id"]: r for r in quality_report(documents(spark, [*pages, *thin])).collect()}
    assert all(report[i]["removed_chars"] == sum(map(len, shared)) for i in range(40))
    assert all(report[100 + i]["removed_chars"] == sum(map(len, shared[:5])) for i in range(40))
    assert not any(report[100 + i]["kept"] for i in range(40))


def test_near_copies_count_as_one_document(spark):
    lines = [prose(400 + i, 40) for i in range(8)]
    copies = []
    for i in range(60):
        changed = lines[i % 8].split()
        changed[i // 2] = f"changed{i}"
        copies.append((i, "\n".join([*lines[: i % 8], " ".join(changed), *lines[i % 8 + 1 :]]), None, "a"))
    report = quality_report(documents(spark, copies)).collect()
    assert {(r["kept"], r["removed_chars"]) for r in report} == {(True, 0)}


@pytest.mark.parametrize(("shared", "own"), [(480, 12), (480, 25), (120, 3)])
def test_pages_of_one_template_are_rejected(spark, shared, own):
    template = [prose(800 + i, shared // 8) for i in range(8)]
    pages = [(i, "\n".join([*template[:4], prose(3000 + i, own), *template[4:]]), None, "a") for i in range(200)]
    report = quality_report(documents(spark, pages)).collect()
    assert {(r["kept"], r["removed_chars"]) for r in report} == {(False, sum(map(len, template)))}


def test_random_hosts_match_a_plain_count(spark):
    """Lines are drawn from a few, and every document says something of its own too."""
    rng = random.Random(8)
    common = [prose(900 + i, 9) for i in range(12)]
    rows = []
    for i in range(120):
        lines = [*rng.choices(common, weights=range(1, 13), k=rng.randrange(1, 9)), prose(4000 + i, 60)]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), None, rng.choice("ab")))
    held = Counter((host, line) for _, text, _, host in rows for line in set(text.split("\n")))
    for row in quality_report(documents(spark, rows), max_documents=12).collect():
        text, host = rows[row["doc_id"]][1], rows[row["doc_id"]][3]
        gone = sum(len(line) for line in text.split("\n") if held[host, line] > 12)
        assert (row["removed_chars"], row["kept"]) == (gone, not row["base_failed"] and len(text) - gone >= 0.2 * len(text))


def test_a_line_counts_once_in_each_document(spark):
    edge = prose(500, 5)
    pages = [(i, f"{edge}\n{prose(600 + i, 60)}\n{edge}", None, "many") for i in range(21)]
    few = [(100 + i, f"{edge}\n{prose(700 + i, 60)}\n{edge}", None, "few") for i in range(20)]
    report = {r["doc_id"]: r["removed_chars"] for r in quality_report(documents(spark, [*pages, *few])).collect()}
    assert report == {**{i: 2 * len(edge) for i in range(21)}, **{100 + i: 0 for i in range(20)}}


def test_empty_table(spark):
    assert quality_report(documents(spark, [])).count() == 0
    assert apply_quality_rules(documents(spark, [])).count() == 0
