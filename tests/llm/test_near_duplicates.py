"""SimHash near duplicates against a brute-force version."""

from __future__ import annotations

import itertools
import re

import numpy as np
import xxhash
from helpers import documents, prose, with_odd_columns

from shelfspark.llm import near_duplicates
from shelfspark.llm.gray_index import GrayIndex
from shelfspark.llm.near_duplicates import near_duplicate_components, one_per_component


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows) -> dict:
    """Smallest id reachable over links of at most three bits."""
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    lowest = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                lowest[a] = min(lowest[a], lowest[b])
    return {doc_id: (f"{prints[doc_id]:016x}", lowest[doc_id]) for doc_id in prints}


def corpus():
    base = prose(1, 400)
    near = [base.replace(word, "xx", 1) for word in base.split()[::40]]
    texts = [base, *near, base.upper(), prose(2, 60), prose(3, 60), "One two", "one  TWO", "É é", "", None, " \n\t", prose(2, 60)]
    return [(100 - i, text) for i, text in enumerate(texts)]


def test_components_match_brute_force(spark):
    rows = corpus()
    found = near_duplicate_components(with_odd_columns(documents(spark, rows))).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == plain_components(rows)
    assert len(found) == len(rows)


def test_divided_nodes_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGE_NODE", 1)
    monkeypatch.setattr(near_duplicates, "ROWS_AT_ONCE", 3)
    rows = corpus()
    found = near_duplicate_components(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: v[1] for k, v in plain_components(rows).items()}


def test_one_document_of_each_component_stays(spark):
    rows = [*corpus(), corpus()[0], (None, corpus()[0][1]), (None, "alone in its group"), (None, "alone in its group")]
    docs = with_odd_columns(documents(spark, rows))
    kept = one_per_component(docs)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None)
    assert ids == sorted({v[1] for v in plain_components(corpus()).values()})
    assert kept.where("doc_id IS NULL").count() == 1


def test_empty_table(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0
    assert one_per_component(documents(spark, [])).count() == 0


def test_gray_index_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flipped = [base ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 64, (5, 2))]
    codes = np.unique(np.concatenate([base, *flipped]))
    groups = rng.integers(0, 3, len(codes))
    for radius in (0, 1, 3, 6):
        close = {
            (i, j)
            for i, j in itertools.combinations(range(len(codes)), 2)
            if groups[i] == groups[j] and int(codes[i] ^ codes[j]).bit_count() <= radius
        }
        found = [tuple(sorted(map(int, pair))) for a, b in GrayIndex(codes, groups).pairs(radius) for pair in zip(a, b)]
        assert len(found) == len(close) and set(found) == close
