"""Encoding, packing and counting against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from helpers import documents, prose, with_odd_columns

from shelfspark.llm import bpe, packing
from shelfspark.llm.bpe import decode, encode, ranks_path, tokenizer
from shelfspark.llm.packing import best_fit, pack_documents
from shelfspark.llm.token_counts import MODEL_FILE, count_tokens, counter

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up characters of many kinds, also such that tokens and splits depend on context.
KINDS = ["abcdefghij", "'stremvld", "aé漢字😀ㄅ", "  \n\t▁", "12345", "!?.'--<>/s", "the of and ", "\x01​"]


def odd_texts(number: int) -> list[str]:
    choose = random.Random(5)
    texts = []
    for i in range(number):
        kinds = KINDS if i % 3 else KINDS[:3]
        pieces = [choose.choice(choose.choice(kinds)) * choose.choice([1, 1, 1, 2, 9]) for _ in range(choose.choice([5, 60, 500]))]
        texts.append("".join(pieces) + ("<|endoftext|> x</s>" if i % 7 == 0 else ""))
    return texts


@pytest.fixture(scope="module")
def reference():
    return tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def test_joined_encodings_equal_whole_ones(reference, monkeypatch):
    monkeypatch.setattr(bpe, "PART_CHARS", 32)
    encoder = tokenizer(ranks_path())
    for text in [*odd_texts(600), "ab" * 5000, "'" * 999 + "s", " " * 3000]:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == text


def test_columns_round_trip(spark, reference):
    texts = [None, "", *odd_texts(20), prose(1, 9000)]
    docs = with_odd_columns(documents(spark, list(enumerate(texts))))
    for row in docs.select("doc_id", encode(spark, "text").alias("ids")).select("*", decode(spark, "ids").alias("back")).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode(text, add_special_tokens=False).ids
        assert row["back"] == text


def test_counts_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{MODEL_FILE}")
    texts = ["", " ", "  ", " a  b ", "</s>[INST]", "<0x0A>", "\n\n a\n", "a" * 4000, *odd_texts(1500)]
    tokens = counter(f"{FOLDER}/{MODEL_FILE}")
    assert [tokens.count(text) for text in texts] == [len(ids) for ids in model.encode(texts)]
    docs = documents(spark, [(1, None), (2, "two words"), (2, "two words")])
    counted = docs.select("doc_id", count_tokens(spark, "text").alias("n")).collect()
    assert sorted(map(tuple, counted)) == [(1, 0)] + [(2, len(model.encode("two words")))] * 2


def test_best_fit_fills_the_tightest_bin():
    bins, offsets, sizes = best_fit(np.array([3, 7, 5, 5, 2, 10]), 10)
    assert bins.tolist() == [1, 1, 2, 2, 4, 5]
    assert offsets.tolist() == [7, 0, 0, 5, 0, 0]
    assert sizes.tolist() == [10, 10, 10, 10, 2, 10]


@pytest.mark.parametrize("items_per_task", [4, 50_000])
def test_packing_covers_every_token_once(spark, reference, monkeypatch, items_per_task):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", items_per_task)
    texts = [None, "", *[prose(i, 5 + 17 * i) for i in range(40)], prose(99, 2500)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    placed = pack_documents(with_odd_columns(documents(spark, rows))).toPandas()
    ends: dict[int, int] = {}
    for row in placed.sort_values(["sequence_id", "offset"]).itertuples():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 1024
    total = placed["length"].sum()
    assert len(ends) <= -(-total // 1024) + 2
    for doc_id, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = placed[placed["doc_id"] == doc_id].drop_duplicates("piece").sort_values("piece")
        assert pieces["length"].sum() == len(ids)
        assert (pieces["length"].iloc[1:] == 1024).all()
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes())


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0
