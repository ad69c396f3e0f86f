"""Tokens of two vocabularies that end together, against a plain version."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from helpers import documents, prose, with_odd_columns

from shelfspark.llm import token_alignment
from shelfspark.llm.jobs import document_token_alignment

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def byte_alphabet():
    """The byte that each character of a byte-level token stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(c): byte for c, byte in [*zip(shown, shown), *((256 + i, byte) for i, byte in enumerate(hidden))]}


def plain(rows):
    """The result for (doc_id, text) rows, byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder, alphabet = os.environ["TOKENIZER_DIR"], byte_alphabet()
    in_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    in_a.encode_special_tokens = True
    in_b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def piece(i):
        text = in_b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if in_b.is_byte(i) else text.replace("▁", " ").encode()

    def ends(tokens):
        at, found = 0, {}
        for i, token in tokens:
            at += len(token)
            found[at] = i
        return found

    found, counts = [], Counter()
    for doc_id, text in rows:
        a = [(i, bytes(alphabet[c] for c in in_a.id_to_token(i))) for i in in_a.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in in_b.encode(text or "")]
        whole = f" {text}".encode()
        if not text or any(b"".join(token for _, token in side) != whole for side in (a, b)):
            found.append((doc_id, 0, 0, [], ""))
            continue
        ends_a, ends_b = ends(a), ends(b)
        links = [(ends_a[at], ends_b[at]) for at in sorted(ends_a.keys() & ends_b.keys())]
        counts.update(links)
        groups = [([], []) for _ in range(len(links) + 1)]
        for side, own in enumerate((ends_a, ends_b)):
            group = 0
            for at, i in own.items():
                groups[group][side].append(str(i))
                group += at in ends_a and at in ends_b
        groups = ["|".join(map(",".join, sides)) for sides in groups[:-1]]
        found.append((doc_id, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for doc_id, n_a, n_b, links, digest in found
    ]


# Made up for the test: strings of special tokens, marks, and texts without breaks.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "<|endoftext|></s><s><unk>", "▁ mark", "日本語のテキスト。", "é́ é", "﻿x\x00y\r\n",
    "x" * 3_000, "👩‍👩‍👧 family", "<0x41> A", "tab\tand\n\nlines", "ﬁne ½ ①", prose(3, 400), prose(3, 400),
]


@pytest.mark.parametrize("frequent", [1, 8, token_alignment.FREQUENT])
def test_odd_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rows = [(i if i % 5 else None, text) for i, text in enumerate(TEXTS)]
    found = token_alignment.align_documents(with_odd_columns(documents(spark, rows)))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(rows), key=str)


def test_pairs_and_an_empty_table(spark):
    pairs = token_alignment.linked_tokens(documents(spark, [(1, "the the"), (2, "the")])).collect()
    assert [(r["links"], r["best"]) for r in pairs] == [(3, True)]
    assert token_alignment.align_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_given_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_token_alignment(spark, path).collect())) == sorted(plain(rows))
