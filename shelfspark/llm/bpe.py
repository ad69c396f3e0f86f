"""Byte-level BPE encoding and decoding of whole texts.

A long text is halved until its parts are short; the parts are encoded in
parallel and joined in a tree. Around each join a window of tokens is decoded and
encoded again. If it begins and ends with the tokens that were there, the
encodings of both sides hold outside the window and it replaces what was in it;
otherwise the window grows, up to both sides whole. Only the bytes near joins are
encoded twice, and no single run of text without a break is ever merged as one.

Defined results for odd input: a null text is encoded like an empty one, to no
tokens; the string of the special token in a text becomes that token, as the
vocabulary's own library does; repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.workers import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# Contractions, then words, numbers and other signs with the space before them,
# then white space; the last run of it leaves one space to the next word.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts up to this many characters are encoded in one piece.
PART_CHARS = 16_384
# Tokens on either side of a join in the first window, and how many must agree.
WINDOW = 16
AGREEING = 4


class ByteBpe:
    """An encoder for one file of ranks (``token in base 64``, space, ``id`` per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end_of_text = len(ranks)
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: self.end_of_text}
        )
        # Tokens that begin inside a character of several bytes.
        self._inside = {rank for token, rank in ranks.items() if token[0] & 0xC0 == 0x80}

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``."""
        parts = text.split(END_OF_TEXT)
        tokens = self._encode_long(parts[0])
        for part in parts[1:]:
            tokens = [*tokens, self.end_of_text, *self._encode_long(part)]
        return tokens

    def decode(self, tokens: list[int]) -> str:
        """The text of ``tokens``; bytes that are no text become replacement characters."""
        return self._encoding.decode(tokens)

    def _encode_long(self, text: str) -> list[int]:
        if len(text) <= PART_CHARS:
            return self._encoding.encode_ordinary(text)
        parts = [text]
        while len(parts[0]) > PART_CHARS:
            parts = [half for part in parts for half in (part[: len(part) // 2], part[len(part) // 2 :])]
        encoded = self._encoding.encode_ordinary_batch(parts)
        while len(encoded) > 1:
            encoded = [self.join(*pair) for pair in zip(encoded[::2], encoded[1::2])]
        return encoded[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two adjacent texts, from the encoding of each."""
        size = WINDOW
        while True:
            start, end = max(0, len(left) - size), min(len(right), size)
            while start and left[start] in self._inside:
                start -= 1
            while end < len(right) and right[end] in self._inside:
                end += 1
            window = self._encoding.encode_ordinary(self.decode(left[start:] + right[:end]))
            begins = not start or window[:AGREEING] == left[start : start + AGREEING]
            ends = end == len(right) or window[-AGREEING:] == right[end - AGREEING : end]
            if begins and ends:
                return left[:start] + window + right[end:]
            size *= 2


@functools.cache
def tokenizer(path: str) -> ByteBpe:
    """The encoder of a ranks file, loaded once per process."""
    return ByteBpe(path)


def ranks_path(folder: str | None = None) -> str:
    """The ranks file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(spark: SparkSession, text: Column | str, folder: str | None = None) -> Column:
    """The token ids of a text column."""
    ship_package(spark)
    path = ranks_path(folder)

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(path)
        for texts in batches:
            yield pd.Series([np.array(bpe.encode(text or ""), dtype=np.int32) for text in texts])

    return token_ids(text)


def decode(spark: SparkSession, tokens: Column | str, folder: str | None = None) -> Column:
    """The text of a column of token ids."""
    ship_package(spark)
    path = ranks_path(folder)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(path)
        for rows in batches:
            yield pd.Series([None if ids is None else bpe.decode(ids.tolist()) for ids in rows])

    return text(tokens)
