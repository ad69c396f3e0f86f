"""Token counts of whole texts by a finite-state form of a BPE vocabulary.

The tokenizer is compiled into a deterministic transducer. Its state is what the
tokens still to come can depend on: for every recent position from which a token
may go on, the token that ends there. Each transition carries the number of
tokens that reading its character adds, so a text's count is a sum along its
path. A split of a text is the tokenizer's own exactly if that holds for each pair
of neighbouring tokens; this decides which token ends at a position.

No token has a space inside a word, so a space after a word leads to the same
state from any other. Cut there, a chunk's map from entry state to exit state
and count is constant: maps compose by adding counts, in any order and in
parallel. Maps of short chunks are kept for when they come again.

States are made when first reached, since few of all possible ones occur.

Defined results for odd input: a null or empty text has no tokens; characters
unknown to the vocabulary count as their UTF-8 bytes; repeated rows are counted
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.workers import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Bounds on what a process keeps; beyond them it starts afresh.
MOST_STATES = 200_000
MOST_CHUNKS = 500_000
LONGEST_KEPT_CHUNK = 40


class Transducer:
    """Counts tokens of a BPE vocabulary given as ``{piece: score}``."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a token spans a space between words")
        self._known = set(scores)
        joined = sorted((piece for piece in scores if len(piece) > 1), key=scores.get, reverse=True)
        self._rank = {piece: rank for rank, piece in enumerate(joined)}
        # The two parts whose merge makes each token; pieces that BPE never makes have none.
        self._parts = {piece: parts for piece in joined if (parts := self._last_merge(piece))}
        self._begins = {piece[:end] for piece in self._parts for end in range(1, len(piece))}
        # What stood at either border of a token while it was merged, latest first.
        self._left_border = {piece: self._border(piece, 0) for piece in self._parts}
        self._right_border = {piece: self._border(piece, 1) for piece in self._parts}
        self._clear()

    def _clear(self) -> None:
        # A state lists (characters since, last token there, count there less the count now).
        self._states: list[tuple] = [(("", "", 0),)]
        self._numbers = {self._states[0]: 0}
        self._next: list[dict[str, tuple[int, int]]] = [{}]

    def _is_token(self, text: str) -> bool:
        return len(text) == 1 or text in self._parts

    def _border(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts at one side of ``token``, each with the rank of the merge that made it."""
        parts = [(token, self._rank.get(token, -1))]
        while len(parts[-1][0]) > 1:
            part = self._parts[parts[-1][0]][side]
            parts.append((part, self._rank.get(part, -1)))
        return parts

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """Merge the characters of ``piece``, best rank and leftmost first; the last two parts."""
        parts = list(piece)
        while True:
            ranks = [self._rank.get(a + b, len(self._rank)) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == len(self._rank):
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _are_neighbours(self, left: str, right: str) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they are adjacent.

        Going back through the merges that made them, the parts at the border
        must at no time have had a merge of their own that was due earlier.
        """
        if not left:
            return True
        before = iter(self._right_border.get(left) or [(left, -1)])
        after = iter(self._left_border.get(right) or [(right, -1)])
        (part, made), (other, other_made) = next(before), next(after)
        due = len(self._rank)
        while self._rank.get(part + other, due) >= due:
            if made > other_made:
                due = made
                part, made = next(before)
            elif other_made >= 0:
                # Of equal merges the left one comes first, here the one across the border.
                due = other_made + 1
                other, other_made = next(after)
            else:
                return True
        return False

    def _step(self, state: int, char: str) -> tuple[int, int]:
        """Compile the transition from ``state`` on ``char``: next state, tokens added."""
        open_tokens = [(since + char, last, count) for since, last, count in self._states[state]]
        token, before = next(
            (token, count)
            for token, last, count in open_tokens
            if self._is_token(token) and self._are_neighbours(last, token)
        )
        added = before + (1 if token in self._known else len(token.encode("utf-8", "replace")))
        reached = tuple(
            (since, last, count - added) for since, last, count in open_tokens if since in self._begins
        ) + (("", token, 0),)
        number = self._numbers.setdefault(reached, len(self._states))
        if number == len(self._states):
            self._states.append(reached)
            self._next.append({})
        self._next[state][char] = number, added
        return number, added

    def count(self, text: str) -> int:
        """The number of tokens of ``text``, read from the start state."""
        if len(self._states) > MOST_STATES:
            self._clear()
        state = total = 0
        for char in text:
            state, added = self._next[state].get(char) or self._step(state, char)
            total += added
        return total


class TokenCounter(dict):
    """Token counts of texts.

    As a dict it holds the counts of chunks: words without the space before
    them, or with the line break before them.
    """

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._transducer = Transducer(
            {
                model.id_to_piece(i): model.get_score(i)
                for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
            }
        )

    def __missing__(self, chunk: str) -> int:
        chunk_text = chunk if chunk[:1] == "\n" else SPACE + chunk
        count = self._transducer.count(chunk_text.replace(" ", SPACE))
        if len(chunk) <= LONGEST_KEPT_CHUNK:
            self[chunk] = count
        return count

    def count(self, text: str) -> int:
        """The number of tokens of ``text``, to which the model adds a leading space."""
        if not text:
            return 0
        if len(self) > MOST_CHUNKS:
            self.clear()
        text = text.replace(SPACE, " ")
        if "  " in text or " \n" in text or text[0] in " \n" or text[-1] == " ":
            chunks = [chunk.removeprefix(" ") for chunk in re.findall(" +[^ \n]*|\n[^ \n]*", " " + text)]
        else:
            chunks = text.replace("\n", " \n").split(" ")
        return sum(map(self.__getitem__, chunks))


@functools.cache
def counter(path: str) -> TokenCounter:
    """The counter of a model file, compiled once per process."""
    return TokenCounter(path)


def count_tokens(spark: SparkSession, text: Column | str, folder: str | None = None) -> Column:
    """The number of tokens of a text column."""
    ship_package(spark)
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(path).count
        for texts in batches:
            yield pd.Series([count(text or "") for text in texts], dtype="int64")

    return tokens(text)
