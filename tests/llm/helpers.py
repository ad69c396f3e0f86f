"""Small document tables for the corpus tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for the tests: two languages that share no syllables.
SYLLABLES = {"aa": ["ba", "de", "fi", "go"], "bb": ["ku", "lem", "nor", "put"]}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    """Invented text that differs with ``seed``."""
    out, state = [], seed * 7919 + 17
    for _ in range(words):
        word = ""
        for _ in range(2 + state % 3):
            state = (state * 1103515245 + 12345) % 2**31
            word += SYLLABLES[lang][(state >> 16) % 4]
        out.append(word)
    return " ".join(out)


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, lang, source)."""
    full = [(*row, *[None] * (4 - len(row)), None) for row in rows]
    return spark.createDataFrame(full, SCHEMA)


def with_odd_columns(docs):
    """The same table with columns whose names an operator may use itself."""
    from pyspark.sql import functions as F

    return docs.withColumns({name: F.lit("kept") for name in ("words", "fingerprint", "node", "a b", "term", "h1")})
