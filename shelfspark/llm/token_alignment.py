"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Every text is encoded with both vocabularies. Where tokens of both end at the same
byte they are linked, and these places cut the text into groups. A pair of ids
counts how often it is linked in the whole corpus.

Counting works on records of (pair, document), which outgrow memory: they are
written once as compressed runs, each document's in order of the second
vocabulary's ids. Spark partitions them by pair, after adding up within tasks, and
its external sort brings each second id's pairs together, which gives the pair that
is linked most. The counts then return to the documents. A few pairs, such as those
of a comma, are in nearly every document; so pairs that hold more than one link in
FREQUENT, of which there can't be more than FREQUENT, are sent to all tasks, and
only records of the others are shuffled to their counts.

Defined results for odd input:

- null and empty texts, and texts that either vocabulary changes, have no tokens;
- strings of special tokens in a text are ordinary text;
- rows that repeat are documents of their own, and their links all count;
- an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.storage import new_folder, stored
from shelfspark.llm.workers import ship_package

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# At most this many pairs hold more than one link in as many.
FREQUENT = 2**17
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

RUNS = (
    "document long, doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "pairs array<long>, times array<int>"
)


class TwoVocabularies:
    """Encodes texts with the byte-level vocabulary (``a``) and the piece vocabulary (``b``)."""

    def __init__(self, folder: str):
        # Spark runs a task per core, so each task encodes in one thread.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self.size_a, size_b = self._a.get_vocab_size(), self._b.get_piece_size()
        # The byte-level alphabet has one character for each byte.
        self._lengths_a = np.array([len(self._a.id_to_token(i) or "") for i in range(self.size_a)])
        self._bytes_b = [self._piece_bytes(self._b.id_to_piece(i)) for i in range(size_b)]
        self._lengths_b = np.array([len(piece) for piece in self._bytes_b])
        # Ids as text, by what follows them: a comma, or the end of a group's a or b side.
        numbers = [str(i) for i in range(max(self.size_a, size_b))]
        self._written = np.array([number + end for end in ",|;" for number in numbers], dtype=object)
        self._numbers = len(numbers)

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of each text in both vocabularies; None if either doesn't keep its bytes."""
        a = self._a.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)
        for text, in_a, in_b in zip(texts, a, self._b.encode(texts, num_threads=1)):
            data = f" {text}".encode()
            ids = np.array(in_a.ids, dtype=np.int64)
            same = text and self._lengths_a[ids].sum() == len(data)
            same = same and b"".join([self._bytes_b[i] for i in in_b]) == data
            yield (ids, np.array(in_b, dtype=np.int64)) if same else None

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``a`` and in ``b`` of the tokens that end together."""
        return np.intersect1d(
            np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b]), assume_unique=True, return_indices=True
        )[1:]

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """All groups as text: ``a1,a2|b1;a3|b2,b3``."""
        end_a, end_b = a.copy(), b.copy()
        end_a[last_a] += self._numbers
        end_b[last_b] += 2 * self._numbers
        # Before a token stand its own side's earlier tokens and the other side's whole groups.
        before_a = np.repeat(np.concatenate([[0], last_b[:-1] + 1]), np.diff(last_a, prepend=-1))
        before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        ordered = np.empty(len(a) + len(b), dtype=np.int64)
        ordered[np.arange(len(a)) + before_a] = end_a
        ordered[np.arange(len(b)) + before_b] = end_b
        return "".join(self._written[ordered].tolist())[:-1]


@functools.cache
def vocabularies(folder: str) -> TwoVocabularies:
    """Both vocabularies of a folder, loaded once per process."""
    return TwoVocabularies(folder)


def _runs(docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token counts, groups and linked pairs, written once.

    A pair is one number, the second vocabulary's id first: ``b * size_a + a``.
    """
    ship_package(docs.sparkSession)
    none = (0, 0, 0, "", np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32))

    def described(both: TwoVocabularies, ids: tuple[np.ndarray, np.ndarray] | None) -> tuple:
        if ids is None:
            return none
        a, b = ids
        last_a, last_b = both.align(a, b)
        pairs, times = np.unique(b[last_b] * both.size_a + a[last_a], return_counts=True)
        digest = hashlib.sha256(both.groups(a, b, last_a, last_b).encode()).hexdigest()
        return len(a), len(b), len(last_a), digest, pairs, times.astype(np.int32)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(folder)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            columns = list(zip(*[described(both, ids) for ids in both.encode(texts)])) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            arrays = [pa.array(list(values), kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), batch.column("doc_id"), *arrays],
                ["document", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"],
            )

    schema = RUNS.format(id_type=docs.schema["doc_id"].dataType.simpleString())
    runs = docs.select(F.monotonically_increasing_id().alias("document"), "doc_id", "text").mapInArrow(encoded, schema)
    path = new_folder(docs.sparkSession, "token-pairs")
    runs.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(runs.schema).parquet(path)


def _records(runs: DataFrame) -> DataFrame:
    """One row per document and linked pair, with the times that it is linked there."""
    return runs.select("document", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")


def _counts(runs: DataFrame, size_a: int) -> DataFrame:
    """``pair``, ``links`` over all documents, and ``best``: no pair of the same second id has more."""
    # A second id has at most as many pairs as the first vocabulary has ids.
    of_same = Window.partitionBy(F.expr(f"pair div {size_a}"))
    counted = _records(runs).groupBy("pair").agg(F.sum("times").alias("links"))
    return stored(counted.withColumn("best", F.col("links") == F.max("links").over(of_same)), "pair-counts")


def linked_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every pair of ids that the documents link: ``a_id``, ``b_id``, ``links`` and ``best``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    size_a = vocabularies(folder).size_a
    return _counts(_runs(docs, folder), size_a).select(
        F.expr(f"pair % {size_a}").alias("a_id"), F.expr(f"pair div {size_a}").alias("b_id"), "links", "best"
    )


def align_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How each document's tokens in the two vocabularies correspond.

    Columns: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups`` and ``n_links``;
    ``n_best``, the links of which no other first id is linked to the second more
    often in the corpus; ``count_sum``, its links' counts added up; and
    ``groups_sha256``, a digest of the groups.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    runs = _runs(docs, folder)
    counts = _counts(runs, vocabularies(folder).size_a)
    links = counts.agg(F.sum("links")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("links") * FREQUENT > links))
    rare = counts.where(F.col("links") * FREQUENT <= links)
    records = _records(runs)
    known = records.join(frequent, "pair").unionByName(
        records.join(frequent.select("pair"), "pair", "left_anti").join(rare, "pair")
    )
    added = known.groupBy("document").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"),
    )
    sums = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_links", "n_best", "count_sum")]
    return runs.join(added, "document", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")
