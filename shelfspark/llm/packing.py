"""Packing of tokenised documents into sequences of a fixed length.

A document's tokens, closed by the end-of-text token, form one piece; only a
longer document is cut, from its end into whole sequences, so that its first
piece may be shorter. Pieces are packed by best fit in a hierarchy: each task
packs the longest first into the fullest sequence with room, and sequences that
are nearly full are final. The others become the items of the next, smaller
round, until one task holds them or a round merges nothing.

Defined results for odd input: a null text is packed like an empty one, as a
lone end-of-text token; rows that repeat are packed as documents of their own;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bpe import ranks_path, tokenizer
from shelfspark.llm.storage import stored
from shelfspark.llm.workers import ship_package

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# A sequence with at most this much room is final.
NEARLY_FULL = 4
# Items that one task packs together.
ITEMS_PER_TASK = 50_000

PIECES = "array<struct<piece int, start long, length long, tokens binary>>"


def token_pieces(
    spark: SparkSession, text: Column | str, capacity: int = SEQUENCE_TOKENS, folder: str | None = None
) -> Column:
    """The pieces of a text column; ``tokens`` are little-endian unsigned 32-bit ids."""
    ship_package(spark)
    path = ranks_path(folder)

    def cut(text: str | None) -> list[tuple[int, int, int, bytes]]:
        ids = np.array([*tokenizer(path).encode(text or ""), END_TOKEN], dtype="<u4")
        first = len(ids) % capacity or capacity
        starts = [0, *range(first, len(ids), capacity)]
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))
        ]

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(cut)

    return pieces(text)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin (named by its first item), offset there, and the bin's final size.

    Longest first, an item goes to the bin with the least room that suffices.
    Bins are kept by their room, and a bit set tells which rooms are not empty.
    """
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    sizes = np.zeros(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, item
        bins[item], offsets[item] = into, capacity - room
        sizes[into] = capacity - room + length
        by_room[room - length].append(into)
        rooms |= 1 << (room - length)
    return bins, offsets, sizes[bins]


def _pack(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * ITEMS_PER_TASK:
                yield packed(pd.concat(held))
                held = []
        if held:
            yield packed(pd.concat(held))

    def packed(items: pd.DataFrame) -> pd.DataFrame:
        ids = items["item"].to_numpy()
        bins, offsets, sizes = best_fit(items["length"].to_numpy(), capacity)
        return pd.DataFrame({"item": ids, "bin": ids[bins], "offset": offsets, "size": sizes})

    return pack


def pack_items(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for items with a unique long id and a ``length``.

    Lengths are at least 1 and at most ``capacity``.
    """
    ship_package(items.sparkSession)
    rounds: list[DataFrame] = []
    waiting, count = items.select("item", F.col("length").cast("long")), items.count()
    while True:
        tasks = max(1, -(-count // ITEMS_PER_TASK))
        placed = stored(
            waiting.repartition(tasks, "item").mapInPandas(
                _pack(capacity), "item long, bin long, offset long, size long"
            ),
            "packing",
        )
        rounds.append(placed)
        underfull = placed.where((F.col("item") == F.col("bin")) & (F.col("size") < capacity - NEARLY_FULL))
        waiting, before, count = underfull.select("item", F.col("size").alias("length")), count, underfull.count()
        if tasks == 1 or count in (0, before):
            break
    found = rounds[0].select("item", "bin", "offset")
    for merged in rounds[1:]:
        upper = merged.select(F.col("item").alias("bin"), F.col("bin").alias("_bin"), F.col("offset").alias("_offset"))
        found = found.join(upper, "bin", "left").select(
            "item",
            F.coalesce("_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("_offset", F.lit(0))).alias("offset"),
        )
    return found.select("item", F.col("bin").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of every document stands: ``sequence_id`` and ``offset``.

    Also ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the
    CRC-32 of the piece's packed token ids, by which a loader can verify it.
    """
    cut = docs.select("doc_id", F.explode(token_pieces(docs.sparkSession, "text", capacity)).alias("p"))
    pieces = stored(
        cut.select(
            "doc_id", "p.piece", "p.start", "p.length", F.crc32("p.tokens").alias("ids_crc32"),
            F.monotonically_increasing_id().alias("item"),
        ),
        "pieces",
    )
    whole = pieces.where(F.col("length") == capacity)
    partial = pieces.where(F.col("length") < capacity)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return (
        partial.join(pack_items(partial, capacity), "item")
        .select(*columns)
        .unionByName(
            whole.withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}).select(*columns)
        )
    )
