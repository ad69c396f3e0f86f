"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, and a
trainer that processes each node once saves the tokens of all repetitions. A node
is named by the smallest id of its conversations and its depth.

Totals over subtrees are found by time-forward processing: nodes are sorted by
reverse level, and each sends its totals to its parent through a priority queue,
where they wait until the parent's turn. A subtree that few conversations share is
a shard: its queue never holds more than the shard has conversations. The few nodes
above all shards then take the totals of the shards' roots and pass them on in the
same way. Spark sorts the nodes, and spills where they outgrow memory.

Defined results for odd input:

- a conversation's turns are ordered by turn, then role, then text, nulls first; a null
  role or text is an empty one, and repeated rows are turns of their own;
- conversations without turns can be named apart; they belong to the root only;
- rows without a conversation id belong to no conversation and are left out;
- without conversations there is no node; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.simhash import words
from shelfspark.llm.storage import stored
from shelfspark.llm.workers import ship_package

# A shard's root is shared by at most one conversation in SHARDS, or by SMALL.
SHARDS = 1_000
SMALL = 200

NODE = ["depth", "h1", "h2"]
TOTALS = ["conv_id", "depth", "parent_conv_id", "top", "n_children", "n_leaves", "saved_tokens"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation and each of its beginnings, the empty one included.

    ``h1`` and ``h2`` identify the turns up to ``depth``; ``p1`` and ``p2`` those
    before the last one. ``last`` marks whole conversations, ``n_words`` are the last
    turn's.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    placed = (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
        .withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    )
    hashed = placed.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.xxhash64("depth", "role", "text").alias("t1"),
        F.xxhash64("text", "role", "depth").alias("t2"),
        F.size(words(F.col("text"))).cast("long").alias("n_words"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = hashed.select(
        "conv_id", "depth", "n_words",
        F.bit_xor("t1").over(so_far).alias("h1"),
        F.bit_xor("t2").over(so_far).alias("h2"),
        "t1", "t2",
        F.lead("depth").over(in_order).isNull().alias("last"),
    ).select(
        "conv_id", *NODE, F.expr("h1 ^ t1").alias("p1"), F.expr("h2 ^ t2").alias("p2"), "n_words", "last"
    )
    ids = turns.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().withColumn("last", F.lit(False))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")
        ids = ids.unionByName(named.withColumn("last", F.lit(True))).groupBy("conv_id").agg(F.min("last").alias("last"))
    zero = F.lit(0).cast("long")
    roots = ids.withColumns({name: zero for name in (*NODE, "p1", "p2", "n_words")})
    return nodes.unionByName(roots.select(nodes.columns))


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Subtree totals of nodes that come in reverse level order, by id within a level.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come with what a node has by
    itself and from other shards. A ``top`` node ends its subtree's shard.
    """
    waiting: list[tuple[int, int, int, int]] = []
    for batch in batches:
        found = []
        for conv_id, depth, parent, top, children, leaves, saved in zip(*[batch[name].tolist() for name in TOTALS]):
            while waiting and waiting[0][:2] == (-depth, conv_id):
                _, _, more_leaves, more_saved = heappop(waiting)
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            if not top:
                heappush(waiting, (1 - depth, parent, leaves, saved))
            found.append((children, leaves, saved))
        batch[TOTALS[-3:]] = found
        yield batch


def _passed_up(nodes: DataFrame, *shard: str) -> DataFrame:
    """``nodes`` with totals over their subtrees; equal ``shard`` columns stay in one task."""
    ordered = nodes.repartition(*shard) if shard else nodes.coalesce(1)
    ordered = ordered.sortWithinPartitions(*shard, F.desc("depth"), "conv_id").drop(*shard)
    return stored(ordered.mapInPandas(_totals, ordered.schema), "subtree-totals")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the smallest conversation of the parent, here also the root's own."""
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    # The root may have any number of children, which need no join to find it.
    known = F.lit(root and root["conv_id"]).cast("long")
    return nodes.where("depth < 2").withColumn("parent_conv_id", known).unionByName(
        nodes.where("depth > 1").join(parents, ["depth", "p1", "p2"])
    )


def _ends(prefixes: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node, their ids in ascending order.

    Ids are sorted by Spark and joined to long texts in all tasks, so that a node's
    task reads few rows, and digests them one after the other.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.assign(ids=batch["conv_id"].astype(str)).groupby(NODE, as_index=False, sort=False)
            yield texts.agg(conv_id=("conv_id", "first"), ids=("ids", ",".join))

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            found = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(found, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    ends = prefixes.where("last").select(*NODE, "conv_id")
    node = "depth long, h1 long, h2 long"
    texts = (
        ends.repartitionByRange(*NODE, "conv_id")
        .sortWithinPartitions(*NODE, "conv_id")
        .mapInPandas(joined, f"{node}, conv_id long, ids string")
    )
    return (
        texts.repartition(*NODE)
        .sortWithinPartitions(*NODE, "conv_id")
        .mapInPandas(digested, f"{node}, ends_sha256 string")
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree: each distinct beginning of the conversations in ``turns``.

    ``conversations`` may name further ones, without turns. Columns: ``conv_id``, the
    smallest of the node's conversations; ``depth`` in turns; ``parent_conv_id``, null
    for the root; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes of its
    subtree; ``saved_tokens``, the words that its subtree would repeat without
    sharing; ``ends_sha256``, a digest of the conversations that end here.
    """
    ship_package(turns.sparkSession)
    prefixes = stored(conversation_prefixes(turns, conversations), "prefixes")
    nodes = stored(
        prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_words").alias("n_words"),
            F.first("p1").alias("p1"), F.first("p2").alias("p2"),
        ),
        "nodes",
    )
    zero = F.lit(0).cast("long")
    nodes = _with_parents(nodes).select(
        *NODE, "conv_id", "n_convs", "parent_conv_id", zero.alias("n_children"), zero.alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
    )
    limit = max(SMALL, prefixes.where("depth = 0").count() // SHARDS)
    shared = stored(nodes.where(F.col("n_convs") > limit), "shared-nodes")
    # A conversation's shard is its first node that isn't widely shared.
    above = F.struct(*NODE)
    shards = (
        prefixes.join(shared.select(*NODE, F.lit(True).alias("shared")), NODE, "left")
        .groupBy("conv_id")
        .agg(F.min(F.when(F.col("shared").isNull(), above)).alias("shard"))
    )
    within = nodes.where(F.col("n_convs") <= limit).join(shards, "conv_id")
    found = _passed_up(within.withColumn("top", F.col("depth") == F.col("shard.depth")), "shard")
    received = found.where("top AND depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count("*").alias("_children"), F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved")
    )
    across = shared.join(received, ["depth", "conv_id"], "left").withColumns(
        {
            "top": F.col("depth") == 0,
            "n_children": F.coalesce("_children", zero),
            "n_leaves": F.coalesce("_leaves", zero),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("_saved", zero),
        }
    )
    found = found.unionByName(_passed_up(across.select(found.columns)))
    return found.join(_ends(prefixes), NODE, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
