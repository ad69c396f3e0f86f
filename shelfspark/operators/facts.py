"""Fact de-duplication: keep one row per key, chosen by an ordering.

Picking a row per key is a grouped ``min``/``max`` of a struct whose leading
fields are the ordering: Spark combines partial results map-side, so a key
restated across many files costs one small partial row per partition, and
no group is ever sorted or collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A million rows of a fact take a task a few hundred MB to group or sort.
ROWS_PER_TASK = 1_000_000


def deal_by_key(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with the rows of a key in one task and a bounded number in each.

    Facts compress so well that tasks sized by bytes hold many millions of rows.
    Grouping by ``keys`` and more columns then needs no other shuffle, and no
    task first groups what it reads, which is futile for rows that hardly repeat.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    latest: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the one with the largest (``latest``) or smallest ``order_by``.

    Remaining ties are broken by the other columns' values, so the choice is
    repeatable whatever the partitioning. Output keeps ``columns`` (default:
    all columns of ``df``) in their original order.
    """
    columns = list(columns or df.columns)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rest = [c for c in columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest]
    ).alias("row")
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("row"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"row.{k}").alias(k) for k in columns])


def dedupe_first_arrival(df: DataFrame, keys: Sequence[str], order_by: str = "file_id") -> DataFrame:
    """The row of the earliest delivered file per key; later restatements are ignored."""
    return pick_per_key(df, keys, [order_by], latest=False)


def latest_delivery(df: DataFrame, keys: Sequence[str], order_by: str = "file_id") -> DataFrame:
    """The row of the latest delivered file per key: later files restate earlier ones."""
    return pick_per_key(df, keys, [order_by], latest=True)
