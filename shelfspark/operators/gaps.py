"""Sales gaps from daily last-sold snapshots, and their 95th percentile.

A store/item *sells* on a day whose snapshot says ``days_not_sold = 0``. Gaps
are the day differences between consecutive sale days of one store/item,
pooled per retailer and item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sale_gaps(last_sold: DataFrame) -> DataFrame:
    """``(retailer_key, venue_key, item_key, gap)`` between consecutive sale days.

    Only known (positive) venues and items count; repeated snapshots count
    once. Each window holds one store/item's sale days, bounded by the
    calendar.
    """
    sales = (
        last_sold.where((F.col("days_not_sold") == 0) & (F.col("venue_key") > 0) & (F.col("item_key") > 0))
        .select("retailer_key", "venue_key", "item_key", "day_key")
        .distinct()
    )
    w = Window.partitionBy("retailer_key", "venue_key", "item_key").orderBy("day_key")
    gaps = sales.select(
        "retailer_key", "venue_key", "item_key", (F.col("day_key") - F.lag("day_key").over(w)).alias("gap")
    )
    return gaps.where(F.col("gap").isNotNull())


def exact_gap_percentile(gaps: DataFrame, percent: int = 95) -> DataFrame:
    """Per retailer and item: gap count and the discrete ``percent``-th percentile.

    The percentile is the smallest gap ``g`` with at least ``percent``% of
    the gaps ``<= g``, decided in integers (``100 * cum >= percent * n``).
    Gaps are first counted per distinct value, so each item's window holds
    its distinct gap lengths only, bounded by the calendar.
    """
    per_value = gaps.groupBy("retailer_key", "item_key", "gap").agg(F.count(F.lit(1)).alias("c"))
    item = Window.partitionBy("retailer_key", "item_key")
    running = item.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.select(
        "*", F.sum("c").over(running).alias("cum"), F.sum("c").over(item).alias("n")
    )
    return (
        ranked.where(F.col("cum") * 100 >= F.col("n") * percent)
        .groupBy("retailer_key", "item_key")
        .agg(F.first("n").alias("gaps"), F.min("gap").cast("int").alias(f"gap_p{percent}"))
    )


def approx_gap_percentile(gaps: DataFrame, percentile: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Per retailer and item: exact gap count and an approximate percentile.

    Uses Spark's Greenwald-Khanna sketch (``percentile_approx``), merged
    across partitions; its rank error is at most ``n / accuracy``.
    """
    return gaps.groupBy("retailer_key", "item_key").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", percentile, accuracy).cast("int").alias("gap_p95_approx"),
    )
