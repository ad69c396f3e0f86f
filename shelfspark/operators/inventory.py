"""Inventory fact: first arrival, latest state and restatement audit.

The key of a delivered inventory row is SKU, store and day
(``retailer_sku, store_num, tm_dim_key``); later files restate earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.facts import dedupe_first_arrival, latest_delivery
from shelfspark.operators.oos import OUT_OF_STOCK

INVENTORY_KEYS = ["retailer_sku", "store_num", "tm_dim_key"]
# Where an out-of-stock item's units are, nearest to the shelf first.
STOCK_PLACES = {"on_hand": "onsite_onhand_qty", "off_site": "offsite_onhand_qty", "on_order": "on_order_qty"}


def first_arrival(inventory: DataFrame) -> DataFrame:
    """Per SKU, store and day, the row of the earliest delivered file."""
    return dedupe_first_arrival(inventory, INVENTORY_KEYS)


def latest_state(inventory: DataFrame) -> DataFrame:
    """Per SKU, store and day, the row of the latest delivered file."""
    return latest_delivery(inventory, INVENTORY_KEYS)


def restatement_audit(inventory: DataFrame) -> DataFrame:
    """Keys delivered in two or more files, with first and last on-hand quantities.

    Both steps are grouped aggregates combined map-side, so a key restated
    in many files shuffles one partial row per partition, not its rows.
    Where distinct rows share a file, the largest on-hand value stands for it.
    """
    per_file = (
        inventory.select(*INVENTORY_KEYS, "file_id", "onsite_onhand_qty")
        .groupBy(*INVENTORY_KEYS, "file_id")
        .agg(F.max("onsite_onhand_qty").alias("onhand"))
    )
    per_key = per_file.groupBy(*INVENTORY_KEYS).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min(F.struct("file_id", "onhand")).alias("first"),
        F.max(F.struct("file_id", "onhand")).alias("last"),
    )
    return per_key.where(F.col("file_count") >= 2).select(
        *INVENTORY_KEYS,
        "file_count",
        F.col("first.file_id").alias("first_file_id"),
        F.col("last.file_id").alias("last_file_id"),
        F.col("first.onhand").alias("first_onhand"),
        F.col("last.onhand").alias("last_onhand"),
        (~F.col("first.onhand").eqNullSafe(F.col("last.onhand"))).alias("changed"),
    )


def nearest_stock(inventory: DataFrame) -> DataFrame:
    """Per day, store and item, the first of ``STOCK_PLACES`` with units, or ``not_ordered``.

    Only a SKU's latest delivered file of the day counts. An item may have
    several SKUs in a store; any of them suffices.
    """
    nearest = F.lit(len(STOCK_PLACES))
    for rank, quantity in reversed(list(enumerate(STOCK_PLACES.values()))):
        nearest = F.when((F.col(quantity) > 0) & ~F.isnan(quantity), rank).otherwise(nearest)
    place = [
        F.col("tm_dim_key").alias("day_key"), F.col("venue_dim_key").alias("venue_key"), F.col("item_dim_key").alias("item_key")
    ]
    by_file = inventory.groupBy(*INVENTORY_KEYS, "venue_dim_key", "item_dim_key", "file_id").agg(F.min(nearest).alias("nearest"))
    # One SKU's files of a day.
    newest = F.max("file_id").over(Window.partitionBy(*INVENTORY_KEYS))
    latest = by_file.withColumn("newest", newest).where(F.col("file_id") == F.col("newest"))
    names = F.array(*[F.lit(name) for name in (*STOCK_PLACES, "not_ordered")])
    return latest.groupBy(*place).agg(F.get(names, F.min("nearest")).alias("cause"))


def out_of_stock_causes(fact: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per day, retailer and cause: the out-of-stock rows, their stores and items, and their share.

    Days without any inventory are left out; a store/item without a row has the cause ``no_record``.
    """
    days = inventory.select(F.col("tm_dim_key").alias("day_key")).distinct()
    labelled = (
        fact.where(F.col("status") == OUT_OF_STOCK)
        .select("day_key", "retailer_key", "venue_key", "item_key")
        .join(days, "day_key", "left_semi")
        .join(nearest_stock(inventory), ["day_key", "venue_key", "item_key"], "left")
        .withColumn("cause", F.coalesce("cause", F.lit("no_record")))
    )
    counted = labelled.groupBy("day_key", "retailer_key", "cause").agg(
        F.count("*").alias("oos_rows"),
        F.count_distinct("venue_key").alias("venues"),
        F.count_distinct("item_key").alias("items"),
    )
    total = F.sum("oos_rows").over(Window.partitionBy("day_key", "retailer_key"))
    return counted.withColumn("oos_share", F.col("oos_rows") / total)
