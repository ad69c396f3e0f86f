"""Inventory fact jobs: first-arrival load, latest state and restatement audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import inventory
from shelfspark.session import warehouse_for
from shelfspark.sinks.writers import append_missing, read_back, write_partitioned
from shelfspark.sources.tables import read_table


def inventory_first_arrival_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-duplicate the inventory fact keeping the earliest file's row, and append it.

    The stored data set holds each SKU, store and day once: a load appends
    only the keys that it lacks, so running it again adds nothing.
    """
    result = inventory.first_arrival(read_table(spark, sf_dir, "inventory_fact"))
    path = f"{warehouse_for(spark, sf_dir)}/inventory_first_arrivals"
    append_missing(result, path, inventory.INVENTORY_KEYS)
    return read_back(spark, path, result.schema)


def inventory_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current inventory per SKU, store and day; overwrites only the days delivered."""
    inv = read_table(spark, sf_dir, "inventory_fact")
    result = inventory.latest_state(inv)
    path = f"{warehouse_for(spark, sf_dir)}/inventory_latest_state"
    write_partitioned(result, path, ["tm_dim_key"])
    days = inv.select("tm_dim_key").distinct()
    stored = read_back(spark, path, result.schema)
    return stored.join(days, "tm_dim_key", "left_semi").select(*result.columns)


def inventory_restatement_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inventory keys delivered in several files, with first and last on-hand quantities."""
    inv = read_table(spark, sf_dir, "inventory_fact", ["retailer_sku", "store_num", "tm_dim_key", "file_id", "onsite_onhand_qty"])
    return inventory.restatement_audit(inv.distinct()).where(F.col("file_count") >= 2)
