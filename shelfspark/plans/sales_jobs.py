"""Selling speed, demand spikes, stock cover and the daily snapshots themselves, from sales."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import sales
from shelfspark.plans.config import RUN_DAY, WEEK
from shelfspark.session import table_name, warehouse_for
from shelfspark.sinks.writers import publish_table, read_back, write_partitioned
from shelfspark.sources.tables import read_table

# The weekly versions up to the run day with two full periods behind them.
VELOCITY_VERSIONS = tuple(range(RUN_DAY - 28, RUN_DAY + 1, 7))
# The weekly versions with five weeks of sales behind them.
SPIKE_VERSIONS = tuple(range(RUN_DAY - 49, RUN_DAY + 1, 7))
# The first day of the daily snapshots.
FIRST_DAY = RUN_DAY - 83


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales(read_table(spark, folder, "last_sold", [*sales.SALE_KEYS, "days_not_sold", "quantity"]))


def _publish_versions(new: DataFrame, folder: str, name: str, column: str, versions: Sequence[int]) -> DataFrame:
    """Put the ``versions`` of a catalog table in place of its own of the same days, and return them."""
    spark, table = new.sparkSession, table_name(folder, name)
    own = F.col(column).isin(list(versions))
    if spark.catalog.tableExists(table):
        new = new.unionByName(spark.table(table).where(~own))
    publish_table(new, table, f"{warehouse_for(spark, folder)}/tables")
    return spark.table(table).where(own)


def velocity_ratio_compute(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's selling speed against the period before, as new versions of a catalog table.

    The table's other versions stay; a rerun replaces its own.
    """
    versions = sales.velocity_ratios(_sales(spark, folder), VELOCITY_VERSIONS)
    return _publish_versions(versions, folder, "velocity_ratios", "curr_day_key", VELOCITY_VERSIONS)


def spike_event_compute(spark: SparkSession, folder: str) -> DataFrame:
    """Demand spikes and their resets per item and subcategory, as new versions of a catalog table.

    The table's other versions stay; a rerun replaces its own.
    """
    items = read_table(spark, folder, "item_catalog", ["item_key", "subcat_key"])
    events = sales.demand_spikes(_sales(spark, folder), items, SPIKE_VERSIONS)
    return _publish_versions(events, folder, "demand_spikes", "exec_day_key", SPIKE_VERSIONS)


def add_snapshot_day(spark: SparkSession, last_sold: DataFrame, path: str, day: int) -> None:
    """Write the snapshot of ``day`` next to that of the day before, from which it follows; a rerun replaces it."""
    stored = read_back(spark, path, last_sold.schema)
    sold = sales.latest_sales(last_sold.where(F.col("day_key") == day))
    snapshot = sales.next_snapshot(stored.where(F.col("day_key") == day - 1), sold, day)
    write_partitioned(snapshot, path, ["day_key", "retailer_key"])


def last_sold_snapshot_build(spark: SparkSession, folder: str) -> DataFrame:
    """The daily last-sold snapshots rebuilt from the sales alone.

    The days before the run week are built in one pass. Each day of the week is then
    added from the day before and its own sales, as a nightly run does.
    """
    last_sold = read_table(spark, folder, "last_sold", [*sales.SALE_KEYS, "days_not_sold", "quantity", "net_amount"])
    path = f"{warehouse_for(spark, folder)}/last_sold_snapshots/{uuid.uuid4().hex}"
    history = sales.daily_snapshots(sales.latest_sales(last_sold), FIRST_DAY, WEEK[0] - 1)
    write_partitioned(history, path, ["day_key", "retailer_key"])
    for day in range(WEEK[0], WEEK[1] + 1):
        add_snapshot_day(spark, last_sold, path, day)
    return read_back(spark, path, last_sold.schema)


def stock_cover_publish(spark: SparkSession, folder: str) -> DataFrame:
    """For how many days each store/item's stock lasts, as a table that readers never see half written."""
    columns = [
        "retailer_sku", "store_num", "tm_dim_key", "file_id", "venue_dim_key", "item_dim_key", "onsite_onhand_qty",
        "on_order_qty",
    ]
    table = table_name(folder, "stock_cover")
    cover = sales.stock_cover(read_table(spark, folder, "inventory_fact", columns), _sales(spark, folder))
    publish_table(cover, table, f"{warehouse_for(spark, folder)}/tables")
    return spark.table(table)
