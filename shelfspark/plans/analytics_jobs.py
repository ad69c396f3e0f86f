"""Reports over the stock-fact history and the weekly run.

Each job classifies the history span with the parameter versions current on
each day (or reads the weekly run's tables) and aggregates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import calendar_date
from shelfspark.operators import analytics, inventory
from shelfspark.operators import osa as osa_ops
from shelfspark.operators.oos import venue_clusters
from shelfspark.plans.config import GAP_RULE, RUN_DAY, WEEK, OsaRun
from shelfspark.plans.oos_jobs import _run_daily, oos_status_daily_load, stock_fact_history, stock_fact_table
from shelfspark.sources.tables import read_table


def oos_rate_by_region_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily out-of-stock rate per region and retailer over the history span."""
    venues = read_table(spark, sf_dir, "venues", ["venue_key", "region"])
    return analytics.oos_rate_by_region_day(stock_fact_history(spark, sf_dir), venues)


def oos_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maximal runs of consecutive out-of-stock days per store/item."""
    return analytics.oos_episodes(stock_fact_history(spark, sf_dir))


def chronic_oos_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items out of stock in at least half their rated stores on 14 or more days."""
    return analytics.chronic_oos_items(stock_fact_history(spark, sf_dir), min_oos_days=14)


def adjustment_impact_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weekly run's out-of-stock counts and rates before and after relabelling."""
    runner = _run_daily(spark, sf_dir, "adjusted_fact")
    return analytics.adjustment_impact_summary(runner.read("stock_fact"), runner.read("adjusted_fact"))


def threshold_version_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Week-over-week change of every item's gap threshold."""
    return analytics.threshold_version_drift(read_table(spark, sf_dir, "gap_thresholds"))


def phantom_inventory_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Out-of-stock labels contradicted by stock on hand in the latest inventory."""
    inv = read_table(
        spark,
        sf_dir,
        "inventory_fact",
        ["retailer_sku", "store_num", "tm_dim_key", "file_id", "item_dim_key", "venue_dim_key", "onsite_onhand_qty", "on_order_qty"],
    )
    return analytics.phantom_inventory_conflicts(stock_fact_history(spark, sf_dir), inventory.latest_state(inv))


def osa_rule_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendor OSA flags against gap-rule labels for the run week, per region."""
    run = OsaRun()
    current = osa_ops.current_rows(read_table(spark, sf_dir, "osa_extract"), run.visible_batch)
    venues = read_table(spark, sf_dir, "venues", ["store_nbr", "venue_key"])
    items = read_table(spark, sf_dir, "item_catalog", ["item_nbr", "item_key"])
    first, last = calendar_date(WEEK[0]), calendar_date(WEEK[1])
    return osa_ops.rule_agreement(current, stock_fact_history(spark, sf_dir), venues, items, first, last)


def top_oos_items_per_retailer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten items out of stock in the most stores on the run day, per retailer."""
    return analytics.top_oos_items(oos_status_daily_load(spark, sf_dir).where(F.col("day_key") == RUN_DAY), 10)


def weekly_oos_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly out-of-stock rate per retailer, weeks starting on Saturdays."""
    return analytics.weekly_oos_trend(stock_fact_history(spark, sf_dir))


def venue_oos_rank_in_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores ranked within their region by last week's out-of-stock rate."""
    venues = read_table(spark, sf_dir, "venues", ["venue_key", "region"])
    return analytics.venue_oos_rank_in_region(stock_fact_history(spark, sf_dir), venues, WEEK[0], WEEK[1])


def subcategory_oos_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily out-of-stock rate per retailer and subcategory."""
    items = read_table(spark, sf_dir, "item_catalog", ["item_key", "subcat_key"])
    return analytics.subcategory_oos_rollup(stock_fact_history(spark, sf_dir), items)


def heavy_hitter_oos_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items holding at least half a percent of all out-of-stock labels."""
    return analytics.heavy_hitter_items(stock_fact_history(spark, sf_dir), 0.005)


def relabel_budget_utilization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the week's relabelling budgets were handed out and spent, per day and retailer."""
    runner = _run_daily(spark, sf_dir, "adjusted_fact")
    return analytics.relabel_budget_utilization(runner.read("budgets"), runner.read("quotas"), runner.read("adjustments"))


def oos_rate_by_cluster_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily out-of-stock rate per retailer and geographic cluster over the history span."""
    clusters = venue_clusters(
        read_table(spark, sf_dir, "venues", ["venue_key", "fips_key"]),
        read_table(spark, sf_dir, "fips_attrs", ["fips_key", "fips_code"]),
        read_table(spark, sf_dir, "fips_clusters", ["fips_code", "cluster_id"]),
    )
    return analytics.oos_rate_by_cluster_day(stock_fact_history(spark, sf_dir), clusters)


def oos_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Day-over-day status changes of store/items per retailer over the history span."""
    return analytics.status_transitions(stock_fact_history(spark, sf_dir))


def threshold_factor_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gap rule's precision and recall on audited shelves, at threshold factors from 0.25 to 1.5."""
    return osa_ops.factor_calibration(
        read_table(spark, sf_dir, "osa_extract"),
        stock_fact_history(spark, sf_dir),
        read_table(spark, sf_dir, "venues", ["venue_key", "store_nbr"]),
        read_table(spark, sf_dir, "item_catalog", ["item_key", "item_nbr"]),
        GAP_RULE,
        [i / 8 for i in range(2, 13)],
    )


def lost_sales_call_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 1,000 store/items with the greatest lost sales of the week, in the order to visit them."""
    first, last = (calendar_date(day) for day in WEEK)
    return osa_ops.lost_sales_call_list(
        read_table(spark, sf_dir, "osa_extract", [*osa_ops.OSA_KEYS, "batch_id", "generated_at", "lost_sales_amt"]),
        OsaRun().visible_batch, first, last, 1000,
    )


def oos_cause_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What inventory says of each day's out-of-stock store/items, per retailer."""
    columns = [*inventory.INVENTORY_KEYS, "file_id", "venue_dim_key", "item_dim_key", *inventory.STOCK_PLACES.values()]
    stock = read_table(spark, sf_dir, "inventory_fact", columns)
    return inventory.out_of_stock_causes(stock_fact_history(spark, sf_dir), stock)


def audit_recovery_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long shelves that audits found empty went without a sale, and whether the gap rule had noticed."""
    return osa_ops.audit_recovery(
        read_table(spark, sf_dir, "osa_extract", ["calendar_dt", "store_nbr", "item_nbr", "audit_oos"]),
        spark.table(stock_fact_table(spark, sf_dir)),
        read_table(spark, sf_dir, "venues", ["venue_key", "store_nbr", "region"]),
        read_table(spark, sf_dir, "item_catalog", ["item_key", "item_nbr"]),
    )
