"""Reports over the stock fact: rates, rollups, episodes, rankings and drift.

All of them are grouped aggregates (partial aggregation before the shuffle)
or windows whose partitions are bounded by the calendar or by the stores of
one item, never by the size of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.facts import deal_by_key, pick_per_key
from shelfspark.functions.dates import day_key_to_date, saturday_on_or_before
from shelfspark.operators.oos import IN_STOCK, OUT_OF_STOCK



def _rated() -> F.Column:
    return F.col("status").isin(IN_STOCK, OUT_OF_STOCK)


def _oos() -> F.Column:
    return F.col("status") == OUT_OF_STOCK


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def oos_rate_by_region_day(fact: DataFrame, venues: DataFrame) -> DataFrame:
    """Daily out-of-stock rate per region and retailer; status 3 is ignored.

    Stores are counted before they meet their region, so the fact isn't shuffled.
    """
    per_venue = fact.where(_rated()).groupBy("day_key", "retailer_key", "venue_key").agg(
        F.count(F.lit(1)).alias("rated_count"), F.count_if(_oos()).alias("oos_count")
    )
    with_region = per_venue.join(venues.select("venue_key", "region"), "venue_key")
    out = with_region.groupBy("day_key", "region", "retailer_key").agg(
        F.sum("rated_count").alias("rated_count"), F.sum("oos_count").alias("oos_count")
    )
    return out.withColumn("oos_rate", F.col("oos_count") / F.col("rated_count"))


def oos_episodes(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive out-of-stock days per store/item.

    Consecutive status-2 days share ``day_key - dense_rank``, so two rows of
    one store/item on the same day fall in the same run; each window holds
    one store/item's out-of-stock days, bounded by the calendar.
    """
    oos = fact.where(_oos()).select("retailer_key", "venue_key", "item_key", "day_key", "sales_gap")
    w = Window.partitionBy("retailer_key", "venue_key", "item_key").orderBy("day_key")
    runs = oos.withColumn("run", F.col("day_key") - F.dense_rank().over(w))
    out = runs.groupBy("retailer_key", "venue_key", "item_key", "run").agg(
        F.min("day_key").alias("start_day_key"),
        F.max("day_key").alias("end_day_key"),
        F.max("sales_gap").alias("max_sales_gap"),
    )
    return out.select(
        "retailer_key",
        "venue_key",
        "item_key",
        "start_day_key",
        "end_day_key",
        (F.col("end_day_key") - F.col("start_day_key") + 1).cast("int").alias("days"),
        "max_sales_gap",
    )


def chronic_oos_items(fact: DataFrame, min_oos_days: int = 14) -> DataFrame:
    """Items out of stock in at least half their rated stores on ``min_oos_days`` or more days."""
    daily = (
        fact.where(_rated())
        .groupBy("retailer_key", "item_key", "day_key")
        .agg(F.count(F.lit(1)).alias("rated"), F.count_if(_oos()).alias("oos"))
    )
    per_item = daily.groupBy("retailer_key", "item_key").agg(
        F.count(F.lit(1)).alias("rated_days"),
        F.count_if(F.col("oos") * 2 >= F.col("rated")).alias("oos_days"),
    )
    return per_item.where(F.col("oos_days") >= min_oos_days).withColumn(
        "oos_day_share", F.col("oos_days") / F.col("rated_days")
    )


def adjustment_impact_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day and retailer, out-of-stock counts and rates before and after relabelling."""
    keys = ["day_key", "retailer_key"]
    b = before.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(_oos()).alias("oos_before"),
        F.count_if(_rated()).alias("rated_before"),
    )
    a = after.groupBy(*keys).agg(
        F.count_if(_oos()).alias("oos_after"), F.count_if(_rated()).alias("rated_after")
    )
    j = b.join(a, keys, "left")
    return j.select(
        *keys,
        "fact_rows",
        "oos_before",
        F.coalesce("oos_after", F.lit(0)).alias("oos_after"),
        (F.col("oos_before") - F.coalesce("oos_after", F.lit(0))).alias("relabelled"),
        _rate("oos_before", "rated_before").alias("rate_before"),
        _rate("oos_after", "rated_after").alias("rate_after"),
    )


def threshold_version_drift(gap_thresholds: DataFrame) -> DataFrame:
    """Each threshold version paired with the item's previous version, with the change ratio.

    Each window holds one item's versions (one per week), so it is bounded
    by the calendar.
    """
    versions = gap_thresholds.select("retailer_key", "item_key", "end_day_key", "gap_p95").distinct()
    w = Window.partitionBy("retailer_key", "item_key").orderBy("end_day_key")
    paired = versions.select(
        "retailer_key",
        "item_key",
        F.lag("end_day_key").over(w).alias("prev_end_day_key"),
        "end_day_key",
        F.lag("gap_p95").over(w).alias("prev_gap_p95"),
        "gap_p95",
    )
    return paired.where(
        F.col("prev_end_day_key").isNotNull()
        & F.col("prev_gap_p95").isNotNull()
        & F.col("gap_p95").isNotNull()
    ).withColumn("change_ratio", F.try_divide(F.col("gap_p95"), F.col("prev_gap_p95")))


def phantom_inventory_conflicts(fact: DataFrame, latest_inventory: DataFrame) -> DataFrame:
    """Out-of-stock store/item/days where the inventory shows stock on hand.

    ``latest_inventory`` is the latest delivered row per SKU, store and day. Of
    several SKUs of one item, the one with the most stock on hand counts.
    """
    stocked = latest_inventory.where(F.col("onsite_onhand_qty") > 0).select(
        F.col("tm_dim_key").alias("day_key"),
        F.col("venue_dim_key").alias("venue_key"),
        F.col("item_dim_key").alias("item_key"),
        "onsite_onhand_qty",
        "on_order_qty",
    )
    inv = pick_per_key(stocked, ["day_key", "venue_key", "item_key"], ["onsite_onhand_qty", "on_order_qty"])
    oos = fact.where(_oos()).select("day_key", "retailer_key", "venue_key", "item_key", "sales_gap")
    return oos.join(inv, ["day_key", "venue_key", "item_key"]).select(
        "day_key", "retailer_key", "venue_key", "item_key", "sales_gap", "onsite_onhand_qty", "on_order_qty"
    )


def top_oos_items(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per retailer, the ``k`` items out of stock in the most stores; ties by smaller item key.

    The constant ``k`` lets Spark cut each partition to its local top ``k``
    before the shuffle (``WindowGroupLimit``), so a retailer with millions of
    items does not send them all to one task.
    """
    counts = (
        fact.where(_oos())
        .groupBy("retailer_key", "item_key")
        .agg(F.count(F.lit(1)).alias("oos_venues"))
    )
    w = Window.partitionBy("retailer_key").orderBy(F.col("oos_venues").desc(), F.col("item_key").asc())
    return (
        counts.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .select("retailer_key", F.col("rank_no").cast("int").alias("rank_no"), "item_key", "oos_venues")
    )


def weekly_oos_trend(fact: DataFrame) -> DataFrame:
    """Weekly out-of-stock rate per retailer, weeks starting on Saturdays."""
    weeks = fact.withColumn("week_start", saturday_on_or_before(day_key_to_date("day_key")))
    out = weeks.groupBy("retailer_key", "week_start").agg(
        F.count_if(_rated()).alias("rated_count"),
        F.count_if(_oos()).alias("oos_count"),
        F.count_distinct("day_key").alias("days"),
    )
    return out.select(
        "retailer_key", "week_start", "rated_count", "oos_count", _rate("oos_count", "rated_count").alias("oos_rate"), "days"
    )


def venue_oos_rank_in_region(fact: DataFrame, venues: DataFrame, first: int, last: int) -> DataFrame:
    """Stores ranked within their region by out-of-stock rate over ``[first, last]``.

    Ties share a rank; each window holds one region's stores.
    """
    rated = fact.where(F.col("day_key").between(first, last) & _rated())
    per_venue = rated.groupBy("venue_key").agg(
        F.count(F.lit(1)).alias("rated_count"), F.count_if(_oos()).alias("oos")
    )
    with_region = per_venue.join(venues.select("venue_key", "region"), "venue_key").withColumn(
        "oos_rate", F.col("oos") / F.col("rated_count")
    )
    w = Window.partitionBy("region").orderBy(F.col("oos_rate").desc())
    return with_region.select(
        "venue_key", "region", "rated_count", "oos_rate", F.rank().over(w).cast("int").alias("rank_in_region")
    )


def subcategory_oos_rollup(fact: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Daily out-of-stock rate per retailer and subcategory (null for items without one)."""
    rated = fact.where(_rated()).select("day_key", "retailer_key", "item_key", "status")
    with_subcat = rated.join(item_catalog.select("item_key", "subcat_key"), "item_key", "left")
    out = with_subcat.groupBy("day_key", "retailer_key", "subcat_key").agg(
        F.count(F.lit(1)).alias("rated_count"),
        F.count_if(_oos()).alias("oos_count"),
        F.count_distinct("item_key").alias("items"),
    )
    return out.select(
        "day_key",
        "retailer_key",
        "subcat_key",
        "rated_count",
        "oos_count",
        (F.col("oos_count") / F.col("rated_count")).alias("oos_rate"),
        "items",
    )


def heavy_hitter_items(fact: DataFrame, report_share: float = 0.005) -> DataFrame:
    """Items holding at least ``report_share`` of all out-of-stock labels.

    Per-item counts are combined map-side before the shuffle, so one pass
    moves at most one partial count per item and partition; the counts are
    exact, which meets any error bound a frequency sketch would promise.
    """
    per_item = fact.where(_oos()).groupBy("item_key").agg(F.count(F.lit(1)).alias("oos_rows_est"))
    total = per_item.agg(F.sum("oos_rows_est")).scalar()
    return per_item.where(F.col("oos_rows_est") >= F.lit(report_share) * total).select(
        "item_key", "oos_rows_est", (F.col("oos_rows_est") / total).alias("share_est")
    )


def relabel_budget_utilization(budgets: DataFrame, quotas: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per day and retailer: relabelling budget, quotas handed out and rows relabelled.

    Counts the items whose admitted quotas exceed their budget (the last
    cluster keeps its whole quota) and the budgeted items relabelled below
    budget (clusters without in-stock rows carry no weight). All inputs are
    at item grain or smaller, aggregated before they are joined.
    """
    item = ["day_key", "retailer_key", "item_key"]
    q = quotas.groupBy(*item).agg(F.sum("quota").alias("allocated"))
    r = adjustments.groupBy(*item).agg(F.count(F.lit(1)).alias("relabelled"))
    per_item = (
        budgets.select(*item, F.col("total_adjust_count").alias("budget"))
        .join(q, item, "left")
        .join(r, item, "left")
        .na.fill(0, subset=["allocated", "relabelled"])
    )
    return per_item.groupBy("day_key", "retailer_key").agg(
        F.count_if(F.col("budget") > 0).alias("items_budgeted"),
        F.sum("budget").cast("bigint").alias("budget"),
        F.sum("allocated").cast("bigint").alias("allocated"),
        F.sum("relabelled").cast("bigint").alias("relabelled"),
        F.count_if(F.col("allocated") > F.col("budget")).alias("over_allocated_items"),
        F.count_if((F.col("budget") > 0) & (F.col("relabelled") < F.col("budget"))).alias("under_relabelled_items"),
    )


def oos_rate_by_cluster_day(fact: DataFrame, clusters: DataFrame) -> DataFrame:
    """Daily out-of-stock rate per retailer and geographic cluster (resolved stores only)."""
    rated = fact.where(_rated()).select("day_key", "retailer_key", "venue_key", "status").join(clusters, "venue_key")
    out = rated.groupBy("day_key", "retailer_key", "cluster_id").agg(
        F.count(F.lit(1)).alias("rated_count"),
        F.count_if(_oos()).alias("oos_count"),
        F.count_distinct("venue_key").alias("stores"),
    )
    return out.withColumn("oos_rate", F.col("oos_count") / F.col("rated_count"))


def status_transitions(fact: DataFrame) -> DataFrame:
    """Per day and retailer, how many store/items moved between statuses since the day before.

    A store/item's previous status is its row of the previous calendar day
    (a gap of more than one day counts as no previous row). Each window holds
    one store/item's days, bounded by the calendar.
    """
    place = ["retailer_key", "venue_key", "item_key"]
    w = Window.partitionBy(*place).orderBy("day_key")
    fact = deal_by_key(fact.select("day_key", *place, "status"), place, fact.count())
    prev_day = F.lag("day_key").over(w)
    prev_status = F.lag("status").over(w)
    steps = fact.select(
        "day_key",
        "retailer_key",
        "status",
        F.when(prev_day == F.col("day_key") - 1, prev_status).alias("prev_status"),
    ).where(F.col("prev_status").isNotNull())
    counts = steps.groupBy("day_key", "retailer_key", "prev_status", "status").agg(
        F.count(F.lit(1)).alias("store_items")
    )
    return counts.select(
        "day_key",
        "retailer_key",
        F.col("prev_status").cast("int").alias("from_status"),
        F.col("status").cast("int").alias("to_status"),
        "store_items",
    )
