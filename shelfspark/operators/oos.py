"""Out-of-stock analytics: label store/item/days from sales gaps, then relabel a bounded few.

The flow, per run day ``d``:

1. Each item's gap threshold is its 95th-percentile sales gap, shortened when
   it sells faster now than in the base period (velocity).
2. A demand spike gives an item (or every item of a subcategory) a tight
   threshold that relaxes day by day after the spike's reset.
3. Each store/item is labelled 1 (in stock), 2 (out of stock) or 3 (no threshold).
4. Per geographic cluster the in-stock rate is uplifted by 10%; the summed
   uplift is a budget of status-2 rows that may be relabelled 1, shared among
   clusters by weight and spent on the most marginal stores.

Parameters are versioned tables; a run picks a version per table for each day
through a *version calendar* ``(day_key, threshold_day, base_day, curr_day,
spike_day, reset_day)``. Parameters are assembled at (period, retailer, item)
grain before they meet the store-level fact, so the fact is joined once; a
period is the days that read the same versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.keys import hex_tiebreak
from shelfspark.operators.facts import deal_by_key

FACT_KEYS = ["day_key", "retailer_key", "venue_key", "item_key"]
ITEM_KEYS = ["day_key", "retailer_key", "item_key"]
PERIOD_KEYS = ["period", "retailer_key", "item_key"]

# Column order of the daily stock fact.
STOCK_FACT_COLUMNS = [
    "day_key",
    "retailer_key",
    "venue_key",
    "item_key",
    "sales_gap",
    "quantity",
    "net_amount",
    "status",
    "gap_threshold",
    "raw_gap_threshold",
    "velocity_ratio",
    "item_spike_day_key",
    "item_reset_day_key",
    "subcat_spike_day_key",
    "subcat_reset_day_key",
]

IN_STOCK, OUT_OF_STOCK, NO_THRESHOLD = 1, 2, 3


@dataclass(frozen=True)
class GapRule:
    """Classification parameters.

    ``min_gap``: shorter gaps are never out of stock. ``history_limit``: longer
    gaps (and unknown ones) are dropped. ``spike_duration``: days a spike keeps
    full force after its reset. ``threshold_factor``: multiplier on the main
    threshold. ``retailers``: the retailers classified.
    """

    min_gap: int
    history_limit: int
    spike_duration: int
    threshold_factor: float
    retailers: tuple[int, ...]


@dataclass(frozen=True)
class Versions:
    """Which version of each parameter table a run reads."""

    threshold_day: int
    base_day: int
    curr_day: int
    spike_day: int
    reset_day: int


# --------------------------------------------------------------------------
# Version calendars
# --------------------------------------------------------------------------


def _day_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("day_key"))


def fixed_version_calendar(
    spark: SparkSession, first: int, last: int, versions: Versions
) -> DataFrame:
    """Every day of ``[first, last]`` reading the same parameter versions.

    The versions are data, not literals, so the joins on them stay
    broadcast hash joins instead of being folded into nested loops.
    """
    v = versions
    rows = [(d, v.threshold_day, v.base_day, v.curr_day, v.spike_day, v.reset_day) for d in range(first, last + 1)]
    return spark.createDataFrame(
        rows, "day_key int, threshold_day int, base_day int, curr_day int, spike_day int, reset_day int"
    )


def _latest_version_per_day(days: DataFrame, version_keys: DataFrame, name: str) -> DataFrame:
    """For each day, the largest version key at or before it (null if none).

    Both inputs are at day grain (at most one row per calendar day), so the
    ordered window below runs over a table bounded by the calendar span, not
    by the data volume.
    """
    marks = version_keys.select(
        F.col("v").alias("k"), F.col("v"), F.lit(0).alias("is_day")
    ).unionByName(days.select(F.col("day_key").alias("k"), F.lit(None).cast("int").alias("v"), F.lit(1).alias("is_day")))
    w = Window.orderBy("k", "is_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        marks.withColumn(name, F.last("v", ignorenulls=True).over(w))
        .where(F.col("is_day") == 1)
        .select(F.col("k").alias("day_key"), name)
    )


def as_of_version_calendar(
    spark: SparkSession,
    first: int,
    last: int,
    gap_thresholds: DataFrame,
    velocity: DataFrame,
    spike_events: DataFrame,
    base_offset: int = 364,
) -> DataFrame:
    """Each day of ``[first, last]`` reading the latest version at or before it.

    The velocity base version is the current one minus ``base_offset`` days.
    A day with no earlier version gets nulls, so its rows have no threshold.
    """
    days = _day_range(spark, first, last)

    def keys(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.col(col).cast("int").alias("v")).where(F.col("v") <= last).distinct()

    gap = _latest_version_per_day(days, keys(gap_thresholds, "end_day_key"), "threshold_day")
    cur = _latest_version_per_day(days, keys(velocity, "curr_day_key"), "curr_day")
    spk = _latest_version_per_day(days, keys(spike_events, "exec_day_key"), "spike_day")
    return (
        gap.join(cur, "day_key")
        .join(spk, "day_key")
        .select(
            "day_key",
            "threshold_day",
            (F.col("curr_day") - base_offset).alias("base_day"),
            "curr_day",
            "spike_day",
            F.col("spike_day").alias("reset_day"),
        )
    )


def version_periods(calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The calendar's first day of each set of versions, and each day's ``period``: that first day.

    Days that read the same versions share their parameters. The calendar has a
    row per run day, so it passes through the driver.
    """
    spark, first, periods = calendar.sparkSession, {}, []
    for day, *versions in sorted(map(tuple, calendar.collect()), key=lambda row: row[0]):
        periods.append((day, first.setdefault(tuple(versions), day)))
    starts = [(day, *versions) for versions, day in first.items()]
    return spark.createDataFrame(starts, calendar.schema), spark.createDataFrame(periods, "day_key int, period int")


# --------------------------------------------------------------------------
# Parameters at (day, retailer, item) grain
# --------------------------------------------------------------------------


def _in_retailers(df: DataFrame, retailers: Sequence[int]) -> DataFrame:
    return df.where(F.col("retailer_key").isin(list(retailers)))


def _calendar(calendar: DataFrame) -> DataFrame:
    # One row per run day: the size is bounded by the run's day span.
    return F.broadcast(calendar)


def gap_threshold_rows(
    gap_thresholds: DataFrame,
    item_catalog: DataFrame,
    calendar: DataFrame,
    retailers: Sequence[int],
) -> DataFrame:
    """``(day_key, retailer_key, item_key, raw_gap_threshold)`` of each day's version.

    Repeated version rows count once; items missing from the catalog get no
    threshold.
    """
    gaps = _in_retailers(gap_thresholds, retailers).dropDuplicates(
        ["end_day_key", "retailer_key", "item_key"]
    )
    gaps = gaps.join(item_catalog.select("item_key"), "item_key", "left_semi")
    return gaps.join(
        _calendar(calendar), F.col("end_day_key") == F.col("threshold_day")
    ).select(*ITEM_KEYS, F.col("gap_p95").alias("raw_gap_threshold"))


def velocity_rows(velocity: DataFrame, calendar: DataFrame, retailers: Sequence[int]) -> DataFrame:
    """``(day_key, retailer_key, item_key, velocity_ratio)`` of each day's version."""
    vel = _in_retailers(velocity, retailers).dropDuplicates(
        ["base_day_key", "curr_day_key", "retailer_key", "item_key"]
    )
    cal = _calendar(calendar)
    return vel.join(
        cal,
        (F.col("base_day_key") == F.col("base_day")) & (F.col("curr_day_key") == F.col("curr_day")),
    ).select(*ITEM_KEYS, "velocity_ratio")


def spike_rows(
    spike_events: DataFrame, scope: str, calendar: DataFrame, retailers: Sequence[int]
) -> DataFrame:
    """``(day_key, retailer_key, scope_key, spike_day_key, reset_day_key)`` per run day.

    The spike (reset) day is the latest spike (reset) event of the key in the
    day's spike (reset) version. Keys with resets but no spike are dropped.
    """
    ev = _in_retailers(spike_events, retailers).where(F.col("scope") == scope)
    per_version = ev.groupBy("exec_day_key", "retailer_key", "scope_key").agg(
        F.max(F.when(F.col("event") == "spike", F.col("event_day_key"))).alias("spike_day_key"),
        F.max(F.when(F.col("event") == "reset", F.col("event_day_key"))).alias("reset_day_key"),
    )
    cal = _calendar(calendar)
    spikes = per_version.join(cal, F.col("exec_day_key") == F.col("spike_day")).select(
        "day_key", "retailer_key", "scope_key", "spike_day_key"
    )
    resets = per_version.join(cal, F.col("exec_day_key") == F.col("reset_day")).select(
        "day_key", "retailer_key", "scope_key", "reset_day_key"
    )
    return (
        spikes.where(F.col("spike_day_key").isNotNull())
        .join(resets, ["day_key", "retailer_key", "scope_key"], "left")
        .select("day_key", "retailer_key", "scope_key", "spike_day_key", "reset_day_key")
    )


def spike_threshold(day: Column, spike_day: Column, reset_day: Column, rule: GapRule) -> Column:
    """The spike gap threshold: -1 while the spike holds, then growing by a day a day.

    ``e = day - reset_day`` (0 without a reset); the threshold is -1 while
    ``e < spike_duration`` and ``e - spike_duration + min_gap`` after. Null
    without a spike.
    """
    elapsed = day - F.coalesce(reset_day, day)
    return F.when(spike_day.isNull(), F.lit(None).cast("int")).when(
        elapsed < rule.spike_duration, F.lit(-1)
    ).otherwise((elapsed - rule.spike_duration + rule.min_gap).cast("int"))


def adjusted_gap_threshold(raw: Column, ratio: Column) -> Column:
    """``raw / ratio`` when the item sells faster than in the base period, else ``raw``."""
    return F.when(ratio > 1, raw / ratio).otherwise(raw)


def item_parameters(
    gap_thresholds: DataFrame,
    velocity: DataFrame,
    spike_events: DataFrame,
    item_catalog: DataFrame,
    calendar: DataFrame,
    retailers: Sequence[int],
) -> DataFrame:
    """All classification parameters at (day, retailer, item) grain.

    Each source yields at most one row per key; a union and one grouped
    ``max`` merges them in a single shuffle, without chained outer joins.
    Subcategory spikes reach every catalog item of the subcategory. Items
    without a threshold row have no parameters at all, even if they sell
    faster or spiked; a row whose threshold is null keeps them.
    """
    gaps = gap_threshold_rows(gap_thresholds, item_catalog, calendar, retailers).withColumn("rated", F.lit(True))
    vel = velocity_rows(velocity, calendar, retailers)
    items = spike_rows(spike_events, "item", calendar, retailers).select(
        "day_key",
        "retailer_key",
        F.col("scope_key").alias("item_key"),
        F.col("spike_day_key").alias("item_spike_day_key"),
        F.col("reset_day_key").alias("item_reset_day_key"),
    )
    subcats = (
        spike_rows(spike_events, "subcat", calendar, retailers)
        .join(
            item_catalog.select("item_key", F.col("subcat_key").alias("scope_key")).where(
                F.col("scope_key").isNotNull()
            ),
            "scope_key",
        )
        .select(
            *ITEM_KEYS,
            F.col("spike_day_key").alias("subcat_spike_day_key"),
            F.col("reset_day_key").alias("subcat_reset_day_key"),
        )
    )
    merged = (
        gaps.unionByName(vel, allowMissingColumns=True)
        .unionByName(items, allowMissingColumns=True)
        .unionByName(subcats, allowMissingColumns=True)
    )
    by_item = merged.groupBy(*ITEM_KEYS).agg(
        F.max("rated").alias("rated"),
        F.max("raw_gap_threshold").alias("raw_gap_threshold"),
        F.max("velocity_ratio").alias("velocity_ratio"),
        F.max("item_spike_day_key").alias("item_spike_day_key"),
        F.max("item_reset_day_key").alias("item_reset_day_key"),
        F.max("subcat_spike_day_key").alias("subcat_spike_day_key"),
        F.max("subcat_reset_day_key").alias("subcat_reset_day_key"),
    )
    return by_item.where("rated").drop("rated")


def velocity_adjusted_threshold(
    gap_thresholds: DataFrame,
    velocity: DataFrame,
    item_catalog: DataFrame,
    calendar: DataFrame,
    retailers: Sequence[int],
) -> DataFrame:
    """Each catalog item's threshold of the day's version, shortened by velocity.

    Columns: ``day_key, retailer_key, item_key, raw_gap_threshold,
    velocity_ratio, gap_threshold``.
    """
    gaps = gap_threshold_rows(gap_thresholds, item_catalog, calendar, retailers)
    vel = velocity_rows(velocity, calendar, retailers)
    return gaps.join(vel, ITEM_KEYS, "left").select(
        *ITEM_KEYS,
        "raw_gap_threshold",
        "velocity_ratio",
        adjusted_gap_threshold(F.col("raw_gap_threshold"), F.col("velocity_ratio")).alias(
            "gap_threshold"
        ),
    )


def item_spike_threshold(
    spike_events: DataFrame, calendar: DataFrame, rule: GapRule
) -> DataFrame:
    """The spike threshold of each spiked item on each calendar day.

    Columns: ``day_key, retailer_key, item_key, spike_day_key, reset_day_key,
    spike_threshold``.
    """
    rows = spike_rows(spike_events, "item", calendar, rule.retailers)
    return rows.select(
        "day_key",
        "retailer_key",
        F.col("scope_key").alias("item_key"),
        "spike_day_key",
        "reset_day_key",
        spike_threshold(F.col("day_key"), F.col("spike_day_key"), F.col("reset_day_key"), rule).alias(
            "spike_threshold"
        ),
    )


def subcategory_spike_threshold(
    spike_events: DataFrame, item_catalog: DataFrame, calendar: DataFrame, rule: GapRule
) -> DataFrame:
    """The subcategory spike threshold, handed down to every catalog item of it.

    Columns: ``day_key, retailer_key, item_key, subcat_key, spike_day_key,
    reset_day_key, spike_threshold``.
    """
    rows = spike_rows(spike_events, "subcat", calendar, rule.retailers)
    items = item_catalog.select("item_key", F.col("subcat_key")).where(F.col("subcat_key").isNotNull())
    return rows.join(items, rows.scope_key == items.subcat_key).select(
        "day_key",
        "retailer_key",
        "item_key",
        "subcat_key",
        "spike_day_key",
        "reset_day_key",
        spike_threshold(F.col("day_key"), F.col("spike_day_key"), F.col("reset_day_key"), rule).alias(
            "spike_threshold"
        ),
    )


# --------------------------------------------------------------------------
# Classification
# --------------------------------------------------------------------------


def eligible_snapshots(last_sold: DataFrame, first: int, last: int, rule: GapRule) -> DataFrame:
    """The last-sold rows a run classifies, repeats included.

    Keeps the run's days and retailers, known (positive) venues and items,
    and gaps within the history limit; unknown (null) gaps drop.
    """
    return last_sold.where(
        F.col("day_key").between(first, last)
        & F.col("retailer_key").isin(list(rule.retailers))
        & (F.col("venue_key") > 0)
        & (F.col("item_key") > 0)
        & (F.col("days_not_sold") <= rule.history_limit)
    ).select("day_key", "retailer_key", "venue_key", "item_key", "days_not_sold", "quantity", "net_amount")


def classify_stock_status(snapshots: DataFrame, parameters: DataFrame, rule: GapRule) -> DataFrame:
    """Label each store/item/day 1, 2 or 3; the first matching rule wins.

    1. no gap threshold -> 3, even when the item spiked;
    2. gap below ``min_gap`` -> 1;
    3. gap at least ``threshold_factor`` x threshold -> 2;
    4. gap at least the item spike threshold -> 2;
    5. gap at least the subcategory spike threshold -> 2;
    6. otherwise -> 1.

    ``snapshots`` comes from :func:`eligible_snapshots`, with each day's period;
    ``parameters`` from :func:`item_parameters`, by period.
    """
    joined = snapshots.join(parameters, PERIOD_KEYS, "left")
    gap = F.col("days_not_sold")
    day = F.col("day_key")
    item_spike = F.col("item_spike_day_key")
    subcat_spike = F.col("subcat_spike_day_key")
    item_reset = F.when(item_spike.isNotNull(), F.col("item_reset_day_key"))
    subcat_reset = F.when(subcat_spike.isNotNull(), F.col("subcat_reset_day_key"))
    threshold = adjusted_gap_threshold(F.col("raw_gap_threshold"), F.col("velocity_ratio"))
    item_thr = spike_threshold(day, item_spike, item_reset, rule)
    subcat_thr = spike_threshold(day, subcat_spike, subcat_reset, rule)
    status = (
        F.when(threshold.isNull(), NO_THRESHOLD)
        .when(gap < rule.min_gap, IN_STOCK)
        .when(gap >= threshold * F.lit(float(rule.threshold_factor)), OUT_OF_STOCK)
        .when(gap >= item_thr, OUT_OF_STOCK)
        .when(gap >= subcat_thr, OUT_OF_STOCK)
        .otherwise(IN_STOCK)
    )
    return joined.select(
        "day_key",
        "retailer_key",
        "venue_key",
        "item_key",
        gap.alias("sales_gap"),
        "quantity",
        "net_amount",
        status.cast("int").alias("status"),
        threshold.alias("gap_threshold"),
        "raw_gap_threshold",
        "velocity_ratio",
        item_spike.alias("item_spike_day_key"),
        item_reset.alias("item_reset_day_key"),
        subcat_spike.alias("subcat_spike_day_key"),
        subcat_reset.alias("subcat_reset_day_key"),
    )


def stock_fact(
    last_sold: DataFrame,
    gap_thresholds: DataFrame,
    velocity: DataFrame,
    spike_events: DataFrame,
    item_catalog: DataFrame,
    calendar: DataFrame,
    first: int,
    last: int,
    rule: GapRule,
) -> DataFrame:
    """The stock fact of days ``[first, last]`` with the calendar's versions; exact repeats count once.

    The snapshots are shuffled once: dealt out by item and period, they meet
    their repeats and their parameters in the same task. An item's rows of one
    period are bounded by its stores and the days between versions.
    """
    starts, periods = version_periods(calendar)
    params = item_parameters(gap_thresholds, velocity, spike_events, item_catalog, starts, rule.retailers)
    snapshots = eligible_snapshots(last_sold, first, last, rule)
    rows = snapshots.count()
    dated = snapshots.join(F.broadcast(periods), "day_key")
    return classify_stock_status(
        deal_by_key(dated, PERIOD_KEYS, rows).dropDuplicates(),
        deal_by_key(params.withColumnRenamed("day_key", "period"), PERIOD_KEYS, rows),
        rule,
    )


# --------------------------------------------------------------------------
# Bounded relabelling
# --------------------------------------------------------------------------


def venue_clusters(venues: DataFrame, fips_attrs: DataFrame, fips_clusters: DataFrame) -> DataFrame:
    """``(venue_key, cluster_id)`` for venues that resolve venue -> county -> code -> cluster.

    Codes match as exact text; repeated cluster rows count once; venues that
    do not resolve are left out.
    """
    clusters = fips_clusters.select("fips_code", "cluster_id").dropDuplicates(["fips_code"])
    return (
        venues.select("venue_key", "fips_key")
        .join(fips_attrs.select("fips_key", "fips_code"), "fips_key")
        .join(clusters, "fips_code")
        .select("venue_key", "cluster_id")
    )


def _uplift_fraction(uplift: Decimal | str | float) -> Fraction:
    frac = Fraction(Decimal(str(uplift)))
    if frac < 1:
        raise ValueError("uplift must be at least 1")
    return frac


def weight_units(s: Column, n: Column, uplift: Decimal) -> Column:
    """Integer cluster weight: ``min((p - q) s, q (n - s))`` for uplift ``p/q``.

    The weight ``n x (min(uplift x s/n, 1) - s/n)`` equals this over ``q``,
    so quotas can be shared out in exact integer arithmetic.
    """
    frac = _uplift_fraction(uplift)
    p, q = frac.numerator, frac.denominator
    return F.least(s * F.lit(p - q), (n - s) * F.lit(q)).cast("bigint")


def cluster_stock_rates(
    fact: DataFrame,
    item_catalog: DataFrame,
    clusters: DataFrame,
    uplift: Decimal = Decimal("1.1"),
) -> DataFrame:
    """In-stock and rated counts, uplifted rate and weight per item and cluster.

    Uses fact rows with status 1 or 2 whose item is in the catalog and whose
    venue resolves to a cluster (``clusters`` from :func:`venue_clusters`).
    """
    frac = _uplift_fraction(uplift)
    rated = (
        fact.where(F.col("status").isin(IN_STOCK, OUT_OF_STOCK))
        .select("day_key", "retailer_key", "venue_key", "item_key", "status")
        .join(item_catalog.select("item_key"), "item_key", "left_semi")
        .join(clusters, "venue_key")
    )
    counts = rated.groupBy("day_key", "retailer_key", "item_key", "cluster_id").agg(
        F.count_if(F.col("status") == IN_STOCK).alias("in_stock_count"),
        F.count(F.lit(1)).alias("rated_count"),
    )
    s, n = F.col("in_stock_count"), F.col("rated_count")
    rate = s / n
    return counts.select(
        "day_key",
        "retailer_key",
        "item_key",
        "cluster_id",
        "in_stock_count",
        "rated_count",
        rate.alias("in_stock_rate"),
        F.least(rate * F.lit(float(uplift)), F.lit(1.0)).alias("adjusted_rate"),
        (weight_units(s, n, uplift) / F.lit(float(frac.denominator))).alias("adjust_weight"),
    )


def adjustment_budget(cluster_stats: DataFrame, uplift: Decimal = Decimal("1.1")) -> DataFrame:
    """How many status-2 rows each day/retailer/item may relabel.

    ``T = min(round_half_even(uplift x S), N) - S`` with ``S`` and ``N`` the
    summed in-stock and rated counts. The product is exact decimal
    arithmetic, so 60.5 rounds to 60 where a double would give 61.
    """
    sums = cluster_stats.groupBy("day_key", "retailer_key", "item_key").agg(
        F.sum("in_stock_count").alias("total_in_stock_count"),
        F.sum("rated_count").alias("total_rated_count"),
        F.sum("adjust_weight").alias("total_adjust_weight"),
    )
    s, n = F.col("total_in_stock_count"), F.col("total_rated_count")
    uplifted = F.bround(s.cast("decimal(20,0)") * F.lit(Decimal(str(uplift))), 0)
    budget = (F.least(uplifted, n.cast("decimal(21,0)")) - s).cast("bigint")
    return sums.select(
        "day_key",
        "retailer_key",
        "item_key",
        "total_in_stock_count",
        "total_rated_count",
        budget.alias("total_adjust_count"),
        "total_adjust_weight",
    )


def allocate_cluster_quotas(
    cluster_stats: DataFrame,
    budgets: DataFrame,
    seed: int = 20200501,
    uplift: Decimal = Decimal("1.1"),
) -> DataFrame:
    """Share each item's budget among its clusters and admit clusters in weight order.

    ``quota = min(ceil(w T / W), n - s)`` in integers. Clusters are ordered
    by weight descending, then by a seeded MD5 tie-break; a cluster is
    admitted while the quotas before it sum to less than ``T``, and the last
    one admitted keeps its whole quota. The window is per item, whose size is
    bounded by the number of clusters.
    """
    units = cluster_stats.select(
        "day_key",
        "retailer_key",
        "item_key",
        "cluster_id",
        "in_stock_count",
        "rated_count",
        weight_units(F.col("in_stock_count"), F.col("rated_count"), uplift).alias("weight_units"),
    )
    group = Window.partitionBy("day_key", "retailer_key", "item_key")
    units = units.withColumn("total_units", F.sum("weight_units").over(group))
    budget = budgets.select("day_key", "retailer_key", "item_key", F.col("total_adjust_count").alias("budget"))
    candidates = units.join(budget, ["day_key", "retailer_key", "item_key"]).where(
        (F.col("weight_units") > 0) & (F.col("budget") > 0)
    )
    # Ceiling of w * T / W in exact integer arithmetic.
    share = F.expr("(weight_units * budget + total_units - 1) div total_units")
    quota = F.least(share, (F.col("rated_count") - F.col("in_stock_count")).cast("bigint"))
    ordered = group.orderBy(
        F.col("weight_units").desc(),
        hex_tiebreak(seed, "day_key", "retailer_key", "item_key", "cluster_id"),
    )
    before = F.coalesce(
        F.sum("quota").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast("bigint")
    return (
        candidates.withColumn("quota", quota)
        .withColumn("quota_before", before)
        .where(F.col("quota_before") < F.col("budget"))
        .select("day_key", "retailer_key", "item_key", "cluster_id", "weight_units", "quota", "quota_before")
    )


def select_status_adjustments(
    fact: DataFrame, quotas: DataFrame, clusters: DataFrame, seed: int = 20200501, slices: int = 32
) -> DataFrame:
    """The most marginal status-2 stores of each admitted cluster, up to its quota.

    Ranked by ``sales_gap - gap_threshold``, then ``sales_gap``, then a seeded
    MD5 tie-break, all ascending. The top ``quota`` is found in two steps so
    that no task ranks a whole cluster: first within ``slices`` hash slices
    of each cluster's stores, keeping each slice's own top ``quota``, then
    over those survivors, at most ``slices x quota`` rows per cluster. The
    result equals one ranking over the whole cluster. A store/item with several
    rows on a day is ranked once, by the most marginal of them.
    """
    group = ["day_key", "retailer_key", "item_key", "cluster_id"]
    oos = (
        fact.where(F.col("status") == OUT_OF_STOCK)
        .select("day_key", "retailer_key", "venue_key", "item_key", "sales_gap", "gap_threshold")
        .join(clusters, "venue_key")
        .join(quotas.select(*group, "quota"), group)
        .groupBy(*FACT_KEYS, "cluster_id", "quota")
        .agg(F.min(F.struct((F.col("sales_gap") - F.col("gap_threshold")).alias("margin"), "sales_gap")).alias("most"))
        .select(*FACT_KEYS, "cluster_id", "quota", "most.*")
        .withColumn("tie", hex_tiebreak(seed, "day_key", "retailer_key", "item_key", "venue_key"))
        .withColumn("slice", F.pmod(F.xxhash64("venue_key"), F.lit(slices)))
    )
    order = [F.col("margin").asc(), F.col("sales_gap").asc(), F.col("tie").asc()]
    local = Window.partitionBy(*group, "slice").orderBy(*order)
    survivors = oos.withColumn("local_rank", F.row_number().over(local)).where(
        F.col("local_rank") <= F.col("quota")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn("rank_no", F.row_number().over(final))
        .where(F.col("rank_no") <= F.col("quota"))
        .select("day_key", "retailer_key", "venue_key", "item_key", F.lit(IN_STOCK).alias("status"))
    )


def apply_status_adjustments(fact: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Overlay relabelled statuses onto the fact; every fact row stays, and none is repeated."""
    patch = adjustments.select(*FACT_KEYS, F.col("status").alias("adjusted_status")).dropDuplicates(FACT_KEYS)
    joined = fact.join(patch, FACT_KEYS, "left")
    return joined.select(
        *[
            F.coalesce("adjusted_status", "status").cast("int").alias("status") if c == "status" else F.col(c)
            for c in STOCK_FACT_COLUMNS
        ]
    )


def classify_days(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    first: int,
    last: int,
    rule: GapRule,
    versions: Versions | None,
) -> DataFrame:
    """Stock fact for ``[first, last]``: fixed ``versions``, or as-of versions when None."""
    if versions is None:
        calendar = as_of_version_calendar(
            spark, first, last, tables["gap_thresholds"], tables["velocity"], tables["spike_events"]
        )
    else:
        calendar = fixed_version_calendar(spark, first, last, versions)
    return stock_fact(
        tables["last_sold"],
        tables["gap_thresholds"],
        tables["velocity"],
        tables["spike_events"],
        tables["item_catalog"],
        calendar,
        first,
        last,
        rule,
    )
