"""On-shelf-availability (OSA) extract: current rows and the reports over them.

The vendor delivers one batch per day (``batch_id`` = delivery date as
``yyyyMMdd``); a reload window restates earlier dates in later batches. The
*current* row of a region, date, store and item is its visible row with the
highest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.dates import date_to_day_key, saturday_on_or_before
from shelfspark.functions.keys import md5_unit_below
from shelfspark.operators.facts import pick_per_key
from shelfspark.operators.oos import IN_STOCK, NO_THRESHOLD, OUT_OF_STOCK, GapRule, spike_threshold

OSA_KEYS = ["region", "calendar_dt", "store_nbr", "item_nbr"]


def visible(osa: DataFrame, as_of_batch: int) -> DataFrame:
    """Rows delivered up to batch ``as_of_batch``."""
    return osa.where(F.col("batch_id") <= as_of_batch)


def current_rows(osa: DataFrame, as_of_batch: int | None = None) -> DataFrame:
    """Per region, date, store and item, the visible row of the latest batch.

    Ties within a batch go to the latest ``generated_at``. Without
    ``as_of_batch`` every delivered batch is visible.
    """
    rows = osa if as_of_batch is None else visible(osa, as_of_batch)
    return pick_per_key(rows, OSA_KEYS, ["batch_id", "generated_at"], latest=True)


def lost_sales_by_region_week(current: DataFrame) -> DataFrame:
    """Flagged store/items and lost sales per region and Saturday-anchored week."""
    weeks = current.withColumn("week_start", saturday_on_or_before(F.to_date("calendar_dt")))
    flagged = F.col("osa_flag") == 1
    return weeks.groupBy("region", "week_start").agg(
        F.count_if(flagged).alias("flagged"),
        F.sum("lost_sales_amt").alias("lost_sales"),
        F.count_distinct(F.when(flagged, F.col("store_nbr"))).alias("stores"),
    )


def calibration_by_bin(osa: DataFrame, bins: int = 10) -> DataFrame:
    """Audited rows per probability bin: mean probability against the audited share."""
    audited = osa.where(F.col("audit_oos").isNotNull())
    b = F.least(F.floor(F.col("oos_probability") * bins), F.lit(bins - 1)).cast("int")
    return audited.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("audited"),
        F.avg("oos_probability").alias("mean_probability"),
        F.avg(F.col("audit_oos").cast("double")).alias("audited_oos_share"),
    )


def stratified_sample(current: DataFrame, bound: int = 429496730) -> DataFrame:
    """A repeatable sample: rows whose key hashes below ``bound`` out of 16^8.

    The choice depends on the key alone, so every region keeps the same
    share and a rerun draws the same rows.
    """
    return current.where(md5_unit_below(bound, *OSA_KEYS)).select(*OSA_KEYS, "osa_flag", "oos_probability")


def rule_agreement(
    current: DataFrame,
    fact: DataFrame,
    venues: DataFrame,
    item_catalog: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """Vendor OSA flag against the gap-rule label, per region, for ``[first, last]``.

    Store and item numbers map to keys by exact text; OSA rows without a
    rated stock-fact row of that day drop.
    """
    osa = current.where(F.col("calendar_dt").between(first.isoformat(), last.isoformat())).select(
        "region", "calendar_dt", "store_nbr", "item_nbr", "osa_flag"
    )
    keyed = (
        osa.join(venues.select("store_nbr", "venue_key"), "store_nbr")
        .join(item_catalog.select("item_nbr", "item_key"), "item_nbr")
        .withColumn("day_key", date_to_day_key(F.to_date("calendar_dt")))
    )
    rated = fact.where(F.col("status").isin(IN_STOCK, OUT_OF_STOCK)).select(
        "day_key", "venue_key", "item_key", "status"
    )
    pairs = keyed.join(rated, ["day_key", "venue_key", "item_key"])
    vendor = F.col("osa_flag") == 1
    rule = F.col("status") == OUT_OF_STOCK
    out = pairs.groupBy("region").agg(
        F.count_if(vendor & rule).alias("both_oos"),
        F.count_if(vendor & ~rule).alias("vendor_only"),
        F.count_if(~vendor & rule).alias("rule_only"),
        F.count_if(~vendor & ~rule).alias("neither"),
    )
    total = F.col("both_oos") + F.col("vendor_only") + F.col("rule_only") + F.col("neither")
    return out.withColumn("agreement", (F.col("both_oos") + F.col("neither")) / total)


def freshness_report(
    osa: DataFrame, as_of_batch: int, anchor: date, window_first: date
) -> DataFrame:
    """Per region: latest date and batch, days behind the anchor, and dates present in the window."""
    vis = visible(osa, as_of_batch).withColumn("dt", F.to_date("calendar_dt"))
    in_window = F.col("dt").between(F.lit(window_first), F.lit(anchor))
    out = vis.groupBy("region").agg(
        F.max("dt").alias("latest_calendar_dt"),
        F.max("batch_id").alias("latest_batch_id"),
        F.count_distinct(F.when(in_window, F.col("dt"))).alias("window_slices"),
    )
    return out.select(
        "region",
        "latest_calendar_dt",
        "latest_batch_id",
        F.datediff(F.lit(anchor), F.col("latest_calendar_dt")).cast("int").alias("days_behind"),
        "window_slices",
    )


def factor_calibration(
    osa: DataFrame, fact: DataFrame, venues: DataFrame, item_catalog: DataFrame, rule: GapRule, factors: Sequence[float]
) -> DataFrame:
    """How well the gap rule finds empty shelves at each of the ascending threshold ``factors``.

    An audited store/item is out of stock up to some factor and in stock above
    it. How many factors that is, is found once for each; the counts of every
    factor then come from one sum over the audits, and ``fact``, labelled with any
    factor, is read once.
    """
    audits = osa.where(F.col("audit_oos").isNotNull()).distinct()
    places = (
        audits.select(date_to_day_key(F.to_date("calendar_dt")).alias("day_key"), "store_nbr", "item_nbr", "audit_oos")
        .join(venues.select("venue_key", "store_nbr"), "store_nbr")
        .join(item_catalog.select("item_key", "item_nbr"), "item_nbr")
    )
    gap, day = F.col("sales_gap"), F.col("day_key")
    spiked = F.lit(False)
    for scope in ("item", "subcat"):
        held = spike_threshold(day, F.col(f"{scope}_spike_day_key"), F.col(f"{scope}_reset_day_key"), rule)
        spiked = spiked | F.coalesce(gap >= held, F.lit(False))
    above = sum([(gap >= F.col("gap_threshold") * F.lit(float(factor))).cast("int") for factor in factors], F.lit(0))
    out_at = F.when(gap < rule.min_gap, 0).when(spiked, len(factors)).otherwise(above)
    rated = fact.where(F.col("status") != NO_THRESHOLD).select(day, "venue_key", "item_key", out_at.alias("out_at"))
    pairs = rated.join(places, ["day_key", "venue_key", "item_key"])
    out, empty = [F.col("out_at") > i for i in range(len(factors))], F.col("audit_oos")
    counted = pairs.agg(
        F.count("*").alias("pairs"),
        F.count_if(empty).alias("empty"),
        *[F.count_if(o & empty).alias(f"hits_{i}") for i, o in enumerate(out)],
        *[F.count_if(o & ~empty).alias(f"alarms_{i}") for i, o in enumerate(out)],
    )
    by_factor = [
        F.struct(
            F.lit(float(factor)).alias("threshold_factor"), F.col("pairs"), F.col(f"hits_{i}").alias("hits"),
            F.col(f"alarms_{i}").alias("false_alarms"), (F.col("empty") - F.col(f"hits_{i}")).alias("misses"),
        )
        for i, factor in enumerate(factors)
    ]
    return counted.select(F.inline(F.array(*by_factor))).withColumns(
        {
            name: F.when(F.col("hits") + F.col(other) > 0, F.col("hits") / (F.col("hits") + F.col(other)))
            for name, other in (("precision", "false_alarms"), ("recall", "misses"))
        }
    )


def lost_sales_call_list(osa: DataFrame, as_of_batch: int, first: date, last: date, limit: int) -> DataFrame:
    """The ``limit`` store/items with the greatest lost sales of the days, in order.

    Tasks keep their own first rows, so the whole list is never sorted. Ties are
    ordered by region, store and item; so the list doesn't depend on partitioning.
    """
    money = F.col("lost_sales_amt")
    finite = ~F.isnan(money) & (F.abs(money) < float("inf"))
    cents = F.when(finite, F.round(money, 2).cast("decimal(18,2)")).otherwise(F.lit(0).cast("decimal(18,2)"))
    used = visible(osa, as_of_batch).where(F.col("calendar_dt").between(first.isoformat(), last.isoformat()))
    current = pick_per_key(
        used.select(*OSA_KEYS, "batch_id", "generated_at", cents.alias("amount")), OSA_KEYS, ["batch_id", "generated_at", "amount"]
    )
    place = ["region", "store_nbr", "item_nbr"]
    sums = current.groupBy(*place).agg(
        F.sum("amount").cast("decimal(18,2)").alias("lost_sales"), F.count_if(F.col("amount") > 0).alias("loss_days")
    )
    order = [F.desc("lost_sales"), *place]
    top = sums.where(F.col("lost_sales") > 0).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), *place, "lost_sales", "loss_days")


def audit_recovery(osa: DataFrame, fact: DataFrame, venues: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """For each shelf that an audit found empty: the gap rule's label, and the days until the next sale.

    ``fact`` is best partitioned by day: its days before the first finding are not
    read. Findings that it has no rows for stay, with nulls.
    """
    place = ["venue_key", "item_key"]
    found = (
        osa.where("audit_oos")
        .select(date_to_day_key(F.to_date("calendar_dt")).cast("int").alias("day_key"), "store_nbr", "item_nbr")
        .distinct()
        .join(venues.select("venue_key", "store_nbr", "region"), "store_nbr")
        .join(item_catalog.select("item_key", "item_nbr"), "item_nbr")
        .groupBy("day_key", *place)
        .agg(F.min("region").alias("region"), F.lit(True).alias("found"))
        .checkpoint()
    )
    first = found.select(F.min("day_key")).scalar()
    labels = (
        fact.where(F.col("day_key") >= first)
        .join(found.select(*place).distinct(), place, "left_semi")
        .select(
            "day_key", *place, (F.col("status") == OUT_OF_STOCK).alias("out"), (F.col("status") == IN_STOCK).alias("in"),
            (F.col("sales_gap") == 0).alias("sold"),
        )
    )
    days = found.unionByName(labels, allowMissingColumns=True).groupBy("day_key", *place).agg(
        *[F.max(name).alias(name) for name in ("region", "found", "out", "in", "sold")]
    )
    # One store/item's days, bounded by the calendar.
    later = Window.partitionBy(*place).orderBy("day_key").rangeBetween(1, Window.unboundedFollowing)
    sale = F.min(F.when(F.col("sold"), F.col("day_key"))).over(later)
    return (
        days.withColumn("next_sale_day_key", sale)
        .where("found")
        .select(
            "day_key", *place, "region", F.when(F.col("out"), True).when(F.col("in"), False).alias("rule_oos"),
            "next_sale_day_key", (F.col("next_sale_day_key") - F.col("day_key")).alias("recovery_days"),
        )
    )
