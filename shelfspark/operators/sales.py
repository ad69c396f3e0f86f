"""Sales read from the daily last-sold snapshots, and what follows from them.

A store *sells* an item on a day whose snapshot says ``days_not_sold = 0``; the
snapshot's quantity is what it sold that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.facts import deal_by_key

SALE_KEYS = ["day_key", "retailer_key", "venue_key", "item_key"]


def _number(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def daily_sales(last_sold: DataFrame) -> DataFrame:
    """The units of each store/item on each day that it sold; repeated snapshots count once.

    Of several quantities the largest counts, and 0 if none is known. An item's
    sales of a day are in one task, so sums per item and day need no other shuffle.
    """
    sold = (F.col("days_not_sold") == 0) & (F.col("venue_key") > 0) & (F.col("item_key") > 0)
    rows = last_sold.where(sold).select(*SALE_KEYS, "quantity")
    return deal_by_key(rows, ["day_key", "item_key"], rows.count()).groupBy(*SALE_KEYS).agg(
        F.coalesce(F.max(_number(F.col("quantity"))), F.lit(0.0)).alias("units")
    )


def velocity_ratios(sales: DataFrame, versions: Sequence[int], days: int = 28) -> DataFrame:
    """Each item's units in the ``days`` up to each version's day, over those in the ``days`` before.

    Periods of versions overlap. Sales are added up per day first; an item's days
    then meet once and are added up for every version, without repeating them.
    """
    by_day = sales.groupBy("day_key", "retailer_key", "item_key").agg(F.sum("units").alias("units"))

    def units(last: int) -> Column:
        return F.sum(F.when(F.col("day_key").between(last - days + 1, last), F.col("units")))

    item = ["retailer_key", "item_key"]
    periods = [
        F.struct(F.lit(v).alias("curr_day_key"), units(v - days).alias("base_units"), units(v).alias("curr_units"))
        for v in versions
    ]
    totals = (
        by_day.repartition(*item)
        .groupBy(*item)
        .agg(F.array(*periods).alias("periods"))
        .select(*item, F.inline("periods"))
        .where(F.coalesce("base_units", "curr_units").isNotNull())
        .withColumns({name: F.coalesce(name, F.lit(0.0)) for name in ("base_units", "curr_units")})
    )
    return totals.select(
        (F.col("curr_day_key") - days).alias("base_day_key"),
        "curr_day_key", "retailer_key", "item_key", "base_units", "curr_units",
        F.when(F.col("base_units") != 0, F.col("curr_units") / F.col("base_units")).alias("velocity_ratio"),
    )


def stock_cover(inventory: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """How many days each store/item's stock lasts at the speed of the last ``days``.

    Only a SKU's latest delivered file of the day counts. ``cover_days`` is null
    if nothing was sold.
    """
    sku = ["retailer_sku", "store_num", "tm_dim_key"]
    place = ["day_key", "venue_key", "item_key"]
    rows = inventory.select(
        *sku, "file_id", F.col("tm_dim_key").alias("day_key"), F.col("venue_dim_key").alias("venue_key"),
        F.col("item_dim_key").alias("item_key"),
        *[F.greatest(F.coalesce(_number(F.col(c)), F.lit(0.0)), F.lit(0.0)).alias(c) for c in ("onsite_onhand_qty", "on_order_qty")],
    )
    # Per place first: a SKU may be delivered under several keys in one file.
    by_file = deal_by_key(rows, sku, rows.count()).groupBy(*sku, *place[1:], "file_id").agg(
        F.first("day_key").alias("day_key"), F.max("onsite_onhand_qty").alias("on_hand"), F.max("on_order_qty").alias("on_order")
    )
    latest = Window.partitionBy(*sku)
    stock = (
        by_file.withColumn("last_file", F.max("file_id").over(latest))
        .where(F.col("file_id") == F.col("last_file"))
        .groupBy(*place)
        .agg(F.sum("on_hand").alias("on_hand_qty"), F.sum("on_order").alias("on_order_qty"))
    )
    sold = sales.groupBy(*place).agg(F.sum("units").alias("units"))
    # One store/item's days, bounded by the calendar.
    recent = Window.partitionBy("venue_key", "item_key").orderBy("day_key").rangeBetween(1 - days, 0)
    both = stock.unionByName(sold, allowMissingColumns=True)
    return (
        both.withColumn(f"units_{days}d", F.coalesce(F.sum("units").over(recent), F.lit(0.0)))
        .where(F.col("on_hand_qty").isNotNull())
        .select(
            *place, "on_hand_qty", "on_order_qty", f"units_{days}d",
            F.when(F.col(f"units_{days}d") != 0, days * F.col("on_hand_qty") / F.col(f"units_{days}d")).alias("cover_days"),
        )
    )


def latest_sales(last_sold: DataFrame) -> DataFrame:
    """The quantity and amount of each store/item on each day that it sold.

    Of several rows the one with the largest quantity counts, then the largest
    amount; any number is larger than NaN, and NaN is larger than null.
    """
    sold = (F.col("days_not_sold") == 0) & (F.col("venue_key") > 0) & (F.col("item_key") > 0)
    order = []
    for name in ("quantity", "net_amount"):
        value = F.col(name)
        order += [F.when(value.isNull(), 0).when(F.isnan(value), 1).otherwise(2).alias(f"{name}_kind"), value]
    picked = last_sold.where(sold).groupBy(*SALE_KEYS).agg(F.max(F.struct(*order)).alias("sale"))
    return picked.select(*SALE_KEYS, "sale.quantity", "sale.net_amount")


def daily_snapshots(sales: DataFrame, first: int, last: int) -> DataFrame:
    """For each day, every store/item that has sold by then, with its latest sale.

    A sale stands on every day until the next one, so each row of
    :func:`latest_sales` is repeated for these days, without looking at the day before.
    """
    place = SALE_KEYS[1:]
    until = F.lead("day_key").over(Window.partitionBy(*place).orderBy("day_key")) - 1
    standing = (
        sales.where(F.col("day_key") <= last)
        .select(*place, F.col("day_key").alias("sold"), until.alias("until"), "quantity", "net_amount")
        .select("*", F.greatest("sold", F.lit(first)).alias("from"), F.coalesce("until", F.lit(last)).alias("to"))
        .where(F.col("from") <= F.col("to"))
    )
    days = standing.select("*", F.explode(F.sequence("from", "to")).alias("day_key"))
    return days.select(*SALE_KEYS, (F.col("day_key") - F.col("sold")).alias("days_not_sold"), "quantity", "net_amount")


def next_snapshot(previous: DataFrame, sales: DataFrame, day: int) -> DataFrame:
    """The snapshot of ``day`` from that of the day before and the day's own sales."""
    place, sale = SALE_KEYS[1:], ["quantity", "net_amount"]
    older = previous.select(*place, (F.col("days_not_sold") + 1).alias("days_not_sold"), *sale)
    both = older.unionByName(sales.select(*place, F.lit(0).alias("days_not_sold"), *sale))
    latest = both.groupBy(*place).agg(
        F.min("days_not_sold").alias("days_not_sold"), F.min_by(F.struct(*sale), "days_not_sold").alias("sale")
    )
    return latest.select(F.lit(day).alias("day_key"), *place, "days_not_sold", "sale.*")


def demand_spikes(
    sales: DataFrame, item_catalog: DataFrame, versions: Sequence[int], min_units: float = 10, factor: float = 2
) -> DataFrame:
    """The latest demand spike of each item and subcategory, and its reset, as known on each version's day.

    A day is high if the week ending with it has at least ``min_units`` and at least
    ``factor`` times the weekly average of the four weeks before. Days from the first
    version on are judged. A spike is an unbroken run of high days; the day after it
    is its reset. Only days up to six after a sale can be high, so each sale judges
    the days until the next one, at most seven, and no calendar is joined.
    """
    by_item = sales.groupBy("day_key", "retailer_key", "item_key").agg(F.sum("units").alias("units"))
    subcats = item_catalog.groupBy("item_key").agg(F.max("subcat_key").alias("subcat_key"))
    scopes = F.array(
        *[
            F.struct(F.lit(scope).alias("scope"), F.col(key).cast("long").alias("scope_key"))
            for scope, key in (("item", "item_key"), ("subcat", "subcat_key"))
        ]
    )
    key = ["retailer_key", "scope", "scope_key"]
    scoped = (
        by_item.join(subcats, "item_key", "left")
        .select("day_key", "retailer_key", "units", F.inline(scopes))
        .where(F.col("scope_key").isNotNull())
        .groupBy("day_key", *key)
        .agg(F.sum("units").alias("units"))
    )
    # One item's or subcategory's days, bounded by the calendar.
    by_sale = Window.partitionBy(*key).orderBy("day_key")

    def units(first: int, last: int) -> Column:
        return F.sum("units").over(by_sale.rangeBetween(first, last))

    # Nothing is sold between the sale and the day judged, which is ``later`` days after it.
    judged = [
        F.struct(
            (F.col("day_key") + later).alias("day"), units(later - 6, 0).alias("recent"),
            units(later - 34, later - 7).alias("before"),
        )
        for later in range(7)
    ]
    by_day = Window.partitionBy(*key).orderBy("day")
    high = (
        scoped.select(*key, F.lead("day_key").over(by_sale).alias("next"), F.array(*judged).alias("judged"))
        .select(*key, "next", F.inline("judged"))
        .where(F.col("next").isNull() | (F.col("day") < F.col("next")))
        .where(F.col("day").between(min(versions), max(versions)) & (F.col("recent") >= min_units))
        .where((F.col("before") > 0) & (4 * F.col("recent") >= factor * F.col("before")))
    )
    runs = (
        high.withColumn("run", F.col("day") - F.row_number().over(by_day))
        .groupBy(*key, "run")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    known = runs.select("*", F.explode(F.array(*[F.lit(v) for v in versions])).alias("exec_day_key"))
    latest = (
        known.where(F.col("first") <= F.col("exec_day_key"))
        .groupBy("exec_day_key", *key)
        .agg(F.max(F.struct("first", "last")).alias("spike"))
    )
    reset = F.when(
        F.col("spike.last") < F.col("exec_day_key"),
        F.struct(F.lit("reset").alias("event"), (F.col("spike.last") + 1).alias("event_day_key")),
    )
    spike = F.struct(F.lit("spike").alias("event"), F.col("spike.first").alias("event_day_key"))
    events = latest.select("exec_day_key", *key, F.inline(F.array(spike, reset)))
    return events.where(F.col("event").isNotNull())
