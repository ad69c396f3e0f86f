"""Incremental loading of dated feeds: what to load next, what is missing, and restating.

A dated feed is delivered as slices (region x calendar date). A reload window
re-delivers recent dates; loading replaces exactly the dates a load carries
and leaves all other dates alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import saturday_on_or_before, yyyymmdd


@dataclass(frozen=True)
class FeedCadence:
    """How a feed advances: its anchor rule and the step between loads."""

    feed_type: str
    step_days: int
    weekly: bool


# The weekly feed is anchored on Saturdays and steps a week; the daily feed
# is anchored two days back (the vendor's lag) and steps a day.
WEEKLY = FeedCadence("weekly", 7, True)
DAILY = FeedCadence("daily", 1, False)

LOAD_LOG_SCHEMA = "feed_type string, source_file string, file_date date, region string, process_date date"


def anchor_date(cadence: FeedCadence, today: date, lag_days: int = 2):
    """The latest date a feed can be loaded for on ``today``."""
    t = F.lit(today)
    return saturday_on_or_before(t) if cadence.weekly else F.date_sub(t, lag_days)


def next_load_date(
    load_log: DataFrame,
    cadences: Sequence[FeedCadence],
    today: date,
    lag_days: int = 2,
    override: date | None = None,
) -> DataFrame:
    """Per feed, the high-water mark of its log, its anchor and the next date to load.

    With an empty log, or a log already at the anchor, the next date is the
    anchor; otherwise it is the mark plus one step, even past the anchor. A
    configured ``override`` date wins.
    """
    spark = load_log.sparkSession
    feeds = spark.createDataFrame([(c.feed_type, c.step_days) for c in cadences], "feed_type string, step_days int")
    anchors = F.coalesce(
        *[F.when(F.col("feed_type") == c.feed_type, anchor_date(c, today, lag_days)) for c in cadences]
    )
    marks = load_log.groupBy("feed_type").agg(F.max("file_date").alias("high_water_mark"))
    j = feeds.join(marks, "feed_type", "left").withColumn("anchor_date", anchors)
    hwm = F.col("high_water_mark")
    nxt = (
        F.when(hwm.isNull() | (hwm == F.col("anchor_date")), F.col("anchor_date"))
        .otherwise(F.date_add(hwm, F.col("step_days")))
    )
    if override is not None:
        nxt = F.lit(override)
    return j.select("feed_type", "high_water_mark", "anchor_date", nxt.alias("next_load_date"))


def load_calendar(
    spark: SparkSession, anchor: date, day_range: int, regions: Sequence[str], history: bool = False
) -> DataFrame:
    """``(region, load_date)`` slices: ``day_range`` dates ending at the anchor.

    With ``history`` the dates run forwards from the anchor instead. Built by
    exploding two arrays; no join is needed.
    """
    a = F.lit(anchor)
    first = a if history else F.date_sub(a, day_range - 1)
    last = F.date_add(a, day_range - 1) if history else a
    regs = F.array(*[F.lit(r) for r in regions])
    return spark.range(1).select(
        F.explode(regs).alias("region"), F.sequence(first, last).alias("dates")
    ).select("region", F.explode("dates").alias("load_date"))


def delivered_slices(feed: DataFrame, date_col: str = "calendar_dt") -> DataFrame:
    """Distinct ``(region, load_date)`` slices a feed holds."""
    return feed.select("region", F.to_date(date_col).alias("load_date")).distinct()


def missing_slices(calendar: DataFrame, feed: DataFrame, date_col: str = "calendar_dt") -> DataFrame:
    """Expected slices that have no delivered rows."""
    return calendar.join(delivered_slices(feed, date_col), ["region", "load_date"], "left_anti")


def stamp_load_columns(df: DataFrame, date_col: str, load_date: date, batch: bool = True) -> DataFrame:
    """Add ``tx_date`` (the row's date) and ``load_date`` (and ``load_batch``) as ``yyyyMMdd``."""
    stamp = load_date.strftime("%Y%m%d")
    out = df.withColumn("tx_date", yyyymmdd(F.to_date(date_col))).withColumn("load_date", F.lit(stamp))
    return out.withColumn("load_batch", F.lit(stamp)) if batch else out


def load_log_rows(loaded: DataFrame, feed_type: str, process_date: date) -> DataFrame:
    """One audit row per source file of a load.

    ``loaded`` carries ``file_path``, ``calendar_dt`` and ``region``.
    """
    return loaded.select(
        F.lit(feed_type).alias("feed_type"),
        F.col("file_path").alias("source_file"),
        F.to_date("calendar_dt").alias("file_date"),
        "region",
        F.lit(process_date).alias("process_date"),
    ).distinct()


def restate_partitions(df: DataFrame, target: str, date_col: str = "calendar_dt") -> None:
    """Replace the dates ``df`` carries in ``target``; all other dates stay.

    The target is partitioned by date only, so a reload also removes rows of
    an earlier batch that the reload no longer carries.
    """
    (
        df.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(target)
    )


def full_refresh(df: DataFrame, target: str) -> bool:
    """Replace the whole target in one write, only if ``df`` has rows.

    Returns whether the target was replaced; an empty input leaves it as it was.
    """
    if df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def latest_batch_per_date(feed: DataFrame, date_col: str = "calendar_dt", batch_col: str = "batch_id") -> DataFrame:
    """For each date, the rows of the highest batch carrying that date.

    This is what replaying every delivery in batch order, each replacing the
    dates it carries, leaves behind; it is computed in one pass.
    """
    last = feed.groupBy(date_col).agg(F.max(batch_col).alias("__last"))
    # One row per calendar date: broadcast, so no date's rows meet in one task.
    return feed.join(F.broadcast(last), date_col).where(F.col(batch_col) == F.col("__last")).drop("__last")
