"""Load dates, calendars and partition restatement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfspark.operators import incremental as inc

LOG = "feed_type string, file_date date"


def _next(spark, rows, today=dt.date(2021, 4, 18)):
    log = spark.createDataFrame(rows, LOG)
    return {r.feed_type: r.next_load_date for r in inc.next_load_date(log, [inc.WEEKLY, inc.DAILY], today).collect()}


def test_next_date_from_empty_log(spark):
    assert _next(spark, []) == {"weekly": dt.date(2021, 4, 17), "daily": dt.date(2021, 4, 16)}


def test_next_date_steps_then_repeats_at_anchor(spark):
    assert _next(spark, [("weekly", dt.date(2021, 4, 3))])["weekly"] == dt.date(2021, 4, 10)
    assert _next(spark, [("weekly", dt.date(2021, 4, 17))])["weekly"] == dt.date(2021, 4, 17)
    assert _next(spark, [("daily", dt.date(2021, 4, 20))])["daily"] == dt.date(2021, 4, 21)


def test_load_calendar(spark):
    back = inc.load_calendar(spark, dt.date(2021, 4, 17), 3, ["east", "west"])
    fwd = inc.load_calendar(spark, dt.date(2021, 4, 17), 3, ["east", "west"], history=True)
    assert sorted((r.region, r.load_date.day) for r in back.collect()) == [
        ("east", 15), ("east", 16), ("east", 17), ("west", 15), ("west", 16), ("west", 17)
    ]
    assert sorted({r.load_date.day for r in fwd.collect()}) == [17, 18, 19]


def test_restatement_replaces_only_reloaded_dates(spark, scratch):
    target = f"{scratch}/raw"
    a = spark.createDataFrame([(f"2024-01-0{d}", "A", d) for d in (1, 2, 3)], "calendar_dt string, batch string, v int")
    b = spark.createDataFrame([(f"2024-01-0{d}", "B", d) for d in (3, 4)], "calendar_dt string, batch string, v int")
    inc.restate_partitions(a, target)
    inc.restate_partitions(b, target)
    inc.restate_partitions(b, target)  # a rerun changes nothing
    got = sorted((r.calendar_dt, r.batch) for r in spark.read.parquet(target).collect())
    assert [(str(d), b) for d, b in got] == [("2024-01-01", "A"), ("2024-01-02", "A"), ("2024-01-03", "B"), ("2024-01-04", "B")]


def test_full_refresh_only_with_input(spark, scratch):
    target = f"{scratch}/t"
    first = spark.createDataFrame([(1,)], "x int")
    assert inc.full_refresh(first, target)
    assert not inc.full_refresh(first.where(F.lit(False)), target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]


def test_latest_batch_per_date_matches_replay(spark, scratch):
    rows = [("d1", 1, "a"), ("d1", 2, "b"), ("d2", 1, "c"), ("d2", 3, "d"), ("d3", 2, "e")]
    feed = spark.createDataFrame(rows, "calendar_dt string, batch_id int, v string")
    target = f"{scratch}/replay"
    for b in (1, 2, 3):
        inc.restate_partitions(feed.where(F.col("batch_id") == b), target)
    replayed = sorted((r.calendar_dt, r.v) for r in spark.read.parquet(target).collect())
    closed = sorted((r.calendar_dt, r.v) for r in inc.latest_batch_per_date(feed).collect())
    assert replayed == closed == [("d1", "b"), ("d2", "d"), ("d3", "e")]


def test_configured_date_overrides_the_log(spark):
    log = spark.createDataFrame([("daily", dt.date(2021, 4, 10))], LOG)
    got = inc.next_load_date(log, [inc.DAILY], dt.date(2021, 4, 18), override=dt.date(2021, 3, 1)).first()
    assert got.next_load_date == dt.date(2021, 3, 1) and got.high_water_mark == dt.date(2021, 4, 10)
