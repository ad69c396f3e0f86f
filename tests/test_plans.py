"""Plan checks: pruning and pushdown reach the scans, no Python in the plans, top-k cut early."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from registry import job
from shelfspark.operators import analytics, facts, oos, sales
from shelfspark.operators.analytics import top_oos_items
from shelfspark.plans.config import OosRun
from shelfspark.plans.oos_jobs import DailyRun, load_inputs


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_stock_fact_reads_prune_partitions(spark, small_dir, scratch):
    runner = DailyRun(spark, small_dir, f"{scratch}/oos", OosRun())
    runner.execute(until="stock_fact")
    plan = _plan(runner.read("stock_fact"))
    assert "PartitionFilters: [isnotnull(day_key" in plan
    assert "retailer_key" in plan.split("PartitionFilters")[1]


def test_snapshot_filters_reach_the_scan(spark, small_dir):
    from shelfspark.operators import oos
    from shelfspark.plans.config import GAP_RULE
    from shelfspark.sources.tables import read_table

    snaps = oos.eligible_snapshots(read_table(spark, small_dir, "last_sold"), 19835, 19841, GAP_RULE)
    plan = _plan(snaps)
    pushed = plan.split("PushedFilters: [", 1)[1].split("ReadSchema", 1)[0]
    for f in ("GreaterThanOrEqual(day_key,19835)", "LessThanOrEqual(day_key,19841)", "In(retailer_key", "GreaterThan(venue_key,0)"):
        assert f in pushed
    assert "ReadSchema: struct<day_key:int,retailer_key:bigint,venue_key:bigint,item_key:bigint,days_not_sold:int" in plan


def test_top_k_is_cut_before_the_shuffle(spark):
    fact = spark.range(1000).select(
        (F.col("id") % 3).alias("retailer_key"), (F.col("id") % 97).alias("item_key"), F.lit(2).alias("status")
    )
    assert "WindowGroupLimit" in _plan(top_oos_items(fact, 10))


@pytest.mark.parametrize(
    "name",
    ["oos_status_daily_load", "po_attribute_keying", "inventory_latest_state", "oos_episodes"],
)
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(job(name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("fixed", [True, False])
def test_classification_has_no_nested_loop_or_cartesian_joins(spark, small_dir, fixed):
    from shelfspark.operators import oos
    from shelfspark.plans.oos_jobs import load_inputs

    run = OosRun()
    fact = oos.classify_days(spark, load_inputs(spark, small_dir), run.first, run.last, run.rule, run.versions if fixed else None)
    plan = _plan(fact)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_snapshots_are_shuffled_only_to_their_parameters(spark, small_dir):
    fact = oos.classify_days(spark, load_inputs(spark, small_dir), 19835, 19841, OosRun().rule, None)
    assert not re.search(r"hashpartitioning\([^)]*venue_key", _plan(fact))


def test_stores_are_counted_before_they_meet_their_region(spark):
    fact = spark.range(90).selectExpr("id % 2 AS day_key", "id % 3 AS retailer_key", "id % 5 AS venue_key", "id % 3 + 1 AS status")
    venues = spark.range(5).selectExpr("id AS venue_key", "concat('r', id % 2) AS region")
    rates = analytics.oos_rate_by_region_day(fact, venues)
    assert re.search(r"HashAggregate\(keys=\[[^]]*venue_key", _plan(rates))
    assert rates.agg(F.sum("rated_count"), F.sum("oos_count")).first()[:] == (60, 30)


def test_transitions_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 10)
    fact = spark.range(400).selectExpr(
        "cast(id % 4 AS int) AS day_key", "id % 1 AS retailer_key", "id div 4 AS venue_key", "id % 1 AS item_key", "1 AS status"
    )
    steps = analytics.status_transitions(fact)
    assert re.search(r"hashpartitioning\(retailer_key[^)]*item_key#\w+, 40\)", _plan(steps))
    assert steps.agg(F.sum("store_items")).first()[0] == 300


def _sold(spark):
    return sales.daily_sales(
        spark.range(99).selectExpr(
            "cast(id % 9 AS int) AS day_key", "id % 2 AS retailer_key", "id + 1 AS venue_key", "id % 7 + 1 AS item_key",
            "0 AS days_not_sold", "1.0D AS quantity",
        )
    )


def test_stock_is_shuffled_once_per_sku_and_once_per_place(spark):
    stock = spark.range(9).selectExpr(
        "id AS retailer_sku", "id * 2 AS store_num", "cast(id % 1 AS int) + 5 AS tm_dim_key", "id AS file_id", "id + 1 AS venue_dim_key",
        "id + 1 AS item_dim_key", "1.0D AS onsite_onhand_qty", "1.0D AS on_order_qty",
    )
    plan = _plan(sales.stock_cover(stock, _sold(spark)))
    assert plan.count("hashpartitioning(retailer_sku") == 1


def test_days_after_a_sale_are_judged_without_a_shuffle(spark):
    items = spark.range(9).selectExpr("id AS item_key", "id % 2 AS subcat_key")
    assert not re.search(r"hashpartitioning\([^)]*\bday#", _plan(sales.demand_spikes(_sold(spark), items, [7, 14])))


def test_sales_are_not_repeated_for_each_version(spark):
    ratios = sales.velocity_ratios(_sold(spark), [7, 8], days=4)
    assert "hashpartitioning(curr_day_key" not in _plan(ratios)
    # Days 4 to 7 and 5 to 8 against the four days before, with 11 sales a day.
    totals = ratios.groupBy("curr_day_key").agg(F.sum("base_units"), F.sum("curr_units"))
    assert sorted(map(tuple, totals.collect())) == [(7, 44.0, 44.0), (8, 44.0, 44.0)]
