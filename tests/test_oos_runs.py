"""The weekly out-of-stock run on real data: laws, resumption and reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfspark.plans.config import OosRun
from shelfspark.plans.oos_jobs import DailyRun


def _runner(spark, data_dir, scratch):
    return DailyRun(spark, data_dir, f"{scratch}/oos", OosRun())


def test_adjusted_fact_laws(spark, mid_dir, scratch):
    runner = _runner(spark, mid_dir, scratch)
    runner.execute()
    fact, adjusted, adjustments = runner.read("stock_fact"), runner.read("adjusted_fact"), runner.read("adjustments")
    keys = ["day_key", "retailer_key", "venue_key", "item_key"]
    assert adjusted.count() == fact.count()
    pairs = fact.select(*keys, F.col("status").alias("before")).join(
        adjusted.select(*keys, F.col("status").alias("after")), keys
    )
    changed = pairs.where(F.col("before") != F.col("after"))
    assert changed.where((F.col("before") != 2) | (F.col("after") != 1)).count() == 0
    assert changed.count() == adjustments.count() > 0


def test_no_cluster_exceeds_its_quota(spark, mid_dir, scratch):
    from shelfspark.operators.oos import venue_clusters

    runner = _runner(spark, mid_dir, scratch)
    runner.execute()
    t = runner.tables()
    clusters = venue_clusters(t["venues"], t["fips_attrs"], t["fips_clusters"])
    per_cluster = (
        runner.read("adjustments")
        .join(clusters, "venue_key")
        .groupBy("day_key", "retailer_key", "item_key", "cluster_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    over = per_cluster.join(runner.read("quotas"), ["day_key", "retailer_key", "item_key", "cluster_id"]).where(
        F.col("n") > F.col("quota")
    )
    assert over.count() == 0


def test_resume_after_a_stop_and_rerun_change_nothing(spark, small_dir, scratch):
    runner = _runner(spark, small_dir, scratch)

    class Stop(Exception):
        pass

    def stop_after_budgets(job):
        if job == "budgets":
            raise Stop()

    try:
        runner.execute(run_id="r1", after_job=stop_after_budgets)
    except Stop:
        pass
    done = runner.finished()
    assert {"stock_fact", "cluster_rates", "budgets"} <= done and "adjustments" not in done
    runner.execute(run_id="r1")
    first = sorted(map(tuple, runner.read("adjusted_fact").collect()))
    runner.execute(run_id="r2")  # a whole new run
    again = sorted(map(tuple, runner.read("adjusted_fact").collect()))
    assert first == again
    assert len(first) == runner.read("stock_fact").count()


def test_backfill_in_chunks_resumes_and_equals_one_pass(spark, small_dir, scratch):
    from shelfspark.operators import oos
    from shelfspark.plans.oos_jobs import HistoryBackfill, load_inputs

    run = OosRun(first=19764, last=19841, versions=None)
    backfill = HistoryBackfill(spark, small_dir, f"{scratch}/hist", run)
    names = [n for n, _ in backfill.jobs()]
    assert names[-1] == "stock_fact_history" and len(names) == 4

    class Stop(Exception):
        pass

    def stop_after_first(job):
        if job == names[0]:
            raise Stop()

    try:
        backfill.execute(run_id="h", until="stock_fact_history", after_job=stop_after_first)
    except Stop:
        pass
    assert backfill.finished() == {names[0]}
    backfill.execute(run_id="h", until="stock_fact_history")
    got = sorted(map(tuple, backfill.read_history().collect()))
    once = oos.classify_days(spark, load_inputs(spark, small_dir), run.first, run.last, run.rule, None)
    assert got == sorted(map(tuple, once.collect()))


def test_week_classified_in_day_chunks_equals_one_job(spark, small_dir, scratch):
    runner = _runner(spark, small_dir, scratch)
    runner.chunk_days = 3
    assert [n for n, _ in runner.jobs()][:4] == [
        "stock_fact_19835_19837", "stock_fact_19838_19840", "stock_fact_19841_19841", "stock_fact"
    ]
    runner.execute(until="stock_fact")
    chunked = sorted(map(tuple, runner.read("stock_fact").collect()))
    whole = sorted(map(tuple, runner.build_stock_fact().collect()))
    assert chunked == whole


def _changed_tables(spark, source, target, days):
    """The run's input tables, with only some days' snapshots and no stock gaps left to relabel."""
    for name in ["last_sold", "gap_thresholds", "velocity", "spike_events", "item_catalog", "venues", "fips_attrs", "fips_clusters"]:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "last_sold":
            table = table.where(F.col("day_key").isin(days)).withColumn("days_not_sold", F.lit(0))
        table.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_a_rerun_after_an_input_refresh_equals_a_fresh_folder(spark, mid_dir, scratch):
    from shelfspark.plans import oos_jobs

    jobs = [
        oos_jobs.oos_adjusted_fact_load, oos_jobs.oos_status_adjustment_load, oos_jobs.oos_cluster_rates_load,
        oos_jobs.oos_status_history_backfill, oos_jobs.stock_fact_history,
    ]
    refreshed, fresh = f"{scratch}/refreshed", f"{scratch}/fresh"
    _changed_tables(spark, mid_dir, refreshed, [])
    for name in ("last_sold",):
        spark.read.parquet(f"{mid_dir}/{name}.parquet").write.mode("overwrite").parquet(f"{refreshed}/{name}.parquet")
    before = [job(spark, refreshed).count() for job in jobs]
    assert all(before)
    for folder in (refreshed, fresh):
        _changed_tables(spark, mid_dir, folder, [19836, 19838])
    spark.catalog.clearCache()
    for job, rows in zip(jobs, before):
        again = sorted(map(repr, job(spark, refreshed).collect()))
        assert again == sorted(map(repr, job(spark, fresh).collect()))
        assert len(again) < rows
