"""Streaming jobs: results equal the batch answer, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from shelfspark.operators.inventory import first_arrival
from shelfspark.operators.osa import current_rows
from shelfspark.streaming import jobs


def _split(spark, src: str, dst: Path, name: str, parts: int, order_col: str, descending: bool = False):
    """Write ``name`` as ``parts`` files ordered by ``order_col``; returns their folders."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    bounds = df.select(F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(
        F.col(order_col).desc() if descending else F.col(order_col))).alias("part"), *df.columns)
    folders = []
    for p in range(1, parts + 1):
        folder = dst / f"part{p}"
        bounds.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        folders.append(folder)
    return folders


def _arrive(folder: Path, landing: Path, name: str):
    for f in (folder / f"{name}.parquet").glob("*.parquet"):
        shutil.copy(f, landing / f"{folder.name}-{f.name}")


def test_latest_upsert_survives_restart_and_late_rows(spark, small_dir, scratch):
    root = Path(scratch)
    folders = _split(spark, small_dir, root / "src", "osa_extract", 2, "batch_id", descending=True)
    landing = root / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{small_dir}/osa_extract.parquet").schema
    for folder in folders:  # newest batches first, then the older ones arrive late
        _arrive(folder, landing, "osa_extract")
        stream = spark.readStream.schema(schema).parquet(str(landing))
        jobs.start_latest_upsert(stream, str(root / "target"), str(root / "ckpt")).awaitTermination()
    got = spark.read.schema(schema).parquet(str(root / "target"))
    want = current_rows(spark.read.parquet(f"{small_dir}/osa_extract.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_first_arrival_stream_replaces_with_earlier_files(spark, small_dir, scratch):
    root = Path(scratch)
    folders = _split(spark, small_dir, root / "src", "inventory_fact", 3, "file_id", descending=True)
    landing = root / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{small_dir}/inventory_fact.parquet").schema
    for folder in folders:
        _arrive(folder, landing, "inventory_fact")
        stream = spark.readStream.schema(schema).parquet(str(landing))
        jobs.start_first_arrival(stream, str(root / "target"), str(root / "ckpt")).awaitTermination()
    got = spark.read.parquet(str(root / "target")).select(*jobs.FIRST_ARRIVAL_COLUMNS)
    want = first_arrival(spark.read.parquet(f"{small_dir}/inventory_fact.parquet")).select(*jobs.FIRST_ARRIVAL_COLUMNS)
    assert got.count() == want.count()
    assert got.select("retailer_sku", "store_num", "tm_dim_key", "file_id").exceptAll(
        want.select("retailer_sku", "store_num", "tm_dim_key", "file_id")
    ).count() == 0


def test_line_validation_restart_does_not_recount(spark, small_dir, scratch):
    root = Path(scratch)
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    stream_dir = root / "lines"
    lines.write.parquet(str(stream_dir / "feed_lines.parquet"))
    for _ in range(2):  # the second start finds nothing new
        stream = jobs.table_stream(spark, str(stream_dir), "feed_lines")
        jobs.start_line_validation(stream, str(root / "counts"), str(root / "q"), str(root / "ckpt")).awaitTermination()
    totals = jobs.line_validation_totals(spark, str(root / "counts"))
    counted = totals.agg(F.sum(F.col("valid_lines") + F.col("quarantined_lines") + F.col("skipped_lines"))).first()[0]
    assert counted == lines.count()
    quarantined = spark.read.parquet(str(root / "q")).count()
    assert quarantined == totals.agg(F.sum("quarantined_lines")).first()[0]


def test_region_days_are_emitted_once_their_bound_passes(spark, small_dir, scratch):
    root = Path(scratch)
    folders = _split(spark, small_dir, root / "src", "osa_extract", 3, "generated_at")
    landing = root / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{small_dir}/osa_extract.parquet").schema
    emitted_after = []
    for folder in folders:  # deliveries arrive in generated_at order
        _arrive(folder, landing, "osa_extract")
        stream = spark.readStream.schema(schema).parquet(str(landing))
        jobs.start_region_day_counts(stream, str(root / "out"), str(root / "ckpt")).awaitTermination()
        emitted_after.append({(r.region, r.calendar_dt) for r in jobs.emitted_region_days(spark, str(root / "out")).collect()})
    assert emitted_after[0] <= emitted_after[1] <= emitted_after[2]
    clock = spark.read.parquet(f"{small_dir}/osa_extract.parquet").agg(F.max("generated_at")).first()[0]
    emitted = jobs.emitted_region_days(spark, str(root / "out"))
    bounds = emitted.select(F.max(jobs.lateness_bound("calendar_dt"))).first()[0]
    assert bounds is None or bounds <= clock
    final = {(r.region, r.calendar_dt): tuple(r)[2:] for r in jobs.region_day_counts(spark, str(root / "out")).collect()}
    once = {(r.region, r.calendar_dt): tuple(r)[2:] for r in emitted.collect()}
    assert emitted.count() == len(once)
    for key, counts in once.items():
        assert counts[1] <= final[key][1]


def test_replaying_a_micro_batch_changes_nothing(spark, small_dir, scratch):
    from shelfspark.operators.facts import pick_per_key
    from shelfspark.operators.osa import OSA_KEYS

    osa = spark.read.parquet(f"{small_dir}/osa_extract.parquet")
    target = f"{scratch}/target"

    def merge(rows):
        return pick_per_key(rows, OSA_KEYS, ["batch_id", "generated_at"], latest=True)

    newer = osa.where(F.col("batch_id") > 20240415)
    older = osa.where(F.col("batch_id") <= 20240415)
    jobs.merge_partitions(newer, target, "calendar_dt", merge, osa.schema)
    jobs.merge_partitions(older, target, "calendar_dt", merge, osa.schema)
    first = sorted(map(tuple, spark.read.schema(osa.schema).parquet(target).select(*osa.columns).collect()))
    jobs.merge_partitions(older, target, "calendar_dt", merge, osa.schema)  # the same batch again
    again = sorted(map(tuple, spark.read.schema(osa.schema).parquet(target).select(*osa.columns).collect()))
    want = sorted(map(tuple, current_rows(osa).select(*osa.columns).collect()))
    assert first == again == want


def test_status_stream_over_several_batches_equals_the_backfill(spark, small_dir, scratch):
    from shelfspark.operators import oos
    from shelfspark.plans.config import GAP_RULE
    from shelfspark.plans.oos_jobs import OOS_INPUTS, load_inputs

    root = Path(scratch)
    folders = _split(spark, small_dir, root / "src", "last_sold", 3, "day_key", descending=True)
    landing = root / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{small_dir}/last_sold.parquet").schema
    tables = load_inputs(spark, small_dir)
    versions = {k: v for k, v in tables.items() if k != "last_sold"}
    for folder in folders + folders[:1]:  # the newest days arrive again at the end
        _arrive(folder, landing, "last_sold")
        stream = spark.readStream.schema(schema).parquet(str(landing)).where(F.col("day_key").between(19764, 19841))
        jobs.start_status_stream(stream, versions, str(root / "target"), str(root / "ckpt"), GAP_RULE).awaitTermination()
    got = spark.read.parquet(str(root / "target")).select(*jobs.STREAM_FACT_COLUMNS)
    want = oos.classify_days(spark, tables, 19764, 19841, GAP_RULE, None).select(*jobs.STREAM_FACT_COLUMNS).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert set(OOS_INPUTS) >= set(versions)


def test_status_stream_sizes_its_tasks_by_new_and_stored_rows(spark, small_dir, scratch, monkeypatch):
    from shelfspark.plans.config import GAP_RULE
    from shelfspark.plans.oos_jobs import load_inputs

    asked, deal = [], jobs.deal_by_key
    monkeypatch.setattr(jobs, "deal_by_key", lambda df, keys, rows: asked.append(rows) or deal(df, keys, rows))
    versions = {k: v for k, v in load_inputs(spark, small_dir).items() if k != "last_sold"}
    target, week = f"{scratch}/target", F.col("day_key").between(19835, 19841)
    for run in "ab":
        stream = jobs.table_stream(spark, small_dir, "last_sold").where(week)
        jobs.start_status_stream(stream, versions, target, f"{scratch}/{run}", GAP_RULE).awaitTermination()
    new = spark.read.parquet(f"{small_dir}/last_sold.parquet").where(week).count()
    assert asked == [new, new + spark.read.parquet(target).count()]
