"""Streaming jobs run to completion over the delivered tables.

Each run reads a table as a file stream, processes everything available
(``availableNow``) in micro-batches with its own checkpoint, and returns
the target it maintains.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans.config import GAP_RULE, HISTORY
from shelfspark.plans.oos_jobs import OOS_INPUTS
from shelfspark.session import warehouse_for
from shelfspark.sources.tables import read_table
from shelfspark.streaming import jobs


def _run_root(spark: SparkSession, sf_dir: str, name: str) -> str:
    return f"{warehouse_for(spark, sf_dir, 'streams')}/{name}/{uuid.uuid4().hex}"


def osa_stream_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest delivered OSA row per region, date, store and item, maintained from a stream."""
    root = _run_root(spark, sf_dir, "osa_latest")
    stream = jobs.table_stream(spark, sf_dir, "osa_extract")
    jobs.start_latest_upsert(stream, f"{root}/target", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{root}/target").select(*stream.columns)


def inventory_stream_first_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The earliest-file inventory row per SKU, store and day, maintained from a stream."""
    root = _run_root(spark, sf_dir, "inventory_first")
    stream = jobs.table_stream(spark, sf_dir, "inventory_fact")
    jobs.start_first_arrival(stream, f"{root}/target", f"{root}/checkpoint").awaitTermination()
    schema = stream.select(*jobs.FIRST_ARRIVAL_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{root}/target").select(*jobs.FIRST_ARRIVAL_COLUMNS)


def feed_lines_stream_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid, quarantined and skipped line counts per delivered file, from a stream."""
    root = _run_root(spark, sf_dir, "feed_validation")
    stream = jobs.table_stream(spark, sf_dir, "feed_lines")
    jobs.start_line_validation(
        stream, f"{root}/counts", f"{root}/quarantine", f"{root}/checkpoint"
    ).awaitTermination()
    return jobs.line_validation_totals(spark, f"{root}/counts")


def osa_stream_region_day_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagged store/items per region and day from a stream, ignoring deliveries 4+ days late."""
    root = _run_root(spark, sf_dir, "region_day")
    stream = jobs.table_stream(spark, sf_dir, "osa_extract")
    jobs.start_region_day_counts(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    jobs.emit_open_days(spark, f"{root}/out")
    return jobs.emitted_region_days(spark, f"{root}/out")


def oos_status_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stock-fact labels of the history span, classified as last-sold days stream in."""
    root = _run_root(spark, sf_dir, "oos_status")
    versions = {name: read_table(spark, sf_dir, name, cols) for name, cols in OOS_INPUTS.items() if name != "last_sold"}
    stream = jobs.table_stream(spark, sf_dir, "last_sold").where(F.col("day_key").between(*HISTORY))
    jobs.start_status_stream(stream, versions, f"{root}/target", f"{root}/checkpoint", GAP_RULE).awaitTermination()
    return spark.read.parquet(f"{root}/target").select(
        F.col("day_key").cast("int").alias("day_key"), *jobs.STREAM_FACT_COLUMNS[1:]
    )
