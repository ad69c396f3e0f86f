"""Recomputing gap thresholds from the last-sold snapshots, exactly and approximately."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators import gaps, sketches
from shelfspark.session import warehouse_for
from shelfspark.sinks.writers import read_back, write_partitioned
from shelfspark.sources.tables import read_table

THRESHOLD_SCHEMA = T.StructType(
    [
        T.StructField("end_day_key", T.IntegerType()),
        T.StructField("retailer_key", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("gaps", T.LongType()),
        T.StructField("gap_p95", T.IntegerType()),
    ]
)


def _snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "last_sold", ["day_key", "retailer_key", "venue_key", "item_key", "days_not_sold"])


def gap_threshold_compute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each item's exact 95th-percentile sales gap, stored as the threshold version of the last day."""
    snapshots = _snapshots(spark, sf_dir)
    end_day = snapshots.agg(F.max("day_key")).first()[0]
    p95 = gaps.exact_gap_percentile(gaps.sale_gaps(snapshots), 95)
    version = p95.select(F.lit(end_day).cast("int").alias("end_day_key"), "retailer_key", "item_key", "gaps", "gap_p95")
    path = f"{warehouse_for(spark, sf_dir)}/gap_thresholds/{uuid.uuid4().hex}"
    write_partitioned(version, path, ["end_day_key"])
    return (
        read_back(spark, path, THRESHOLD_SCHEMA)
        .select("retailer_key", "item_key", "gaps", "gap_p95")
    )


def gap_p95_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each item's 95th-percentile sales gap from a mergeable quantile sketch."""
    return gaps.approx_gap_percentile(gaps.sale_gaps(_snapshots(spark, sf_dir)))


def approx_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct counts of every purchase-order staging column."""
    return sketches.approx_distinct_profile(read_table(spark, sf_dir, "po_staging"))
