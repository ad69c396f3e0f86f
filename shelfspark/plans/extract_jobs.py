"""Caller-supplied SQL extracts written partitioned by process date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import warehouse_for
from shelfspark.sources.sql import run_sql_extract
from shelfspark.sources.tables import read_table

# The default extract: one retailer's store/items of one day that have not
# sold for at least a given number of days.
STALE_ITEMS_SQL = """
SELECT day_key, retailer_key, venue_key, item_key, days_not_sold
FROM last_sold
WHERE day_key = :day AND retailer_key = :retailer AND days_not_sold >= :min_gap
"""


def sql_extract(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any],
    views: Mapping[str, DataFrame],
    target: str,
    process_date: date,
) -> tuple[DataFrame, int]:
    """Run ``sql`` with bound ``args``, write it partitioned by process date.

    Returns what was written (read back) and its row count, counted from
    the written data.
    """
    result = run_sql_extract(spark, sql, args, views).withColumn("process_date", F.lit(process_date))
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("process_date")
        .parquet(target)
    )
    written = spark.read.parquet(target).where(F.col("process_date") == F.lit(process_date))
    return written, written.count()


def sql_extract_to_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stale store/items of the run day for retailer 1, via the bound-parameter SQL extract."""
    views = {"last_sold": read_table(spark, sf_dir, "last_sold")}
    args = {"day": 19841, "retailer": 1, "min_gap": 3}
    target = f"{warehouse_for(spark, sf_dir)}/extracts/stale_items"
    written, _ = sql_extract(spark, STALE_ITEMS_SQL, args, views, target, date(2024, 4, 30))
    return written
