"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers
select only the columns an operator needs, so Parquet scans read no more.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """One input table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns is not None else df


def scan_table(
    spark: SparkSession,
    path: str,
    days: tuple[int, int] | None = None,
    retailers: Iterable[int] | None = None,
    day_col: str = "day_key",
    retailer_col: str = "retailer_key",
) -> DataFrame:
    """A partitioned Parquet table restricted by its partition columns.

    The filters name partition columns, so Spark prunes whole folders
    (``PartitionFilters`` in the plan) instead of reading them.
    """
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col(day_col).between(days[0], days[1]))
    if retailers is not None:
        df = df.where(F.col(retailer_col).isin(list(retailers)))
    return df
