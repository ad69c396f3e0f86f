"""Running caller-supplied SQL with bound values."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql_extract(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``sql`` with named parameters bound by Spark, never pasted as text.

    ``views`` registers DataFrames under names the SQL can read; a table
    name can also be a parameter through ``IDENTIFIER(:name)``.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
