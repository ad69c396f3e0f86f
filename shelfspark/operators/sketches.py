"""Approximate column statistics that stay cheap at any table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_profile(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per column: exact non-null count and an estimated distinct count of its text values.

    One pass keeps a theta sketch per column. A sketch holds up to
    ``2**log_entries`` hashes, so smaller counts are exact, and the relative
    error of larger ones is about ``2**(-log_entries / 2)``. Sketches merge
    map-side; the shuffle carries one row of sketches per partition.
    """
    columns = df.columns
    # Sketches skip empty texts, so every value gets a prefix.
    text = [F.concat(F.lit("="), F.col(f"`{name}`").cast("string")) for name in columns]
    sketched = df.agg(
        *[F.count(value).alias(f"n{i}") for i, value in enumerate(text)],
        *[F.theta_sketch_agg(value, log_entries).alias(f"s{i}") for i, value in enumerate(text)],
    )
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").alias("non_null_count"),
            F.coalesce(F.theta_sketch_estimate(f"s{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"),
        )
        for i, name in enumerate(columns)
    ]
    return sketched.select(F.inline(F.array(*rows)))
