"""Approximate statistics stay within their promised error against exact values."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from registry import job


def test_distinct_estimates_within_five_percent(spark, mid_dir):
    got = {r.column_name: (r.non_null_count, r.approx_distinct) for r in job("approx_distinct_profile")(spark, mid_dir).collect()}
    path = f"{mid_dir}/po_staging.parquet"
    con = duckdb.connect()
    cols = [c for c, *_ in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
    assert list(got) == cols
    for c in cols:
        nn, exact = con.execute(f'SELECT count("{c}"), count(DISTINCT CAST("{c}" AS VARCHAR)) FROM \'{path}\'').fetchone()
        est_nn, est = got[c]
        assert est_nn == nn
        if exact <= 100:
            assert est == exact, c
        else:
            assert abs(est - exact) <= 0.05 * exact, c


def test_gap_percentile_estimate_rank_error(spark, mid_dir):
    from shelfspark.operators.gaps import sale_gaps

    gaps = sale_gaps(spark.read.parquet(f"{mid_dir}/last_sold.parquet").where(F.col("day_key") <= 19841))
    est = job("gap_p95_estimate")(spark, mid_dir)
    exact = job("gap_threshold_compute")(spark, mid_dir)
    ranks = (
        gaps.join(est, ["retailer_key", "item_key"])
        .join(exact.select("retailer_key", "item_key", "gap_p95"), ["retailer_key", "item_key"])
        .groupBy("retailer_key", "item_key", "gaps", "gap_p95_approx", "gap_p95")
        .agg(
            F.count_if(F.col("gap") < F.col("gap_p95_approx")).alias("below_est"),
            F.count_if(F.col("gap") <= F.col("gap_p95_approx")).alias("upto_est"),
            F.count_if(F.col("gap") < F.col("gap_p95")).alias("below_exact"),
            F.count_if(F.col("gap") <= F.col("gap_p95")).alias("upto_exact"),
        )
    )
    assert ranks.count() == exact.count() > 0
    slack = F.greatest(F.lit(1.0), F.col("gaps") * 0.01)
    # Some rank of the estimate lies within the slack of some rank of the exact percentile.
    far = ranks.where(
        (F.col("below_est") + 1 > F.col("upto_exact") + slack) | (F.col("upto_est") < F.col("below_exact") + 1 - slack)
    )
    assert far.count() == 0
