"""Out-of-stock rules on hand-worked cases: classification, budgets and quotas."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfspark.operators import oos

DAY = 100
RULE = oos.GapRule(min_gap=3, history_limit=60, spike_duration=7, threshold_factor=1.5, retailers=(1,))
VERSIONS = oos.Versions(threshold_day=DAY, base_day=DAY - 364, curr_day=DAY, spike_day=DAY, reset_day=DAY)

# (item, gap, gap_p95, ratio, spike kind, reset day, expected status; None = dropped)
CASES = [
    (1, 50, None, None, "item", None, 3),  # no threshold beats a spike
    (2, 2, 1.0, None, "item", None, 1),  # below min_gap
    (3, 15, 10.0, None, None, None, 2),  # 15 >= 10 x 1.5
    (4, 14, 10.0, 0.5, None, None, 1),  # slow sales do not change the threshold
    (5, 8, 10.0, 2.0, None, None, 2),  # 8 >= 5 x 1.5
    (6, 3, 10.0, None, "item", None, 2),  # spike threshold -1
    (7, 5, 10.0, None, "item", 90, 1),  # spike threshold 10 - 7 + 3 = 6
    (8, 6, 10.0, None, "subcat", 90, 2),  # 6 >= 6
    (9, 61, 10.0, None, None, None, None),  # beyond history_limit
]


def _tables(spark):
    last_sold = spark.createDataFrame(
        [(DAY, 1, 1000 + i, i, gap, 1.0, 1.0) for i, gap, *_ in CASES]
        + [(DAY, 1, 1000 + i, i, gap, 1.0, 1.0) for i, gap, *_ in CASES[:2]],  # exact repeats count once
        "day_key int, retailer_key bigint, venue_key bigint, item_key bigint, days_not_sold int, quantity double, net_amount double",
    )
    gaps = spark.createDataFrame(
        [(DAY, 1, i, p95) for i, _, p95, *_ in CASES if p95 is not None] + [(DAY, 1, 1, None)],
        "end_day_key int, retailer_key bigint, item_key bigint, gap_p95 double",
    ).where(F.col("item_key") != 1)
    velocity = spark.createDataFrame(
        [(DAY - 364, DAY, 1, i, r) for i, _, _, r, *_ in CASES if r is not None],
        "base_day_key int, curr_day_key int, retailer_key bigint, item_key bigint, velocity_ratio double",
    )
    events = []
    for i, _, _, _, kind, reset, _ in CASES:
        if kind == "item":
            events.append((DAY, 1, "item", i, "spike", DAY - 30))
            if reset:
                events.append((DAY, 1, "item", i, "reset", reset))
        if kind == "subcat":
            events.append((DAY, 1, "subcat", 80, "spike", DAY - 30))
            events.append((DAY, 1, "subcat", 80, "reset", reset))
    events.append((DAY, 1, "item", 3, "reset", DAY - 1))  # a reset without a spike is ignored
    spikes = spark.createDataFrame(
        events, "exec_day_key int, retailer_key bigint, scope string, scope_key bigint, event string, event_day_key int"
    )
    catalog = spark.createDataFrame(
        [(i, 80 if i == 8 else 10 + i) for i, *_ in CASES], "item_key bigint, subcat_key bigint"
    )
    return {"last_sold": last_sold, "gap_thresholds": gaps, "velocity": velocity, "spike_events": spikes, "item_catalog": catalog}


def test_classification_branches(spark):
    fact = oos.classify_days(spark, _tables(spark), DAY, DAY, RULE, VERSIONS)
    got = {r.item_key: r.status for r in fact.collect()}
    want = {i: s for i, *_, s in CASES if s is not None}
    assert got == want
    assert fact.count() == len(want)


def test_classification_columns(spark):
    fact = oos.classify_days(spark, _tables(spark), DAY, DAY, RULE, VERSIONS)
    rows = {r.item_key: r for r in fact.collect()}
    assert rows[5].gap_threshold == 5.0 and rows[5].raw_gap_threshold == 10.0 and rows[5].velocity_ratio == 2.0
    assert rows[4].gap_threshold == 10.0
    assert rows[7].item_spike_day_key == DAY - 30 and rows[7].item_reset_day_key == 90
    assert rows[8].subcat_reset_day_key == 90 and rows[8].item_spike_day_key is None
    assert rows[3].item_reset_day_key is None
    assert list(fact.columns) == oos.STOCK_FACT_COLUMNS


# Clusters (s, n) per item -> (budget, {cluster: quota} admitted, relabelled rows)
BUDGET_CASES = [
    ([(4, 10)], 0, {}),
    ([(5, 10)], 1, {1: 1}),
    ([(15, 30)], 1, {1: 1}),
    ([(55, 100)], 5, {1: 5}),
    ([(50, 52)], 2, {1: 2}),
    ([(15, 20), (10, 20), (5, 10)], 3, {1: 2, 2: 1}),
    ([(16, 20), (14, 20)], 3, {1: 2, 2: 2}),
    ([(50, 50), (0, 10)], 5, {}),
    ([(10, 11), (10, 13)], 2, {1: 1, 2: 1}),
]


def _cluster_stats(spark):
    rows = []
    for item, (clusters, _, _) in enumerate(BUDGET_CASES):
        for cluster, (s, n) in enumerate(clusters, start=1):
            rows.append((DAY, 1, item, cluster, s, n, min(s, 10 * (n - s)) / 10.0))
    return spark.createDataFrame(
        rows,
        "day_key int, retailer_key bigint, item_key bigint, cluster_id int, in_stock_count bigint, rated_count bigint, adjust_weight double",
    )


def test_budgets_round_half_even_in_decimal(spark):
    budgets = oos.adjustment_budget(_cluster_stats(spark), Decimal("1.1"))
    got = {r.item_key: r.total_adjust_count for r in budgets.collect()}
    assert got == {item: budget for item, (_, budget, _) in enumerate(BUDGET_CASES)}


def test_quotas_admit_in_weight_order(spark):
    stats = _cluster_stats(spark)
    quotas = oos.allocate_cluster_quotas(stats, oos.adjustment_budget(stats), seed=20200501)
    got: dict[int, dict[int, int]] = {}
    for r in quotas.collect():
        got.setdefault(r.item_key, {})[r.cluster_id] = r.quota
    want = {item: q for item, (_, _, q) in enumerate(BUDGET_CASES) if q}
    assert got == want


def test_weight_units_match_rate_formula(spark):
    stats = oos.cluster_stock_rates(
        spark.createDataFrame(
            [(DAY, 1, v, 1, 1 if v % 3 else 2) for v in range(30)],
            "day_key int, retailer_key bigint, venue_key bigint, item_key bigint, status int",
        ),
        spark.createDataFrame([(1, 1)], "item_key bigint, subcat_key bigint"),
        spark.createDataFrame([(v, v % 2) for v in range(30)], "venue_key bigint, cluster_id int"),
    )
    for r in stats.collect():
        direct = r.rated_count * (r.adjusted_rate - r.in_stock_rate)
        assert abs(direct - r.adjust_weight) < 1e-9


def test_most_marginal_stores_are_relabelled_first(spark):
    import hashlib

    def tie(item: int, venue: int) -> str:
        return hashlib.md5(f"7|{DAY}|1|{item}|{venue}".encode()).hexdigest()

    by_tie = {item: sorted(range(1, 7), key=lambda venue: tie(item, venue)) for item in (1, 2, 3)}
    # Item 1: the smallest margin wins over a smaller gap and an earlier tie-break.
    one = [(by_tie[1][0], 5, 2.0), (by_tie[1][1], 9, 8.0)]
    # Item 2: of equal margins, the smaller gap wins over an earlier tie-break.
    two = [(by_tie[2][0], 9, 7.0), (by_tie[2][1], 5, 3.0)]
    # Item 3: of equal margins and gaps, the seeded tie-break decides, whatever the row order.
    three = [(venue, 5, 3.0) for venue in reversed(by_tie[3])]
    rows = [
        (DAY, 1, venue, item, gap, threshold, 2)
        for item, stores in ((1, one), (2, two), (3, three))
        for venue, gap, threshold in stores
    ]
    fact = spark.createDataFrame(
        rows, "day_key int, retailer_key long, venue_key long, item_key long, sales_gap int, gap_threshold double, status int"
    ).coalesce(1)
    quotas = spark.createDataFrame(
        [(DAY, 1, 1, 4, 1), (DAY, 1, 2, 4, 1), (DAY, 1, 3, 4, 2)],
        "day_key int, retailer_key long, item_key long, cluster_id int, quota long",
    )
    clusters = spark.createDataFrame([(venue, 4) for venue in range(1, 7)], "venue_key long, cluster_id int")
    for slices in (1, 32):
        chosen = oos.select_status_adjustments(fact, quotas, clusters, seed=7, slices=slices).collect()
        assert {(r["item_key"], r["venue_key"]) for r in chosen} == {
            (1, by_tie[1][1]), (2, by_tie[2][1]), (3, by_tie[3][0]), (3, by_tie[3][1])
        }
        assert all(r["status"] == oos.IN_STOCK for r in chosen)


def test_items_without_a_threshold_row_have_no_parameters(spark):
    """Item 1 has no row, item 2 one without a value; both sell faster and have spiked."""
    tables = _tables(spark)
    keys = "retailer_key bigint, item_key bigint"
    tables["gap_thresholds"] = spark.createDataFrame([(DAY, 1, 2, None)], f"end_day_key int, {keys}, gap_p95 double")
    tables["velocity"] = spark.createDataFrame(
        [(DAY - 364, DAY, 1, i, 2.0) for i in (1, 2)], f"base_day_key int, curr_day_key int, {keys}, velocity_ratio double"
    )
    tables["spike_events"] = spark.createDataFrame(
        [(DAY, 1, "item", i, "spike", DAY - 1) for i in (1, 2)],
        "exec_day_key int, retailer_key bigint, scope string, scope_key bigint, event string, event_day_key int",
    )
    rows = {r.item_key: r for r in oos.classify_days(spark, tables, DAY, DAY, RULE, VERSIONS).collect()}
    assert rows[1].status == rows[2].status == oos.NO_THRESHOLD
    assert (rows[1].velocity_ratio, rows[1].item_spike_day_key) == (None, None)
    assert (rows[2].velocity_ratio, rows[2].item_spike_day_key) == (2.0, DAY - 1)


def test_a_store_item_with_two_rows_is_relabelled_once(spark):
    columns = "day_key int, retailer_key long, venue_key long, item_key long"
    fact = spark.createDataFrame(
        [(DAY, 1, 1, 1, 9, 2.0, 2), (DAY, 1, 1, 1, 5, 2.0, 2), (DAY, 1, 2, 1, 7, 2.0, 2), (DAY, 1, 3, 1, 30, 2.0, 2)],
        f"{columns}, sales_gap int, gap_threshold double, status int",
    )
    quotas = spark.createDataFrame([(DAY, 1, 1, 4, 2)], "day_key int, retailer_key long, item_key long, cluster_id int, quota long")
    clusters = spark.createDataFrame([(venue, 4) for venue in (1, 2, 3)], "venue_key long, cluster_id int")
    chosen = oos.select_status_adjustments(fact, quotas, clusters)
    assert sorted(r.venue_key for r in chosen.collect()) == [1, 2]
    others = {name: F.lit(None) for name in oos.STOCK_FACT_COLUMNS if name not in fact.columns}
    adjusted = oos.apply_status_adjustments(fact.withColumns(others), chosen.union(chosen))
    assert sorted(r.status for r in adjusted.collect()) == [1, 1, 1, 2]
