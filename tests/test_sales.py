"""Snapshots, demand spikes and recoveries on hand-made sales."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from shelfspark.operators import inventory, sales
from shelfspark.operators.osa import audit_recovery
from shelfspark.plans.sales_jobs import add_snapshot_day

SNAPSHOT = "day_key int, retailer_key long, venue_key long, item_key long, days_not_sold int, quantity double, net_amount double"


def test_a_day_added_to_the_day_before_equals_one_built_from_all_sales(spark, small_dir, scratch):
    last_sold = spark.read.parquet(f"{small_dir}/last_sold.parquet").select(*[c.split()[0] for c in SNAPSHOT.split(", ")])
    sold = sales.latest_sales(last_sold)
    path = f"{scratch}/snapshots"
    sales.daily_snapshots(sold, 19780, 19780).write.partitionBy("day_key", "retailer_key").parquet(path)
    for day in (19781, 19782, 19782):
        add_snapshot_day(spark, last_sold, path, day)
    stepped = spark.read.schema(last_sold.schema).parquet(path).select(*last_sold.columns)
    whole = sales.daily_snapshots(sold, 19780, 19782)
    assert sorted(map(tuple, stepped.collect())) == sorted(map(tuple, whole.collect())) != []


def test_the_largest_sale_of_a_day_counts(spark):
    nan = float("nan")
    rows = [(1, 1, 1, 1, 0, None, 9.0), (1, 1, 1, 1, 0, nan, 1.0), (1, 1, 1, 1, 0, 2.0, None), (1, 1, 1, 1, 0, 2.0, -3.0),
            (1, 1, -1, 1, 0, 5.0, 5.0), (1, 1, 1, 2, 1, 5.0, 5.0)]
    assert [tuple(r) for r in sales.latest_sales(spark.createDataFrame(rows, SNAPSHOT)).collect()] == [(1, 1, 1, 1, 2.0, -3.0)]


def test_spikes_and_resets(spark):
    """Two units a week, then a burst of 12 on day 107: its week is high until day 113."""
    rows = [(day, 1, 1, 5, 2.0) for day in range(65, 107, 7)] + [(107, 1, 1, 5, 12.0)]
    sold = spark.createDataFrame(rows, "day_key int, retailer_key long, venue_key long, item_key long, units double")
    items = spark.createDataFrame([(5, 40), (6, None)], "item_key long, subcat_key long")
    events = sales.demand_spikes(sold, items, [100, 107, 114, 121]).collect()
    expected = {(107, "spike", 107), (114, "spike", 107), (114, "reset", 114), (121, "spike", 107), (121, "reset", 114)}
    for scope, key in (("item", 5), ("subcat", 40)):
        assert {(r.exec_day_key, r.event, r.event_day_key) for r in events if (r.scope, r.scope_key) == (scope, key)} == expected
    assert len(events) == 10


def test_recovery_reads_no_day_before_the_first_finding(spark, scratch):
    schema = "day_key int, venue_key long, item_key long, sales_gap int, status int"
    rows = [(10, 1, 1, 4, 2), (11, 1, 1, 5, 3), (12, 1, 1, 0, 3), (13, 1, 1, 0, 1), (10, 1, 2, 0, 1)]
    spark.createDataFrame(rows, schema).write.partitionBy("day_key").parquet(f"{scratch}/fact")
    # Made up for the test: an earlier day that can't be read.
    broken = Path(scratch) / "fact" / "day_key=9"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not Parquet")
    osa = spark.createDataFrame(
        [("1970-01-11", "s", "a", True), ("1970-01-11", "s", "a", True), ("1970-01-11", "s", "b", True),
         ("1970-01-13", "s", "c", True), ("1970-01-05", "s", "a", False), ("1970-01-05", "?", "a", True)],
        "calendar_dt string, store_nbr string, item_nbr string, audit_oos boolean",
    )
    venues = spark.createDataFrame([(1, "s", "east")], "venue_key long, store_nbr string, region string")
    items = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "item_key long, item_nbr string")
    fact = spark.read.schema(schema).parquet(f"{scratch}/fact")
    assert sorted(map(tuple, audit_recovery(osa, fact, venues, items).collect())) == [
        (10, 1, 1, "east", True, 12, 2), (10, 1, 2, "east", False, None, None), (12, 1, 3, "east", None, None, None)
    ]


def test_causes_follow_the_latest_file(spark):
    columns = [*inventory.INVENTORY_KEYS, "file_id", "venue_dim_key", "item_dim_key", *inventory.STOCK_PLACES.values()]
    nan = float("nan")
    rows = [
        (1, 1, 5, 1, 1, 1, 9.0, 0.0, 0.0), (1, 1, 5, 2, 1, 1, 0.0, 0.0, 3.0), (2, 1, 5, 1, 1, 1, nan, 2.0, 0.0),
        (3, 1, 5, 1, 1, 2, None, -1.0, 0.0),
    ]
    stock = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c.endswith('qty') else 'long'}" for c in columns))
    fact = spark.createDataFrame(
        [(5, 1, 1, 1, 2), (5, 1, 1, 2, 2), (5, 1, 1, 3, 2), (5, 1, 2, 3, 2), (5, 1, 1, 4, 1), (6, 1, 1, 1, 2)],
        "day_key long, retailer_key long, venue_key long, item_key long, status int",
    )
    assert {tuple(r)[2:] for r in inventory.out_of_stock_causes(fact, stock).collect()} == {
        ("off_site", 1, 1, 1, 0.25), ("not_ordered", 1, 1, 1, 0.25), ("no_record", 2, 2, 1, 0.5)
    }


def test_units_without_a_number_count_as_none(spark):
    rows = [(1, 1, 1, 1, 0, float("nan"), None), (1, 1, 1, 1, 0, None, None)]
    assert sales.daily_sales(spark.createDataFrame(rows, SNAPSHOT)).select(F.sum("units")).first()[0] == 0
