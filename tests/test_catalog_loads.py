"""Loads into catalog tables, and of files chosen by name."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from shelfspark.plans.config import OsaRun
from shelfspark.plans.dimension_jobs import load_order_fact, order_fact_catalog_load
from shelfspark.plans.osa_jobs import weekly_history_load
from shelfspark.sinks.writers import publish_table

LATEST_LINES = """
WITH line AS (
  SELECT * FROM po_staging
  QUALIFY row_number() OVER (PARTITION BY po_num, po_line ORDER BY file_id DESC, order_qty DESC, item_nbr DESC, club_nbr DESC) = 1
)
SELECT po_num, po_line, file_id, order_qty,
       coalesce((SELECT min(item_key) FROM item_catalog i WHERE i.item_nbr = line.item_nbr), 30000) AS item_key,
       coalesce((SELECT min(venue_key) FROM venues v WHERE v.store_nbr = line.club_nbr), 30000) AS venue_key
FROM line
"""


@pytest.fixture()
def name():
    return f"t_{uuid.uuid4().hex}"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_order_fact(spark, folder, request):
    path = request.getfixturevalue(folder)
    runs = [sorted(map(tuple, order_fact_catalog_load(spark, path).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert [row[:6] for row in runs[0]] == sorted(duckdb_rows(LATEST_LINES, path)[1])
    staged = {}
    for r in spark.read.parquet(f"{path}/po_staging.parquet").collect():
        staged.setdefault((r.po_num, r.po_line, r.file_id, r.order_qty), set()).add((r.vendor_num, r.carrier_name))
    for at in (0, 1):
        pairs = {(members.copy().pop()[at], row[6 + at]) for row in runs[0] if len(members := staged[row[:4]]) == 1}
        assert len({value for value, _ in pairs}) == len({key for _, key in pairs}) == len(pairs)
        assert all((key == 30000) == (value is None) for value, key in pairs)


def test_later_files_update_lines_and_keep_known_members(spark, scratch, name):
    columns = "po_num string, po_line int, file_id long, order_qty int, item_nbr string, club_nbr string, vendor_num string, carrier_name string"
    items = spark.createDataFrame([(7, "i"), (5, "i")], "item_key long, item_nbr string")
    venues = spark.createDataFrame([(9, "s")], "venue_key long, store_nbr string")
    tables = {part: f"{name}_{part}" for part in ("fact", "vendor", "carrier")}

    def load(rows):
        return {(r.po_num, r.po_line): r for r in load_order_fact(spark.createDataFrame(rows, columns), items, venues, tables, scratch).collect()}

    first = load([("a", 1, 1, 5, "i", "s", "v", None), ("b", 1, 1, 5, "x", "S", "V", "c")])
    assert (first["a", 1].item_key, first["a", 1].venue_key, first["a", 1].carrier_key) == (5, 9, 30000)
    assert {first["a", 1].vendor_key, first["b", 1].vendor_key} == {30001, 30002}
    second = load([("a", 1, 2, 6, "i", "s", "w", "c"), ("c", 1, 2, 1, "i", "s", "v", "d")])
    assert len(second) == 3 and second["b", 1] == first["b", 1]
    assert (second["a", 1].order_qty, second["a", 1].vendor_key, second["a", 1].carrier_key) == (6, 30003, 30001)
    assert second["c", 1].vendor_key == first["a", 1].vendor_key


def test_a_failed_publication_leaves_the_table(spark, scratch, name):
    publish_table(spark.range(3), name, scratch)
    reader = spark.table(name)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_table(spark.range(3).select((F.col("id") / (F.col("id") - 1)).cast("long").alias("id")), name, scratch)
    assert spark.table(name).count() == 3
    publish_table(spark.table(name).where("id > 0"), name, scratch)
    assert spark.table(name).count() == 2
    assert reader.count() in (2, 3)


def test_the_history_load_goes_on_after_a_stop(spark, small_dir, scratch):
    osa = spark.read.parquet(f"{small_dir}/osa_extract.parquet")
    log = spark.createDataFrame([("weekly", dt.date(2024, 3, 23))], "feed_type string, file_date date")
    run = OsaRun(today=dt.date(2024, 5, 16))
    whole, missing = weekly_history_load(spark, osa, log, f"{scratch}/a", run)
    assert whole.count() and missing.where("load_date = '2024-03-30'").count() == 4
    # The second step finds no such column, as if the delivery had broken off.
    broken = osa.withColumn("osa_flag", F.when(F.col("calendar_dt") > "2024-04-10", F.raise_error(F.lit("stop"))).otherwise(F.col("osa_flag")))
    with pytest.raises(Exception, match="stop"):
        weekly_history_load(spark, broken, log, f"{scratch}/b", run)
    done = {p: p.stat().st_mtime_ns for p in Path(f"{scratch}/b/weekly_load_log").rglob("_SUCCESS")}
    resumed, _ = weekly_history_load(spark, osa, log, f"{scratch}/b", run)
    assert done and all(p.stat().st_mtime_ns == at for p, at in done.items())
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, whole.collect()))
    files = spark.read.parquet(f"{scratch}/b/weekly_load_log")
    assert files.count() == files.select("source_file").distinct().count() > 0
