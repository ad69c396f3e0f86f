"""Readers and writers: dated folders, date-named files, catalog inserts, delimited round trips."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from shelfspark.sinks.writers import export_delimited, insert_append, insert_overwrite, recover_partitions
from shelfspark.sources.sql import run_sql_extract


def _landing(spark, small_dir: str, root: Path) -> None:
    """Lay osa_extract out as delivered: one folder per region, one per CALENDAR_DT, with markers."""
    osa = spark.read.parquet(f"{small_dir}/osa_extract.parquet").withColumnRenamed("calendar_dt", "CALENDAR_DT")
    for region in ("east", "west"):
        osa.where(F.col("region") == region).drop("region").write.partitionBy("CALENDAR_DT").parquet(str(root / region))


def test_catalog_inserts_match_columns_by_name(spark, scratch):
    spark.sql(f"CREATE TABLE IF NOT EXISTS dim_t (a INT, b STRING) USING parquet LOCATION '{scratch}/dim_t'")
    try:
        insert_append(spark.createDataFrame([("x", 1)], "b string, a int"), "dim_t")
        insert_append(spark.createDataFrame([("y", 2)], "b string, a int"), "dim_t")
        assert sorted(tuple(r) for r in spark.table("dim_t").collect()) == [(1, "x"), (2, "y")]
        insert_overwrite(spark.createDataFrame([("z", 3)], "b string, a int"), "dim_t")
        assert [tuple(r) for r in spark.table("dim_t").collect()] == [(3, "z")]
    finally:
        spark.sql("DROP TABLE IF EXISTS dim_t")


def test_recover_partitions_makes_new_days_visible(spark, scratch):
    loc = f"{scratch}/fact_t"
    spark.sql(f"CREATE TABLE IF NOT EXISTS fact_t (v INT, day_key INT) USING parquet PARTITIONED BY (day_key) LOCATION '{loc}'")
    try:
        spark.createDataFrame([(1, 10), (2, 11)], "v int, day_key int").write.mode("append").partitionBy("day_key").parquet(loc)
        recover_partitions(spark, "fact_t")
        assert spark.table("fact_t").count() == 2
    finally:
        spark.sql("DROP TABLE IF EXISTS fact_t")


def test_sql_extract_binds_values_and_names(spark, small_dir):
    views = {"last_sold": spark.read.parquet(f"{small_dir}/last_sold.parquet")}
    sql = "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE day_key = :day AND retailer_key = :r"
    n = run_sql_extract(spark, sql, {"t": "last_sold", "day": 19841, "r": 1}, views).first().n
    want = views["last_sold"].where("day_key = 19841 AND retailer_key = 1").count()
    assert n == want > 0


def test_convert_parquet_to_delimited_with_header_and_stamps(spark, scratch):
    from shelfspark.sinks.writers import convert_parquet_to_delimited

    src = f"{scratch}/src"
    spark.createDataFrame([("2024-04-21", "a|b", 1)], "calendar_dt string, note string, v int").write.parquet(src)
    convert_parquet_to_delimited(spark, src, f"{scratch}/out", "calendar_dt", dt.date(2024, 4, 30))
    back = spark.read.option("header", True).option("sep", "|").option("escape", '"').csv(f"{scratch}/out")
    assert back.columns == ["calendar_dt", "note", "v", "tx_date", "load_date"]
    assert [tuple(r) for r in back.collect()] == [("2024-04-21", "a|b", "1", "20240421", "20240430")]


def test_scan_table_prunes_partitions(spark, scratch):
    from shelfspark.sources.tables import scan_table

    path = f"{scratch}/fact"
    spark.createDataFrame([(d, r, 1) for d in (1, 2, 3) for r in (1, 2, 3)], "day_key int, retailer_key int, v int").write.partitionBy(
        "day_key", "retailer_key"
    ).parquet(path)
    df = scan_table(spark, path, days=(2, 3), retailers=[1, 3])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day_key" in plan.split("PartitionFilters: [", 1)[1]
    assert df.count() == 4


def test_delimited_text_keeps_spaces_empties_and_microseconds(spark, scratch):
    from shelfspark.sinks.writers import NULL_MARK, TIMESTAMP_FORMAT, export_delimited

    rows = spark.sql(
        "SELECT * FROM VALUES (' a ', '', timestamp'2024-04-21 01:02:03.456789'), (null, '\"|', null) AS t(x, y, at)"
    )
    export_delimited(rows, f"{scratch}/text", header=True, null_value=NULL_MARK)
    back = spark.read.schema(rows.schema).csv(
        f"{scratch}/text", sep="|", header=True, quote='"', escape='"', timestampFormat=TIMESTAMP_FORMAT, nullValue=NULL_MARK
    )
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))


def test_appending_missing_keys_twice_adds_nothing(spark, scratch):
    from shelfspark.sinks.writers import append_missing

    rows = spark.createDataFrame([(1, None, "a"), (None, 2, "b")], "k long, j long, v string")
    append_missing(rows, f"{scratch}/set", ["k", "j"])
    append_missing(rows.unionByName(rows.selectExpr("k + 1 AS k", "j", "v").where("k = 2")), f"{scratch}/set", ["k", "j"])
    assert sorted(map(repr, spark.read.parquet(f"{scratch}/set").select("k", "v").collect())) == [
        "Row(k=1, v='a')", "Row(k=2, v='a')", "Row(k=None, v='b')"
    ]
