"""Surrogate keys, dictionaries, de-duplication and status histories."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfspark.operators import dimensions as dims
from shelfspark.operators.facts import dedupe_first_arrival


def test_first_keys_and_rerun(spark):
    source = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "v string")
    empty = spark.createDataFrame([], "natural_key string, member_key bigint")
    new = dims.assign_surrogate_keys(source, empty, "v")
    assert sorted(r.member_key for r in new.collect()) == [30001, 30002]
    dim = new.select(F.col("v").alias("natural_key"), "member_key")
    assert dims.assign_surrogate_keys(source, dim, "v").count() == 0


def test_keys_dense_unique_and_independent_of_layout(spark):
    members = spark.range(5000).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("k"))
    a = dims.dense_keys(members, "k", 100)
    b = dims.dense_keys(members.repartition(13), "k", 100)
    ka = {r.k: r.member_key for r in a.collect()}
    kb = {r.k: r.member_key for r in b.collect()}
    assert ka == kb
    assert sorted(ka.values()) == list(range(101, 5101))


def test_replay_equals_file_by_file_loads(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, None), (3, "d"), (3, "a"), (4, "e")]
    source = spark.createDataFrame(rows, "file_id bigint, v string")
    dim = spark.createDataFrame([], "natural_key string, member_key bigint")
    for f in [1, 2, 3, 4]:
        new = dims.assign_surrogate_keys(source.where(F.col("file_id") == f), dim, "v")
        dim = dim.unionByName(new.select(F.col("v").alias("natural_key"), "member_key")).checkpoint()
    stepwise = {r.natural_key: r.member_key for r in dim.collect()}
    replay = {r.v: (r.first_file_id, r.member_key) for r in dims.replay_dimension_loads(source, "v").collect()}
    assert sorted(stepwise.values()) == list(range(30001, 30006))
    assert {k: v[1] for k, v in replay.items()} == stepwise
    order = sorted(replay.values())
    assert [k for _, k in order] == sorted(k for _, k in order)


def test_dictionary_keys_per_attribute(spark):
    staged = spark.createDataFrame([("OPEN", "x"), (" Open ", "x"), ("OPEN", None)], "s string, t string")
    d = dims.attribute_dictionaries(staged, ["s", "t"])
    got = {(r.attribute, r.value): r.key for r in d.collect()}
    assert sorted(v for (a, _), v in got.items() if a == "s") == [30001, 30002]
    assert [v for (a, _), v in got.items() if a == "t"] == [30001]
    keyed = dims.key_attributes(staged, d, ["s", "t"])
    assert keyed.where(F.col("t").isNull() & F.col("t_key").isNotNull()).count() == 0


def test_earliest_file_wins(spark):
    df = spark.createDataFrame([(1, 7, "x"), (1, 3, "y"), (1, 9, "z")], "k int, file_id bigint, v string")
    assert [tuple(r) for r in dedupe_first_arrival(df, ["k"]).collect()] == [(1, 3, "y")]


def test_extract_fills_unknown_key(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5)], "a bigint, b bigint")
    got = sorted(tuple(r) for r in dims.extract_dimension(df, ["a", "b"]).collect())
    assert got == [(1, 30000), (2, 5)]


def test_status_history_incremental_equals_closed_form(spark):
    rows = [
        ("P1", 1, 1, "open"), ("P1", 1, 2, " OPEN"), ("P1", 1, 3, "RECEIVED"), ("P1", 1, 3, "open"),
        ("P1", 1, 4, "CLOSED"), ("P2", 1, 2, "OPEN"), ("P2", 1, 4, "HOLD"),
    ]
    staging = spark.createDataFrame(rows, "po_num string, po_line int, file_id bigint, po_status string")
    per_file = dims.line_status_per_file(staging)
    closed = sorted(tuple(r) for r in dims.status_versions(per_file).collect())
    assert closed == [
        ("P1", 1, 1, 3, "OPEN", False), ("P1", 1, 3, 4, "RECEIVED", False), ("P1", 1, 4, None, "CLOSED", True),
        ("P2", 1, 2, 4, "OPEN", False), ("P2", 1, 4, None, "HOLD", True),
    ]
    history = dims.status_versions(per_file.where(F.col("file_id") == 1))
    for f in [2, 3, 4]:
        history = dims.apply_status_changes(history, per_file.where(F.col("file_id") == f))
    assert sorted(tuple(r) for r in history.collect()) == closed


def test_lead_times(spark):
    rows = [
        ("P1", 1, 1, " V1 ", "2024-04-01", None),
        ("P1", 1, 2, " V1 ", "2024-04-03", "20240405"),
        ("P1", 1, 3, " V1 ", "2024-04-01", "2024-02-30"),
        ("P2", 1, 1, "V1", "20240402", "2024-04-12"),
        ("P3", 1, 1, "V2", "", "2024-04-12"),
    ]
    staging = spark.createDataFrame(
        rows, "po_num string, po_line int, file_id bigint, vendor_num string, order_date string, received_date string"
    )
    got = [tuple(r) for r in dims.lead_time_by_vendor(dims.po_lead_times(staging)).collect()]
    assert got == [("V1", 2, 7.0, 4, 10)]


def test_line_history_maintained_incrementally_equals_one_pass(spark, small_dir, scratch):
    from shelfspark.plans.dimension_jobs import maintain_line_history

    staging = spark.read.parquet(f"{small_dir}/po_staging.parquet").select("po_num", "po_line", "file_id", "po_status")
    files = sorted(r.file_id for r in staging.select("file_id").distinct().collect())
    cut = files[len(files) // 2]
    path = f"{scratch}/history"
    maintain_line_history(spark, staging.where(F.col("file_id") <= cut), path)
    stepped = sorted(map(tuple, maintain_line_history(spark, staging, path).collect()))
    rerun = sorted(map(tuple, maintain_line_history(spark, staging, path).collect()))  # nothing new
    once = sorted(map(tuple, dims.status_versions(dims.line_status_per_file(staging)).collect()))
    assert stepped == once == rerun


def test_line_history_with_late_and_changed_files(spark, scratch):
    from shelfspark.plans.dimension_jobs import maintain_line_history

    rows = [("a", 1, 1, "OPEN"), ("a", 1, 2, "RECEIVED"), ("a", 1, 3, "CLOSED"), ("b", 1, 1, "OPEN"), (None, 1, 3, "OPEN")]
    changed = [("b", 1, 1, "OPEN"), ("b", 1, 2, "CLOSED"), ("a", 1, 3, "CLOSED")]
    for files in (rows[:1] + rows[2:], rows, changed):  # the second file comes late, then two files change
        staging = spark.createDataFrame(files, "po_num string, po_line int, file_id long, po_status string")
        kept = maintain_line_history(spark, staging, f"{scratch}/history").collect()
        whole = dims.status_versions(dims.line_status_per_file(staging)).collect()
        assert sorted(map(repr, kept)) == sorted(map(repr, whole))


def test_first_rows_extract_is_repeatable(spark):
    df = spark.createDataFrame([(3, None), (1, 2), (2, None), (1, 2)], "a bigint, b bigint")
    got = [tuple(r) for r in dims.extract_dimension(df, ["a", "b"], limit=2).collect()]
    assert sorted(got) == [(1, 2), (2, 30000)]


def test_published_dimension_has_one_row_per_order_line(spark, small_dir, scratch):
    from shelfspark.plans.dimension_jobs import publish_keyed_dimension

    staging = spark.read.parquet(f"{small_dir}/po_staging.parquet")
    batch = staging.where(F.col("file_id") == staging.agg(F.max("file_id")).first()[0])
    twice = batch.unionByName(batch.withColumn("po_status", F.lit("Also in this file")))
    first = publish_keyed_dimension(spark, twice, f"{scratch}/po").collect()
    lines = {(row["po_num"], row["po_line"]): row["po_dim_key"] for row in first}
    assert len(first) == len(lines) == len(set(lines.values())) == batch.select("po_num", "po_line").distinct().count()
    later = staging.where(F.col("file_id") < batch.first()["file_id"])
    again = {(r["po_num"], r["po_line"]): r for r in publish_keyed_dimension(spark, later, f"{scratch}/po").collect()}
    assert len(again) == staging.select("po_num", "po_line").distinct().count()
    assert all(again[line]["po_dim_key"] == key for line, key in lines.items())


def test_all_staged_order_lines_are_published(spark, small_dir, odd_dir):
    from shelfspark.plans.dimension_jobs import po_dimension_publish

    for folder in (small_dir, odd_dir):
        lines = spark.read.parquet(f"{folder}/po_staging.parquet").select("po_num", "po_line").distinct().count()
        rows = po_dimension_publish(spark, folder).collect()
        assert len(rows) == lines == len({row["po_dim_key"] for row in rows})


def test_every_order_line_is_extracted_as_keys(spark, odd_dir):
    from shelfspark.plans.dimension_jobs import PO_EXTRACT_ATTRIBUTES, po_dimension_extract_first_rows

    rows = po_dimension_extract_first_rows(spark, odd_dir).toPandas()
    staging = spark.read.parquet(f"{odd_dir}/po_staging.parquet").toPandas()
    staging["po_line"] = staging["po_line"].astype("Int64").astype(str)
    rows["po_line"] = rows["po_line"].astype("Int64").astype(str)
    last = staging.groupby(["po_num", "po_line"], dropna=False)["file_id"].transform("max")
    latest = staging[(staging["file_id"] == last) | last.isna()].fillna({"po_num": "<none>"})
    rows["line_num"] = rows["po_num"].fillna("<none>")
    assert sorted(rows["po_dim_key"]) == list(range(30001, 30001 + len(rows)))
    assert len(rows) == len(latest[["po_num", "po_line"]].drop_duplicates())
    single = latest.drop_duplicates().drop_duplicates(["po_num", "po_line"], keep=False)
    joined = rows.merge(single, left_on=["line_num", "po_line"], right_on=["po_num", "po_line"], suffixes=("", "_staged"))
    for name in PO_EXTRACT_ATTRIBUTES[1:]:
        pairs = joined[[name, f"{name}_key"]].drop_duplicates()
        known = pairs[pairs[name].notna()]
        assert (pairs[pairs[name].isna()][f"{name}_key"] == 30000).all() and (known[f"{name}_key"] > 30000).all()
        assert known[name].is_unique and known[f"{name}_key"].is_unique
