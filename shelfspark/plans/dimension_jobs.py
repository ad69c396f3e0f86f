"""Dimension jobs: member loads, attribute keying, publishing, extracts and histories."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators import dimensions as dims
from shelfspark.operators.facts import pick_per_key
from shelfspark.session import path_exists, table_name, warehouse_for
from shelfspark.sinks.writers import export_delimited, insert_append, publish_table, read_back
from shelfspark.sources.tables import read_table

# Purchase-order attributes kept as value dictionaries.
PO_ATTRIBUTES = ("po_status", "po_type", "carrier_name", "event_desc", "dept_num", "new_item_flag", "fresh_flag")
# Staging batch of the keying run: the files of 2024-04-22 to 2024-04-28.
KEYING_FILES = (2024042200, 2024042899)

DIM_SCHEMA = T.StructType(
    [
        T.StructField("natural_key", T.StringType()),
        T.StructField("member_key", T.LongType()),
        T.StructField("file_id", T.LongType()),
    ]
)
DICT_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("key", T.LongType()),
        T.StructField("file_id", T.LongType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return read_back(spark, path, schema)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension fed by one source column; ``sequence_key`` gives members integer keys."""

    name: str
    source_column: str
    sequence_key: bool


def load_dimensions(
    spark: SparkSession, source: DataFrame, specs: Sequence[DimensionSpec], batch_id: int, root: str
) -> None:
    """Append the batch's new members to each dimension under ``root``.

    Members are the batch's distinct non-null values of the spec's column,
    as text; only those not yet present (exact text) are appended, so a
    rerun of the batch adds nothing. Columns are selected by name before the
    append.
    """
    batch = source.where(F.col("file_id") == batch_id)
    for spec in specs:
        path = f"{root}/{spec.name}"
        existing = _read_or_empty(spark, path, DIM_SCHEMA)
        members = batch.select(F.col(spec.source_column).cast("string").alias("natural_key")).where(
            F.col("natural_key").isNotNull()
        )
        if spec.sequence_key:
            new = dims.assign_surrogate_keys(members, existing, "natural_key")
        else:
            new = members.distinct().join(existing.select("natural_key"), "natural_key", "left_anti").withColumn(
                "member_key", F.lit(None).cast("bigint")
            )
        new = new.withColumn("file_id", F.lit(batch_id).cast("bigint"))
        new.select(*DIM_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def read_dimensions(spark: SparkSession, root: str, specs: Sequence[DimensionSpec]) -> DataFrame:
    """All dimensions under ``root`` as ``(dim, natural_key, member_key, file_id)``."""
    out = None
    for spec in specs:
        d = read_back(spark, f"{root}/{spec.name}", DIM_SCHEMA).select(F.lit(spec.name).alias("dim"), "*")
        out = d if out is None else out.unionByName(d)
    return out


def dimension_batch_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vendor dimension as loading every staging file in delivery order leaves it."""
    staging = read_table(spark, sf_dir, "po_staging", ["file_id", "vendor_num"])
    return dims.replay_dimension_loads(staging, "vendor_num")


def key_po_attributes(
    spark: SparkSession, staged: DataFrame, dictionary_path: str, batch_id: int | None = None
) -> DataFrame:
    """Grow the attribute dictionaries with the staged values and key the staged rows.

    New values are appended to the dictionary table; the table is then read
    again, so keys always come from what was stored.
    """
    existing = _read_or_empty(spark, dictionary_path, DICT_SCHEMA)
    new = dims.attribute_dictionaries(staged, PO_ATTRIBUTES, existing.drop("file_id"))
    new.withColumn("file_id", F.lit(batch_id).cast("bigint")).select(*DICT_SCHEMA.fieldNames()).write.mode(
        "append"
    ).parquet(dictionary_path)
    dictionary = read_back(spark, dictionary_path, DICT_SCHEMA)
    return dims.key_attributes(staged, dictionary, PO_ATTRIBUTES)


def po_attribute_keying(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key one week of staged order lines by fresh attribute dictionaries."""
    staging = read_table(spark, sf_dir, "po_staging")
    staged = staging.where(F.col("file_id").between(*KEYING_FILES)).distinct()
    path = f"{warehouse_for(spark, sf_dir)}/po_keying/{uuid.uuid4().hex}/dictionary"
    keyed = key_po_attributes(spark, staged, path)
    return keyed.select("po_num", "po_line", "file_id", *[f"{a}_key" for a in PO_ATTRIBUTES])


def publish_keyed_dimension(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Stage a batch, key it, append it to history, overwrite the published dimension.

    Steps run in that order; the batch's largest file id is its batch id. The
    published dimension holds one row per order line, from its latest file,
    with a ``po_dim_key`` that never changes. The batch's lines are merged
    into it; the history isn't read again.
    """
    batch_id = batch.agg(F.max("file_id")).first()[0]
    stage_path = f"{root}/po_stage"
    batch.distinct().write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    keyed = key_po_attributes(spark, staged, f"{root}/po_dictionary", batch_id)
    cols = ["po_num", "po_line", "file_id", *[f"{a}_key" for a in PO_ATTRIBUTES]]
    history_path = f"{root}/po_dim_history"
    (
        keyed.select(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_id")
        .parquet(history_path)
    )
    arrived = pick_per_key(keyed.select(*cols), ["po_num", "po_line"], ["file_id"])
    lines = arrived.select(F.concat_ws("|", "po_num", F.col("po_line").cast("string")).alias("natural_key"))
    line_path = f"{root}/po_line_keys"
    line_dim = _read_or_empty(spark, line_path, DIM_SCHEMA)
    dims.assign_surrogate_keys(lines, line_dim, "natural_key").withColumn(
        "file_id", F.lit(batch_id).cast("bigint")
    ).select(*DIM_SCHEMA.fieldNames()).write.mode("append").parquet(line_path)
    line_keys = read_back(spark, line_path, DIM_SCHEMA).select("natural_key", F.col("member_key").alias("po_dim_key"))
    published = arrived.withColumn(
        "natural_key", F.concat_ws("|", "po_num", F.col("po_line").cast("string"))
    ).join(line_keys, "natural_key").select("po_dim_key", *cols)
    published_path = f"{root}/po_dim"
    if path_exists(spark, published_path):
        merged = spark.read.parquet(published_path).unionByName(published)
        published = pick_per_key(merged, ["po_num", "po_line"], ["file_id"]).checkpoint()
    published.write.mode("overwrite").parquet(published_path)
    return spark.read.parquet(published_path)


def po_dimension_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all purchase-order files as one batch, key it and publish the order dimension."""
    staging = read_table(spark, sf_dir, "po_staging")
    return publish_keyed_dimension(spark, staging, f"{warehouse_for(spark, sf_dir)}/po_dimension")


def po_dimension_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct attribute-key rows of the order dimension, nulls filled with 30000, as one pipe-delimited file.

    Without the lines' own keys the combinations stay few enough for one file.
    """
    published = po_dimension_publish(spark, sf_dir)
    key_cols = [f"{a}_key" for a in PO_ATTRIBUTES]
    rows = dims.extract_dimension(published, key_cols)
    path = f"{warehouse_for(spark, sf_dir)}/po_dimension/extract"
    export_delimited(rows, path, sep="|", header=False, single_file=True)
    schema = T.StructType([T.StructField(c, T.LongType()) for c in key_cols])
    return spark.read.schema(schema).option("sep", "|").csv(path)


# The staged columns of a purchase-order line that its extract replaces by keys.
PO_EXTRACT_ATTRIBUTES = (
    "po_num", "order_date", "ship_date", "cancel_date", "must_arrive_date", "received_date", "new_item_flag",
    "po_status", "vendor_num", "po_type", "dept_num", "carrier_name", "fresh_flag", "event_desc", "item_desc",
    "retailer_sku", "cat_desc", "subcat_desc", "upc",
)


def po_dimension_extract_first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order line as key rows, written as pipe-delimited text that replaces the last extract.

    A line's values are those of its latest file. Unknown values have the key
    30000; lines and the values of each column are numbered above it. The text
    holds the keys only, in one file per task.
    """
    staging = read_table(spark, sf_dir, "po_staging")
    staging = staging.select("po_num", "po_line", "file_id", *PO_EXTRACT_ATTRIBUTES[1:])
    lines = pick_per_key(staging, ["po_num", "po_line"], ["file_id"]).withColumn(
        "line", F.to_json(F.struct("po_num", "po_line"))
    )
    numbered = dims.dense_keys(lines, "line", dims.UNKNOWN_KEY, "po_dim_key")
    root = f"{warehouse_for(spark, sf_dir)}/po_line_extract"
    numbered.write.mode("overwrite").parquet(f"{root}/lines")
    numbered = spark.read.parquet(f"{root}/lines")
    dims.attribute_dictionaries(numbered, PO_EXTRACT_ATTRIBUTES).write.mode("overwrite").parquet(f"{root}/dictionary")
    keyed = dims.key_attributes(numbered, spark.read.parquet(f"{root}/dictionary"), PO_EXTRACT_ATTRIBUTES)
    keys = ["po_dim_key", *[f"{name}_key" for name in PO_EXTRACT_ATTRIBUTES]]
    rows = keyed.select("po_num", "po_line", *keys).na.fill(dims.UNKNOWN_KEY, subset=keys)
    rows.write.mode("overwrite").parquet(f"{root}/keyed")
    rows = spark.read.parquet(f"{root}/keyed")
    export_delimited(rows.select(*keys), f"{root}/extract", single_file=False)
    return rows


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("po_num", T.StringType()),
        T.StructField("po_line", T.IntegerType()),
        T.StructField("valid_from_file_id", T.LongType()),
        T.StructField("valid_to_file_id", T.LongType()),
        T.StructField("po_status", T.StringType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def maintain_line_history(spark: SparkSession, staging: DataFrame, path: str) -> DataFrame:
    """Bring the stored order-line history up to date with the staging files.

    A log next to the history holds a digest of each applied file. Lines in new
    files get their history anew from all their files, so a file may arrive late;
    the other lines stay. If an applied file has changed or is gone, the whole
    history is built anew, as lines may have left it. The log is written last: after
    a stop, the next run applies the same files again.
    """
    line = ["po_num", "po_line"]
    per_file = dims.line_status_per_file(staging)
    content = F.sum(F.xxhash64(*line, "po_status").cast("decimal(38,0)")).alias("content")
    files = per_file.groupBy("file_id").agg(F.count("*").alias("lines"), content).checkpoint()
    applied = _read_or_empty(spark, f"{path}_files", files.schema)
    stored = _read_or_empty(spark, path, HISTORY_SCHEMA)
    if applied.isEmpty() or not applied.exceptAll(files).isEmpty():
        history = dims.status_versions(per_file)
    else:
        new = files.join(applied, "file_id", "left_anti").select("file_id")
        touched = per_file.join(new, "file_id", "left_semi").select(*line).distinct()
        same = [F.col(f"l.{name}").eqNullSafe(F.col(f"t.{name}")) for name in line]
        rebuilt = dims.status_versions(per_file.alias("l").join(touched.alias("t"), same, "left_semi"))
        untouched = stored.alias("l").join(touched.alias("t"), same, "left_anti")
        history = untouched.unionByName(rebuilt.select(*stored.columns))
    history.select(*HISTORY_SCHEMA.fieldNames()).checkpoint().write.mode("overwrite").parquet(path)
    files.write.mode("overwrite").parquet(f"{path}_files")
    return read_back(spark, path, HISTORY_SCHEMA)


def po_line_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versioned status history of every order line across the staging files."""
    staging = read_table(spark, sf_dir, "po_staging", ["po_num", "po_line", "file_id", "po_status"])
    return maintain_line_history(spark, staging, f"{warehouse_for(spark, sf_dir)}/po_line_history")


def po_lead_time_by_vendor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order-to-receipt lead time per vendor from the staged order lines."""
    cols = ["po_num", "po_line", "file_id", "vendor_num", "order_date", "received_date"]
    staging = read_table(spark, sf_dir, "po_staging", cols)
    return dims.lead_time_by_vendor(dims.po_lead_times(staging))


def _keyed_members(source: DataFrame, column: str, table: str, root: str) -> DataFrame:
    """Catalog dimension ``table`` after the new values of ``column`` were appended to it."""
    spark = source.sparkSession
    if not spark.catalog.tableExists(table):
        publish_table(spark.createDataFrame([], "natural_key string, member_key long"), table, root)
    new = dims.assign_surrogate_keys(source, spark.table(table), column)
    # Kept first: the new keys depend on the table that they are appended to.
    insert_append(new.select(F.col(column).alias("natural_key"), "member_key").checkpoint(), table)
    return spark.table(table)


def load_order_fact(
    staging: DataFrame, item_catalog: DataFrame, venues: DataFrame, tables: dict[str, str], root: str
) -> DataFrame:
    """Load order lines into the catalog table ``tables["fact"]``, keyed to their dimensions.

    New vendors and carriers enter ``tables["vendor"]`` and ``tables["carrier"]``
    first; known ones keep their keys. A line's latest file counts. Loaded lines
    replace those of the same number and all others stay, so a rerun adds nothing.
    Unknown members have key 30000.
    """
    spark = staging.sparkSession
    line = ["po_num", "po_line"]
    latest = pick_per_key(
        staging.select(*line, "file_id", "order_qty", "item_nbr", "club_nbr", "vendor_num", "carrier_name"),
        line, ["file_id", "order_qty", "item_nbr", "club_nbr"],
    )
    masters = [
        ("item_nbr", item_catalog.groupBy("item_nbr").agg(F.min("item_key").alias("item_key"))),
        ("club_nbr", venues.groupBy(F.col("store_nbr").alias("club_nbr")).agg(F.min("venue_key").alias("venue_key"))),
    ]
    for column, name in (("vendor_num", "vendor"), ("carrier_name", "carrier")):
        members = _keyed_members(staging, column, tables[name], root)
        masters.append((column, members.select(F.col("natural_key").alias(column), F.col("member_key").alias(f"{name}_key"))))
    keys = []
    for column, master in masters:
        latest = latest.join(master, column, "left")
        keys.append(master.columns[1])
    fact = latest.select(
        *line, "file_id", "order_qty",
        *[F.coalesce(key, F.lit(dims.UNKNOWN_KEY)).cast("long").alias(key) for key in keys],
    )
    if spark.catalog.tableExists(tables["fact"]):
        stored = spark.table(tables["fact"])
        same = [stored[name].eqNullSafe(fact[name]) for name in line]
        fact = fact.unionByName(stored.join(fact.select(*line), same, "left_anti"))
    publish_table(fact, tables["fact"], root)
    return spark.table(tables["fact"])


def order_fact_catalog_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All purchase-order lines as a fact, keyed to item, store, vendor and carrier."""
    return load_order_fact(
        read_table(spark, sf_dir, "po_staging"),
        read_table(spark, sf_dir, "item_catalog", ["item_key", "item_nbr"]),
        read_table(spark, sf_dir, "venues", ["venue_key", "store_nbr"]),
        {name: table_name(sf_dir, f"order_{name}") for name in ("fact", "vendor", "carrier")},
        f"{warehouse_for(spark, sf_dir)}/tables",
    )
