"""Structured Streaming jobs over delivered tables.

Every job keeps its progress in a checkpoint folder, so a restarted stream
resumes from the last committed micro-batch. Writes from ``foreachBatch``
are idempotent: each either replaces whole partitions with merged content
or writes under the micro-batch's own epoch id, so replaying a batch after a
failure never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfspark.operators import oos
from shelfspark.operators.facts import deal_by_key, pick_per_key
from shelfspark.operators.inventory import INVENTORY_KEYS
from shelfspark.operators.osa import OSA_KEYS
from shelfspark.operators.quality import store_inventory_validity
from shelfspark.sources.feeds import FEED_SPEC, parse_lines


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` read as a file stream.

    A table stored as a folder of files is streamed file by file as files
    land in it; a single-file table is picked out of ``folder`` by name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def touched_partitions(table: DataFrame, partition_col: str, values: list) -> DataFrame:
    """The rows of the named partitions; a null value names the partition of nulls."""
    chosen = F.col(partition_col).isin([value for value in values if value is not None])
    return table.where(chosen | F.col(partition_col).isNull() if None in values else chosen)


def merge_partitions(
    batch: DataFrame,
    target: str,
    partition_col: str,
    merge: Callable[[DataFrame], DataFrame],
    schema: T.StructType,
) -> None:
    """Merge ``batch`` into the partitions of ``target`` it touches.

    The touched partitions are read, combined with the batch by ``merge``,
    checkpointed (cutting the read from the plan) and written back with
    dynamic partition overwrite; other partitions are not read or written. The
    names of the touched ones, the few days that a batch carries, are collected
    so that the scan is pruned to their folders.
    """
    spark = batch.sparkSession
    rows = batch.select(*schema.fieldNames())
    if _exists(spark, target):
        touched = [row[0] for row in rows.select(partition_col).distinct().collect()]
        existing = touched_partitions(spark.read.schema(schema).parquet(target), partition_col, touched)
        merged = merge(existing.select(*schema.fieldNames()).unionByName(rows)).checkpoint()
    else:
        merged = merge(rows)
    merged = merged.select(*schema.fieldNames())
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target)
    )


# ---------------------------------------------------------------------------
# Latest row per key (upsert)
# ---------------------------------------------------------------------------


def start_latest_upsert(
    stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep the latest delivered OSA row per region, date, store and item in ``target``.

    Latest means highest ``batch_id``, then latest ``generated_at``. Each
    micro-batch is merged into the date partitions it touches, so a row
    arriving after a newer one for its key never overwrites it.
    """
    schema = stream.schema

    def merge(rows: DataFrame) -> DataFrame:
        return pick_per_key(rows, OSA_KEYS, ["batch_id", "generated_at"], latest=True)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_partitions(batch, target, "calendar_dt", merge, schema)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------------------
# First arrival per key (stateful aggregation)
# ---------------------------------------------------------------------------

FIRST_ARRIVAL_COLUMNS = [
    "retailer_sku",
    "store_num",
    "tm_dim_key",
    "file_id",
    "item_dim_key",
    "venue_dim_key",
    "onsite_onhand_qty",
    "status",
]


def start_first_arrival(
    stream: DataFrame, target: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep the earliest-file inventory row per SKU, store and day in ``target``.

    A streaming aggregation holds each key's smallest ``(file_id, row)`` in
    the state store across micro-batches; in update mode each batch emits
    the keys whose minimum changed, which replace their rows in the target's
    day partitions. A later-arriving row from an earlier file therefore
    replaces the kept one.
    """
    rest = [c for c in FIRST_ARRIVAL_COLUMNS if c not in INVENTORY_KEYS and c != "file_id"]
    packed = F.min(F.struct(F.col("file_id"), *[F.col(c) for c in rest])).alias("row")
    firsts = stream.groupBy(*INVENTORY_KEYS).agg(packed)
    flat = [F.col(k) for k in INVENTORY_KEYS] + [F.col(f"row.{c}").alias(c) for c in ["file_id", *rest]]
    schema = T.StructType([stream.schema[c] for c in FIRST_ARRIVAL_COLUMNS])

    def merge(rows: DataFrame) -> DataFrame:
        return pick_per_key(rows, INVENTORY_KEYS, ["file_id"], latest=False)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_partitions(batch.select(*flat), target, "tm_dim_key", merge, schema)

    writer = (
        firsts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Feed line validation
# ---------------------------------------------------------------------------

LINE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("valid_lines", T.LongType()),
        T.StructField("quarantined_lines", T.LongType()),
        T.StructField("skipped_lines", T.LongType()),
    ]
)


def classify_lines(lines: DataFrame, spec=FEED_SPEC) -> DataFrame:
    """Each line as ``valid``, ``quarantined`` (with a reason) or ``skipped`` (empty)."""
    widths = F.create_map(*[x for f, cols in spec.items() for x in (F.lit(f), F.lit(len(cols)))])
    parsed = parse_lines(lines)
    n = F.size("fields")
    width = widths[F.col("feed")]
    si = parsed.select(
        "*",
        n.alias("n_fields"),
        *[F.get(F.col("fields"), i).alias(c) for i, (c, _) in enumerate(spec["store_inventory"])],
    )
    _, si_reason = store_inventory_validity(si)
    reason = (
        F.when(F.col("is_empty"), F.lit(None))
        .when(width.isNull(), F.lit("unknown_feed"))
        .when(F.col("n_fields") < width, F.lit("too_few_fields"))
        .when(F.col("n_fields") > width, F.lit("too_many_fields"))
        .when(F.col("feed") == "store_inventory", si_reason)
    )
    kind = F.when(F.col("is_empty"), "skipped").when(reason.isNull(), "valid").otherwise("quarantined")
    return si.select("feed", "file_name", "line_no", "line", kind.alias("kind"), reason.alias("reason"))


def start_line_validation(
    stream: DataFrame, counts_path: str, quarantine_path: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Count valid, quarantined and skipped lines per file; quarantined lines go to a side table.

    Each micro-batch writes its counts and quarantined lines under its own
    epoch id (overwriting on replay), so committed lines are never counted
    twice; the per-file totals are the sums over epochs.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            (
                classified.where(F.col("kind") == "quarantined")
                .select("feed", "file_name", "line_no", "line", "reason")
                .write.mode("overwrite")
                .parquet(f"{quarantine_path}/epoch={epoch_id}")
            )
            (
                classified.groupBy("file_name", "feed")
                .agg(
                    F.count_if(F.col("kind") == "valid").alias("valid_lines"),
                    F.count_if(F.col("kind") == "quarantined").alias("quarantined_lines"),
                    F.count_if(F.col("kind") == "skipped").alias("skipped_lines"),
                )
                .write.mode("overwrite")
                .parquet(f"{counts_path}/epoch={epoch_id}")
            )
        finally:
            classified.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def line_validation_totals(spark: SparkSession, counts_path: str) -> DataFrame:
    """Per-file totals over all committed micro-batches."""
    counts = spark.read.schema(LINE_COUNT_SCHEMA).parquet(counts_path)
    return counts.groupBy("file_name", "feed").agg(
        F.sum("valid_lines").cast("bigint").alias("valid_lines"),
        F.sum("quarantined_lines").cast("bigint").alias("quarantined_lines"),
        F.sum("skipped_lines").cast("bigint").alias("skipped_lines"),
    )


# ---------------------------------------------------------------------------
# Flagged store/items per region and day, with a lateness bound
# ---------------------------------------------------------------------------

REGION_DAY_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("calendar_dt", T.StringType()),
        T.StructField("on_time_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("max_generated_at", T.TimestampType()),
    ]
)
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("calendar_dt", T.StringType()),
        T.StructField("store_nbr", T.StringType()),
        T.StructField("item_nbr", T.StringType()),
    ]
)


def lateness_bound(calendar_dt: str = "calendar_dt", grace_days: int = 4):
    """The start (UTC) of ``calendar_dt + grace_days``: rows generated at or after it are late.

    Built from epoch microseconds, so it does not depend on the session time zone.
    """
    days = F.unix_date(F.to_date(calendar_dt)) + F.lit(grace_days)
    return F.timestamp_micros(days.cast("bigint") * F.lit(86_400_000_000))


def start_region_day_counts(
    stream: DataFrame, root: str, checkpoint: str, grace_days: int = 4, trigger_once: bool = True
) -> StreamingQuery:
    """Per micro-batch: on-time and late rows per region/day, and flagged pairs.

    Lateness is decided per row against its own day's bound, so the counts
    do not depend on arrival order. Each batch writes under its epoch id
    (replays overwrite), and flagged pairs are kept distinct per batch.
    After each batch, the region/days whose bound the stream's clock (the
    latest ``generated_at`` seen) has passed are emitted to ``<root>/emitted``,
    and emitted again if later rows changed their counts.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        late = F.col("generated_at") >= lateness_bound("calendar_dt", grace_days)
        rows = batch.select("region", "calendar_dt", "store_nbr", "item_nbr", "osa_flag", "generated_at", late.alias("late"))
        (
            rows.groupBy("region", "calendar_dt")
            .agg(
                F.count_if(~F.col("late")).alias("on_time_rows"),
                F.count_if(F.col("late")).alias("late_rows"),
                F.max("generated_at").alias("max_generated_at"),
            )
            .write.mode("overwrite")
            .parquet(f"{root}/counts/epoch={epoch_id}")
        )
        (
            rows.where(~F.col("late") & (F.col("osa_flag") == 1))
            .select("region", "calendar_dt", "store_nbr", "item_nbr")
            .distinct()
            .write.mode("overwrite")
            .parquet(f"{root}/pairs/epoch={epoch_id}")
        )
        emit_changes(region_day_counts(batch.sparkSession, root, grace_days, only_closed=True), root, epoch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


EMITTED_COLUMNS = ["region", "calendar_dt", "flagged_pairs", "on_time_rows", "late_rows"]
EMITTED_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("calendar_dt", T.StringType()),
        T.StructField("flagged_pairs", T.LongType()),
        T.StructField("on_time_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def emit_changes(counts: DataFrame, root: str, epoch_id: int) -> None:
    """Emit the region/days of ``counts`` that are new or differ from what was emitted.

    They are written under the batch's epoch id and compared with earlier
    epochs only, so replaying a batch writes the same rows again.
    """
    spark = counts.sparkSession
    if _exists(spark, f"{root}/emitted"):
        counts = counts.exceptAll(emitted_region_days(spark, root, before=epoch_id))
    counts.select(*EMITTED_COLUMNS).write.mode("overwrite").parquet(f"{root}/emitted/epoch={epoch_id}")


def emit_open_days(spark: SparkSession, root: str, grace_days: int = 4) -> None:
    """At the end of the stream, emit also the region/days whose bound hasn't passed."""
    last = spark.read.option("basePath", f"{root}/counts").parquet(f"{root}/counts").agg(F.max("epoch")).first()[0]
    emit_changes(region_day_counts(spark, root, grace_days), root, (last or 0) + 1)


def emitted_region_days(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Each emitted region/day as it was last emitted (``before`` an epoch, if given)."""
    emitted = spark.read.schema(EMITTED_SCHEMA).parquet(f"{root}/emitted")
    if before is not None:
        emitted = emitted.where(F.col("epoch") < before)
    return pick_per_key(emitted, ["region", "calendar_dt"], ["epoch"]).select(*EMITTED_COLUMNS)


def region_day_counts(spark: SparkSession, root: str, grace_days: int = 4, only_closed: bool = False) -> DataFrame:
    """Region/day counts over committed batches.

    With ``only_closed``, a region/day is emitted only once the stream's
    event time (latest ``generated_at`` seen) has passed its lateness bound.
    """
    counts = spark.read.schema(REGION_DAY_SCHEMA).parquet(f"{root}/counts")
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(f"{root}/pairs").distinct()
    totals = counts.groupBy("region", "calendar_dt").agg(
        F.sum("on_time_rows").cast("bigint").alias("on_time_rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )
    flagged = pairs.groupBy("region", "calendar_dt").agg(F.count(F.lit(1)).alias("flagged_pairs"))
    out = totals.join(flagged, ["region", "calendar_dt"], "left").where(F.col("on_time_rows") > 0)
    if only_closed:
        clock = counts.agg(F.max("max_generated_at")).scalar()
        out = out.where(lateness_bound("calendar_dt", grace_days) <= clock)
    return out.select(
        "region",
        "calendar_dt",
        F.coalesce("flagged_pairs", F.lit(0)).cast("bigint").alias("flagged_pairs"),
        "on_time_rows",
        "late_rows",
    )


# ---------------------------------------------------------------------------
# Classifying last-sold snapshots as they arrive
# ---------------------------------------------------------------------------

STREAM_FACT_COLUMNS = ["day_key", "retailer_key", "venue_key", "item_key", "sales_gap", "status", "gap_threshold"]


def start_status_stream(
    stream: DataFrame,
    versions: dict[str, DataFrame],
    target: str,
    checkpoint: str,
    rule: oos.GapRule,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Classify each micro-batch's snapshot rows with the versions current on their days.

    A row's label depends only on its own day's item-grain parameters, so a
    batch is classified on its own and merged into the day partitions it
    touches, with repeated rows counted once. A day split over batches, or a
    row delivered twice, therefore ends up classified once, and replaying a
    batch changes nothing.
    """
    cols = ["day_key", "retailer_key", "venue_key", "item_key", "days_not_sold", "quantity", "net_amount"]
    schema = T.StructType(
        [
            T.StructField("day_key", T.IntegerType()),
            T.StructField("retailer_key", T.LongType()),
            T.StructField("venue_key", T.LongType()),
            T.StructField("item_key", T.LongType()),
            T.StructField("sales_gap", T.IntegerType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("gap_threshold", T.DoubleType()),
        ]
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*cols).persist()
        try:
            # The days of one batch: at most the days the source delivers at once.
            days = [r.day_key for r in rows.select("day_key").distinct().collect()]
            if not days:
                return
            tables = dict(versions, last_sold=rows)
            fact = oos.classify_days(spark, tables, min(days), max(days), rule, None)
            fact = fact.where(F.col("day_key").isin(days)).select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields]
            )
            count = rows.count()
            if _exists(spark, target):
                count += touched_partitions(spark.read.schema(schema).parquet(target), "day_key", days).count()

            def once(both: DataFrame) -> DataFrame:
                return deal_by_key(both, oos.FACT_KEYS, count).distinct().hint("rebalance", "day_key")

            merge_partitions(fact, target, "day_key", once, schema)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
