"""On-shelf-availability loading and reports.

The extract as delivered is read from the ``osa_extract`` table; loads write
a raw table partitioned by calendar date under the work folder, replacing
exactly the dates they carry.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators import incremental
from shelfspark.operators import osa as osa_ops
from shelfspark.plans.config import OsaRun
from shelfspark.session import path_exists, warehouse_for
from shelfspark.sinks.writers import NULL_MARK, TIMESTAMP_FORMAT, export_delimited, read_back, write_partitioned
from shelfspark.sources.dated import existing_slices, read_dated_partitions
from shelfspark.sources.feeds import register_raw_table
from shelfspark.sources.tables import read_table

log = logging.getLogger(__name__)

# What decides which delivered row of a store, item and date is current.
CURRENT_ROW_COLUMNS = ["region", "calendar_dt", "store_nbr", "item_nbr", "batch_id", "generated_at"]

RAW_COLUMNS = [
    "region",
    "calendar_dt",
    "store_nbr",
    "item_nbr",
    "osa_flag",
    "oos_probability",
    "expected_units",
    "lost_sales_amt",
    "alert_type",
    "generated_at",
    "batch_id",
]
RAW_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("calendar_dt", T.DateType()),
        T.StructField("store_nbr", T.StringType()),
        T.StructField("item_nbr", T.StringType()),
        T.StructField("osa_flag", T.IntegerType()),
        T.StructField("oos_probability", T.DoubleType()),
        T.StructField("expected_units", T.DoubleType()),
        T.StructField("lost_sales_amt", T.DoubleType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
RELOAD_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField(c, T.StringType()) for c in ("tx_date", "load_date", "load_batch")]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("feed_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("process_date", T.DateType()),
    ]
)
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("calendar_dt", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("store_nbr", T.StringType()),
        T.StructField("item_nbr", T.StringType()),
        T.StructField("osa_flag", T.IntegerType()),
        T.StructField("oos_probability", T.DoubleType()),
        T.StructField("expected_units", T.DoubleType()),
        T.StructField("lost_sales_amt", T.DoubleType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("audit_oos", T.BooleanType()),
    ]
)


def _osa(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "osa_extract")


def _root(spark: SparkSession, sf_dir: str) -> str:
    return warehouse_for(spark, sf_dir) + "/osa"


def _raw_rows(df: DataFrame) -> DataFrame:
    return df.select(*[F.to_date("calendar_dt").alias(c) if c == "calendar_dt" else F.col(c) for c in RAW_COLUMNS])


def reload_window(run: OsaRun) -> tuple[date, date]:
    anchor = run.today - timedelta(days=run.lag_days)
    return anchor - timedelta(days=run.reload_days - 1), anchor


def landed_slices(spark: SparkSession, landing: str, run: OsaRun) -> DataFrame:
    """The window's region/date slices read from a landing folder, chosen leaves only.

    ``landing`` holds the delivery layout ``<region>/CALENDAR_DT=<date>/``;
    only the leaf folders of the window's slices are listed and read.
    """
    first, anchor = reload_window(run)
    wanted = [(r, first + timedelta(days=i)) for r in run.regions for i in range(run.reload_days)]
    present = existing_slices(spark, landing, wanted)
    if not present:
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    df = read_dated_partitions(spark, landing, present)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in EXTRACT_SCHEMA.fields if f.name in df.columns])


def append_log(rows: DataFrame, path: str) -> None:
    """Append the audit rows of files that the log doesn't hold yet for their process date."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        logged = spark.read.schema(LOG_SCHEMA).parquet(path).select("source_file", "process_date")
        rows = rows.join(logged, ["source_file", "process_date"], "left_anti")
    rows.select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def regional_reload(
    spark: SparkSession, osa: DataFrame | str, root: str, run: OsaRun, table: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Reload the window's slices into the raw table; returns (loaded rows, missing slices).

    ``osa`` is the delivered extract: a landing folder of region/date
    folders (only the window's leaves are read) or a DataFrame (filtered to
    the window's slices). Missing slices are listed and reported before
    anything is written; the raw table's dates in the load are replaced and
    every other date stays; one log row per source file is appended; the
    catalog entry, if named, picks up new partitions.
    """
    first, anchor = reload_window(run)
    calendar = incremental.load_calendar(spark, anchor, run.reload_days, run.regions)
    slices = calendar.select("region", F.date_format("load_date", "yyyy-MM-dd").alias("calendar_dt"))
    if isinstance(osa, str):
        chosen = landed_slices(spark, osa, run)
    else:
        chosen = osa.join(F.broadcast(slices), ["region", "calendar_dt"], "left_semi")
    # The current rows feed the missing-slice report, the load and the log;
    # they are kept for the duration of the load instead of recomputed.
    current = osa_ops.current_rows(chosen, run.visible_batch).persist()
    try:
        missing = incremental.missing_slices(calendar, current).checkpoint()
        # At most regions x window days rows: reported before anything is written.
        for row in missing.orderBy("region", "load_date").collect():
            log.warning("no delivery for region %s on %s", row.region, row.load_date)
        loaded = incremental.stamp_load_columns(_raw_rows(current), "calendar_dt", run.today)
        raw_path = f"{root}/raw_osa"
        incremental.restate_partitions(loaded, raw_path, "calendar_dt")
        append_log(incremental.load_log_rows(current, "daily", run.today), f"{root}/load_log")
    finally:
        current.unpersist()
    if table:
        register_raw_table(spark, table, raw_path)
    back = read_back(spark, raw_path, RELOAD_SCHEMA).where(F.col("calendar_dt").between(first, anchor))
    return back, missing


def osa_regional_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the last 38 days of every region into the raw table, stamped with load columns."""
    loaded, _ = regional_reload(spark, _osa(spark, sf_dir), _root(spark, sf_dir), OsaRun())
    return loaded


def missing_feed_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected region/date slices of the reload window with no delivered rows."""
    run = OsaRun()
    _, anchor = reload_window(run)
    calendar = incremental.load_calendar(spark, anchor, run.reload_days, run.regions)
    return incremental.missing_slices(calendar, osa_ops.visible(_osa(spark, sf_dir), run.visible_batch))


def load_log_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One audit row per source file the regional reload reads; appended to the load log."""
    run = OsaRun()
    first, anchor = reload_window(run)
    osa = _osa(spark, sf_dir)
    regions = F.col("region").isin(list(run.regions))
    window = F.col("calendar_dt").between(first.isoformat(), anchor.isoformat())
    used = osa.where(regions & window).select(*CURRENT_ROW_COLUMNS, "file_path")
    current = osa_ops.current_rows(used, run.visible_batch)
    rows = incremental.load_log_rows(current, "daily", run.today).select(*LOG_SCHEMA.fieldNames())
    append_log(rows, f"{_root(spark, sf_dir)}/load_log")
    return rows


def daily_increment_load(
    spark: SparkSession, osa: DataFrame, load_log: DataFrame, root: str, run: OsaRun
) -> DataFrame | None:
    """Load the daily feed's next due date, export it as delimited text and log it.

    Returns the exported rows, or None (writing nothing) when that date has
    no input.
    """
    nxt = incremental.next_load_date(load_log, [incremental.DAILY], run.today, run.lag_days)
    due = nxt.select("next_load_date").first()["next_load_date"]
    current = osa_ops.current_rows(osa.where(F.col("calendar_dt") == due.isoformat()), run.visible_batch)
    if current.isEmpty():
        log.warning("no input for %s; nothing written", due)
        return None
    rows = incremental.stamp_load_columns(_raw_rows(current), "calendar_dt", run.today, batch=False)
    out = f"{root}/daily_export/{due.strftime('%Y%m%d')}"
    export_delimited(rows, out, header=True, single_file=False, null_value=NULL_MARK)
    append_log(incremental.load_log_rows(current, "daily", run.today), f"{root}/daily_load_log")
    return _exported(spark, out)


def _exported(spark: SparkSession, *paths: str) -> DataFrame:
    """Rows of delimited exports with a header, with their types."""
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ("tx_date", "load_date")])
    return (
        spark.read.schema(schema)
        .option("sep", "|")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", NULL_MARK)
        .csv(list(paths))
    )


def history_slices(spark: SparkSession, load_log: DataFrame, run: OsaRun) -> DataFrame:
    """The weekly feed's region/date slices from its next due date on, forwards, numbered from 1."""
    due = incremental.next_load_date(load_log, [incremental.WEEKLY], run.today, run.lag_days)
    first = due.select("next_load_date").first()["next_load_date"]
    rows = [
        (number, region, first + timedelta(days=days))
        for number, (days, region) in enumerate(((d, r) for d in range(run.reload_days) for r in run.regions), 1)
    ]
    return spark.createDataFrame(rows, "slice_no int, region string, load_date date")


def weekly_history_load(
    spark: SparkSession, osa: DataFrame, load_log: DataFrame, root: str, run: OsaRun, days_at_once: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Load the weekly feed's history forwards; returns the loaded rows and the slices without rows.

    Slices are exported in order, each to a folder of its own as delimited text
    with a header, a few days in each step. A step's source files are logged when
    its export is complete, in ``<root>/weekly_load_log``. Called again with the same
    ``root`` after a stop, the load goes on with the first step that isn't logged.
    Slices without rows load nothing, and the load goes on past them.
    """
    slices = history_slices(spark, load_log, run).checkpoint()
    numbers = F.broadcast(slices.select("slice_no", "region", F.col("load_date").alias("calendar_dt")))
    logged = f"{root}/weekly_load_log"
    per_step = days_at_once * len(run.regions)
    steps = [(first, first + per_step - 1) for first in range(1, run.reload_days * len(run.regions) + 1, per_step)]
    dates = {row["slice_no"]: row["load_date"] for row in slices.collect()}
    for first, last in steps:
        log_path = f"{logged}/step={first}"
        if path_exists(spark, f"{log_path}/_SUCCESS"):
            continue
        until = dates[min(last, len(dates))]
        due = osa.where(F.col("calendar_dt").between(dates[first].isoformat(), until.isoformat()))
        current = osa_ops.current_rows(due).where(F.col("region").isin(list(run.regions)))
        rows = incremental.stamp_load_columns(_raw_rows(current), "calendar_dt", run.today, batch=False)
        export_delimited(
            rows.join(numbers, ["region", "calendar_dt"]).select("slice_no", *rows.columns),
            f"{root}/weekly_export/step={first}", header=True, single_file=False, null_value=NULL_MARK, by=["slice_no"],
        )
        files = due.where(F.col("region").isin(list(run.regions)))
        incremental.load_log_rows(files, "weekly", run.today).write.mode("overwrite").parquet(log_path)
    # The slice's number is in its folder's name.
    loaded = _exported(spark, f"{root}/weekly_export").withColumn("slice_no", F.col("slice_no").cast("int")).drop("step")
    missing = incremental.missing_slices(slices, loaded)
    for row in missing.orderBy("slice_no").collect():
        log.warning("slice %d has no rows: region %s on %s", row.slice_no, row.region, row.load_date)
    return loaded.select("slice_no", *[name for name in loaded.columns if name != "slice_no"]), missing


def service_level_full_refresh(
    spark: SparkSession, sf_dir: str, load_date: date = date(2024, 4, 29), table: str = "service_level"
) -> DataFrame:
    """Replace the service-level table with the files delivered on ``load_date``.

    New files are checked for before the table is touched; when none arrived
    the table keeps its content. The whole table is replaced in one write
    and its catalog entry refreshed.
    """
    osa = _osa(spark, sf_dir)
    suffix = f"-{load_date.strftime('%Y%m%d')}.snappy.parquet"
    last_segment = F.element_at(F.split("file_path", "/"), -1)
    delivered = osa.where(last_segment.endswith(suffix)).select(*EXTRACT_SCHEMA.fieldNames())
    path = f"{_root(spark, sf_dir)}/service_level"
    if not incremental.full_refresh(delivered, path):
        log.warning("no files delivered for %s; table unchanged", load_date)
        if not path_exists(spark, path):
            delivered.write.parquet(path)
    register_raw_table(spark, table, path)
    return spark.table(table).select(*EXTRACT_SCHEMA.fieldNames())


def partition_restatement_apply(
    spark: SparkSession, target: str, reload: DataFrame
) -> DataFrame:
    """Restate ``target`` (raw table partitioned by date) with a reload batch.

    The reload keeps its latest batch per key; every date it carries is
    replaced wholesale, and all other dates stay as they were.
    """
    latest = osa_ops.current_rows(reload)
    incremental.restate_partitions(_raw_rows(latest), target, "calendar_dt")
    return read_back(spark, target, RAW_SCHEMA)


def restatement_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw table as replaying every delivery in batch order leaves it.

    Starts from an empty table. Each batch replaces the dates it carries; there is
    one batch per day of deliveries. The extract is first laid out by batch, so that
    each step reads only its own.
    """
    osa = _osa(spark, sf_dir).select(*RAW_COLUMNS)
    path = f"{_root(spark, sf_dir)}/replayed_osa/{uuid.uuid4().hex}"
    batches = sorted(row.batch_id for row in osa.select("batch_id").distinct().collect() if row.batch_id is not None)
    if not batches:
        _raw_rows(osa.limit(0)).write.parquet(path)
        return read_back(spark, path, RAW_SCHEMA)
    deliveries = f"{path}-deliveries"
    rows = _raw_rows(osa.where(F.col("batch_id").isNotNull()).distinct())
    write_partitioned(rows.withColumn("delivery", F.col("batch_id")), deliveries, ["delivery"])
    for batch in batches:
        delivered = read_back(spark, f"{deliveries}/delivery={batch}", RAW_SCHEMA)
        incremental.restate_partitions(delivered, path, "calendar_dt")
    return read_back(spark, path, RAW_SCHEMA)


def feed_freshness_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per region: latest date and batch, days behind the anchor, and dates present in the window."""
    run = OsaRun()
    first, anchor = reload_window(run)
    return osa_ops.freshness_report(_osa(spark, sf_dir), run.visible_batch, anchor, first)


def lost_sales_by_region_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lost sales and flagged store/items per region and Saturday-anchored week."""
    used = _osa(spark, sf_dir).select(*CURRENT_ROW_COLUMNS, "osa_flag", "lost_sales_amt")
    return osa_ops.lost_sales_by_region_week(osa_ops.current_rows(used, OsaRun().visible_batch))


def osa_calibration_by_bin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendor probability against audited findings, per probability decile."""
    return osa_ops.calibration_by_bin(_osa(spark, sf_dir))


def osa_stratified_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A repeatable ten percent sample of current availability rows."""
    current = osa_ops.current_rows(_osa(spark, sf_dir), OsaRun().visible_batch)
    return osa_ops.stratified_sample(current)
