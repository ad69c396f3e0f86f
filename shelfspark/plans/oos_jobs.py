"""The out-of-stock jobs: classify, rate clusters, budget, relabel and overlay.

Each job reads the inputs (or what the previous job wrote) and writes its
table partitioned by day. :class:`DailyRun` chains the five jobs
(classification in chunks of days) and records each finished job as a marker
file, so a stopped run resumes at the first unfinished job. Every run writes
to a folder of its own: a rerun replaces all days of its range, also those for
which changed inputs no longer give rows, and never adds to an earlier run.
:class:`HistoryBackfill` classifies a span of days, each with the parameter
versions current on that day.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators import oos
from shelfspark.plans.config import HISTORY, RUN_DAY, WEEK, OosRun
from shelfspark.session import code_fingerprint, file_fingerprint, table_name, warehouse_for
from shelfspark.sinks.writers import add_partitions, read_back, write_partitioned
from shelfspark.sources.feeds import register_raw_table
from shelfspark.sources.tables import read_table, table_path

OOS_INPUTS = {
    "last_sold": ["day_key", "retailer_key", "venue_key", "item_key", "days_not_sold", "quantity", "net_amount"],
    "gap_thresholds": ["end_day_key", "retailer_key", "item_key", "gap_p95"],
    "velocity": ["base_day_key", "curr_day_key", "retailer_key", "item_key", "velocity_ratio"],
    "spike_events": ["exec_day_key", "retailer_key", "scope", "scope_key", "event", "event_day_key"],
    "item_catalog": ["item_key", "subcat_key"],
}
GEO_INPUTS = {
    "venues": ["venue_key", "fips_key"],
    "fips_attrs": ["fips_key", "fips_code"],
    "fips_clusters": ["fips_code", "cluster_id"],
}

STOCK_FACT_SCHEMA = T.StructType(
    [
        T.StructField("day_key", T.IntegerType()),
        T.StructField("retailer_key", T.LongType()),
        T.StructField("venue_key", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("sales_gap", T.IntegerType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("net_amount", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("gap_threshold", T.DoubleType()),
        T.StructField("raw_gap_threshold", T.DoubleType()),
        T.StructField("velocity_ratio", T.DoubleType()),
        T.StructField("item_spike_day_key", T.IntegerType()),
        T.StructField("item_reset_day_key", T.IntegerType()),
        T.StructField("subcat_spike_day_key", T.IntegerType()),
        T.StructField("subcat_reset_day_key", T.IntegerType()),
    ]
)
CLUSTER_RATES_SCHEMA = T.StructType(
    [
        T.StructField("day_key", T.IntegerType()),
        T.StructField("retailer_key", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("in_stock_count", T.LongType()),
        T.StructField("rated_count", T.LongType()),
        T.StructField("in_stock_rate", T.DoubleType()),
        T.StructField("adjusted_rate", T.DoubleType()),
        T.StructField("adjust_weight", T.DoubleType()),
    ]
)
BUDGET_SCHEMA = T.StructType(
    [
        T.StructField("day_key", T.IntegerType()),
        T.StructField("retailer_key", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("total_in_stock_count", T.LongType()),
        T.StructField("total_rated_count", T.LongType()),
        T.StructField("total_adjust_count", T.LongType()),
        T.StructField("total_adjust_weight", T.DoubleType()),
    ]
)
QUOTA_SCHEMA = T.StructType(
    [
        T.StructField("day_key", T.IntegerType()),
        T.StructField("retailer_key", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("weight_units", T.LongType()),
        T.StructField("quota", T.LongType()),
        T.StructField("quota_before", T.LongType()),
    ]
)
ADJUSTMENT_SCHEMA = T.StructType(
    [
        T.StructField("day_key", T.IntegerType()),
        T.StructField("retailer_key", T.LongType()),
        T.StructField("venue_key", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in ``folder`` (none if it does not exist)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]


def touch_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a metadata operation on the shared file system)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def load_inputs(spark: SparkSession, base: str, geography: bool = False) -> dict[str, DataFrame]:
    """The out-of-stock input tables, narrowed to the columns the jobs use."""
    names = dict(OOS_INPUTS, **(GEO_INPUTS if geography else {}))
    return {name: read_table(spark, base, name, cols) for name, cols in names.items()}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _days(df: DataFrame, run: OosRun) -> DataFrame:
    return df.where(F.col("day_key").between(run.first, run.last))


def clusters_of(tables: dict[str, DataFrame]) -> DataFrame:
    return oos.venue_clusters(tables["venues"], tables["fips_attrs"], tables["fips_clusters"])


class DailyRun:
    """The five out-of-stock jobs over a day range, resumable after a stop.

    Outputs live under ``<root>/<run id>``: ``stock_fact`` and
    ``adjusted_fact`` partitioned by day and retailer; ``cluster_rates``,
    ``budgets``, ``quotas`` and ``adjustments`` partitioned by day; ``_log``
    holds a marker file per finished job. Re-executing with the same
    ``run_id`` skips the jobs the log names; a new one runs them all.
    """

    JOBS = ("stock_fact", "cluster_rates", "budgets", "adjustments", "adjusted_fact")

    # Days that one classification job carries.
    chunk_days = 7

    def __init__(self, spark: SparkSession, base: str, root: str, run: OosRun | None = None):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")
        self.run = run or OosRun()
        self.run_id = uuid.uuid4().hex
        self._tables: dict[str, DataFrame] | None = None

    # -- storage ---------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{self.run_id}/{table}"

    def tables(self) -> dict[str, DataFrame]:
        if self._tables is None:
            self._tables = load_inputs(self.spark, self.base, geography=True)
        return self._tables

    def read(self, table: str) -> DataFrame:
        schema = {
            "stock_fact": STOCK_FACT_SCHEMA,
            "adjusted_fact": STOCK_FACT_SCHEMA,
            "cluster_rates": CLUSTER_RATES_SCHEMA,
            "budgets": BUDGET_SCHEMA,
            "quotas": QUOTA_SCHEMA,
            "adjustments": ADJUSTMENT_SCHEMA,
        }[table]
        df = _days(read_back(self.spark, self.path(table), schema), self.run)
        if table == "stock_fact":
            df = df.where(F.col("retailer_key").isin(list(self.run.rule.retailers)))
        return df

    def finished(self) -> set[str]:
        """Jobs that the run's log records as finished."""
        return set(list_markers(self.spark, self.path("_log")))

    # -- jobs ------------------------------------------------------------
    def build_stock_fact(self) -> DataFrame:
        r = self.run
        return oos.classify_days(self.spark, self.tables(), r.first, r.last, r.rule, r.versions)

    def _stock_fact_chunk(self, first: int, last: int) -> None:
        r = self.run
        fact = oos.classify_days(self.spark, self.tables(), first, last, r.rule, r.versions)
        write_partitioned(_conform(fact, STOCK_FACT_SCHEMA), self.path("stock_fact"), ["day_key", "retailer_key"])

    def job_cluster_rates(self) -> None:
        t = self.tables()
        rates = oos.cluster_stock_rates(self.read("stock_fact"), t["item_catalog"], clusters_of(t), self.run.uplift)
        write_partitioned(_conform(rates, CLUSTER_RATES_SCHEMA), self.path("cluster_rates"), ["day_key"])

    def job_budgets(self) -> None:
        budgets = oos.adjustment_budget(self.read("cluster_rates"), self.run.uplift)
        write_partitioned(_conform(budgets, BUDGET_SCHEMA), self.path("budgets"), ["day_key"])

    def job_adjustments(self) -> None:
        quotas = oos.allocate_cluster_quotas(
            self.read("cluster_rates"), self.read("budgets"), self.run.seed, self.run.uplift
        )
        write_partitioned(_conform(quotas, QUOTA_SCHEMA), self.path("quotas"), ["day_key"])
        adjustments = oos.select_status_adjustments(
            self.read("stock_fact"), self.read("quotas"), clusters_of(self.tables()), self.run.seed
        )
        write_partitioned(_conform(adjustments, ADJUSTMENT_SCHEMA), self.path("adjustments"), ["day_key"])

    def job_adjusted_fact(self) -> None:
        fact = _days(read_back(self.spark, self.path("stock_fact"), STOCK_FACT_SCHEMA), self.run)
        adjusted = oos.apply_status_adjustments(fact, self.read("adjustments"))
        write_partitioned(
            _conform(adjusted, STOCK_FACT_SCHEMA), self.path("adjusted_fact"), ["day_key", "retailer_key"]
        )

    def execute(
        self,
        run_id: str | None = None,
        until: str = "adjusted_fact",
        after_job: Callable[[str], None] | None = None,
    ) -> str:
        """Run the jobs in order up to ``until``; returns the run id.

        With the ``run_id`` of a stopped run, its finished jobs are skipped.
        ``after_job`` is called with each job's name once it is recorded.
        """
        self.run_id = run_id or uuid.uuid4().hex
        done = self.finished()
        names = [name for name, _ in self.jobs()]
        for job, step in self.jobs()[: names.index(until) + 1]:
            if job in done:
                continue
            step()
            # The marker is written after the job's data.
            touch_marker(self.spark, f"{self.path('_log')}/{job}")
            if after_job is not None:
                after_job(job)
        return self.run_id

    def jobs(self) -> list[tuple[str, Callable[[], None]]]:
        """The run's jobs in order, as ``(name, step)``.

        Classification runs as one job per chunk of days; ``stock_fact`` then
        marks all days classified.
        """
        chunks = [
            (f"stock_fact_{a}_{b}", lambda a=a, b=b: self._stock_fact_chunk(a, b)) for a, b in self.chunks()
        ]
        rest = [(job, getattr(self, f"job_{job}")) for job in self.JOBS if job != "stock_fact"]
        return chunks + [("stock_fact", lambda: None)] + rest

    def chunks(self) -> list[tuple[int, int]]:
        r, n = self.run, self.chunk_days
        return [(d, min(d + n - 1, r.last)) for d in range(r.first, r.last + 1, n)]


def run_fingerprint(spark: SparkSession, sf_dir: str, names: list[str]) -> str:
    """Identifies a run's inputs and code: equal fingerprints give equal results."""
    files = file_fingerprint(spark, [table_path(sf_dir, n) for n in names])
    return hashlib.md5(f"{files}|{code_fingerprint()}".encode("utf-8")).hexdigest()


def run_root(spark: SparkSession, sf_dir: str, run: OosRun) -> str:
    """Tables of runs with equal parameters share a folder; other parameters get their own."""
    tag = hashlib.md5(run.key().encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_for(spark, sf_dir)}/oos/{tag}"


def _log_folder(runner: DailyRun, until: str, inputs: list[str]) -> str:
    """Where runs of the same parameters, input files and code are logged."""
    return f"{runner.root}/_runs/{until}/{run_fingerprint(runner.spark, runner.base, inputs)}"


def _run_ids(spark: SparkSession, log: str, state: str) -> set[str]:
    return {name.removeprefix(state) for name in list_markers(spark, log) if name.startswith(state)}


def _complete(runner: DailyRun, until: str, inputs: list[str]) -> DailyRun:
    """Run the jobs up to ``until``, resuming the last such run if it was stopped."""
    spark, log = runner.spark, _log_folder(runner, until, inputs)
    stopped = _run_ids(spark, log, "started-") - _run_ids(spark, log, "finished-")
    run_id = max(stopped, default=f"{time.time_ns()}-{uuid.uuid4().hex[:8]}")
    touch_marker(spark, f"{log}/started-{run_id}")
    runner.execute(run_id=run_id, until=until)
    touch_marker(spark, f"{log}/finished-{run_id}")
    return runner


def _run_daily(spark: SparkSession, sf_dir: str, until: str, run: OosRun | None = None) -> DailyRun:
    """Run the chain up to ``until`` over the run's days."""
    run = run or OosRun()
    return _complete(DailyRun(spark, sf_dir, run_root(spark, sf_dir, run), run), until, [*OOS_INPUTS, *GEO_INPUTS])


# ---------------------------------------------------------------------------
# Registered jobs: each takes (spark, folder of input tables).
# ---------------------------------------------------------------------------


def oos_status_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label the run day's store/items 1, 2 or 3 and store the daily stock fact."""
    runner = _run_daily(spark, sf_dir, "stock_fact", OosRun(first=RUN_DAY, last=RUN_DAY))
    return runner.read("stock_fact")


def oos_cluster_rates_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In-stock and rated counts, uplifted rate and weight per item and cluster for the week."""
    runner = _run_daily(spark, sf_dir, "cluster_rates")
    return runner.read("cluster_rates")


def oos_adjustment_budget_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many out-of-stock rows each item may relabel per day, for the week."""
    runner = _run_daily(spark, sf_dir, "budgets")
    return runner.read("budgets")


def oos_cluster_quota_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each item's budget shared among its clusters; the admitted clusters with quotas."""
    runner = _run_daily(spark, sf_dir, "adjustments")
    return runner.read("quotas")


def oos_status_adjustment_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The store/items relabelled in stock, the most marginal of each admitted cluster."""
    runner = _run_daily(spark, sf_dir, "adjustments")
    return runner.read("adjustments")


def oos_adjusted_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The week's stock fact with relabelled statuses overlaid; every fact row kept."""
    runner = _run_daily(spark, sf_dir, "adjusted_fact")
    return runner.read("adjusted_fact")


def oos_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All five jobs in order for the week; returns the adjusted stock fact."""
    runner = _run_daily(spark, sf_dir, "adjusted_fact")
    return runner.read("adjusted_fact")


def classify_history(spark: SparkSession, sf_dir: str, span: tuple[int, int] = HISTORY) -> DataFrame:
    """The stock fact of every day of ``span``, each with the versions current that day."""
    run = OosRun(first=span[0], last=span[1], versions=None)
    return oos.classify_days(spark, load_inputs(spark, sf_dir), run.first, run.last, run.rule, None)


class HistoryBackfill(DailyRun):
    """The backfill as a run of day-chunk jobs, each with its day's own parameter versions.

    Each chunk replaces its own day partitions of the history table and is
    recorded when done, so every shuffle carries at most a chunk of the
    span and a stopped backfill resumes at the first unfinished chunk. The
    last job name, ``stock_fact_history``, marks the whole span finished.
    """

    chunk_days = 28

    def jobs(self) -> list[tuple[str, Callable[[], None]]]:
        steps: list[tuple[str, Callable[[], None]]] = [
            (f"days_{a}_{b}", lambda a=a, b=b: self._classify_chunk(a, b)) for a, b in self.chunks()
        ]
        return steps + [("stock_fact_history", lambda: None)]

    def _classify_chunk(self, first: int, last: int) -> None:
        history = _conform(classify_history(self.spark, self.base, (first, last)), STOCK_FACT_SCHEMA)
        write_partitioned(history, self.path("stock_fact_history"), ["day_key", "retailer_key"])

    def read_history(self) -> DataFrame:
        df = _days(read_back(self.spark, self.path("stock_fact_history"), STOCK_FACT_SCHEMA), self.run)
        return df.where(F.col("retailer_key").isin(list(self.run.rule.retailers)))


def _backfill(spark: SparkSession, sf_dir: str, span: tuple[int, int]) -> HistoryBackfill:
    run = OosRun(first=span[0], last=span[1], versions=None)
    return HistoryBackfill(spark, sf_dir, run_root(spark, sf_dir, run), run)


def _finished_backfill(spark: SparkSession, sf_dir: str, span: tuple[int, int]) -> HistoryBackfill:
    """The last finished backfill of the same inputs and code; without one, the backfill runs first."""
    runner = _backfill(spark, sf_dir, span)
    log = _log_folder(runner, "stock_fact_history", list(OOS_INPUTS))
    finished = _run_ids(spark, log, "finished-")
    if finished:
        runner.run_id = max(finished)
    else:
        _complete(runner, "stock_fact_history", list(OOS_INPUTS))
    return runner


def stock_fact_history(spark: SparkSession, sf_dir: str, span: tuple[int, int] = HISTORY) -> DataFrame:
    """The stored stock-fact history of ``span``, for reports."""
    return _finished_backfill(spark, sf_dir, span).read_history()


def stock_fact_table(spark: SparkSession, sf_dir: str) -> str:
    """The name of the catalog table that holds the stock-fact history, partitioned by day and retailer."""
    table = table_name(sf_dir, "stock_fact_history")
    register_raw_table(spark, table, _finished_backfill(spark, sf_dir, HISTORY).path("stock_fact_history"))
    return table


def oos_status_history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the stock-fact history, each day with its own parameter versions."""
    runner = _backfill(spark, sf_dir, HISTORY)
    _complete(runner, "stock_fact_history", list(OOS_INPUTS))
    return runner.read_history()


def stock_fact_catalog_refresh(
    spark: SparkSession, sf_dir: str, table: str = "stock_fact", first_new_day: int = WEEK[0]
) -> DataFrame:
    """Keep the stock fact as a catalog table and make each newly written day visible.

    The table first holds the days before ``first_new_day``. Each later day is
    written to its storage, made known to the catalog, and must then be seen
    by a reader of the table's name. Returns what such a reader sees of every
    day and retailer at the end.
    """
    fact = stock_fact_history(spark, sf_dir)
    path = f"{warehouse_for(spark, sf_dir)}/stock_fact_table/{uuid.uuid4().hex}"
    write_partitioned(fact.where(F.col("day_key") < first_new_day), path, ["day_key", "retailer_key"])
    register_raw_table(spark, table, path)
    new = fact.where(F.col("day_key") >= first_new_day).groupBy("day_key")
    counted = new.agg(F.count("*"), F.collect_set("retailer_key"))
    for day, rows, retailers in sorted(map(tuple, counted.collect())):
        write_partitioned(fact.where(F.col("day_key") == day), path, ["day_key", "retailer_key"])
        add_partitions(spark, table, [{"day_key": day, "retailer_key": retailer} for retailer in retailers])
        seen = spark.table(table).where(F.col("day_key") == day).count()
        if seen != rows:
            raise RuntimeError(f"readers of {table} see {seen} of {rows} rows of day {day}")
    return (
        spark.table(table)
        .groupBy(F.col("day_key").cast("int").alias("day_key"), F.col("retailer_key").cast("long").alias("retailer_key"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("status") == oos.IN_STOCK).alias("in_stock_rows"),
            F.count_if(F.col("status") == oos.OUT_OF_STOCK).alias("oos_rows"),
            F.count_if(F.col("status") == oos.NO_THRESHOLD).alias("unrated_rows"),
        )
        .withColumn("refreshed", F.col("day_key") >= first_new_day)
    )


def _single_day_calendar(spark: SparkSession):
    return oos.fixed_version_calendar(spark, RUN_DAY, RUN_DAY, OosRun().versions)


def velocity_adjusted_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each catalog item's gap threshold, shortened when it sells faster than a year ago."""
    t = load_inputs(spark, sf_dir)
    out = oos.velocity_adjusted_threshold(
        t["gap_thresholds"], t["velocity"], t["item_catalog"], _single_day_calendar(spark), OosRun().rule.retailers
    )
    return out.drop("day_key")


def item_spike_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The run day's spike threshold of each spiked item."""
    t = load_inputs(spark, sf_dir)
    return oos.item_spike_threshold(t["spike_events"], _single_day_calendar(spark), OosRun().rule).drop("day_key")


def subcategory_spike_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The run day's subcategory spike threshold, handed down to each catalog item."""
    t = load_inputs(spark, sf_dir)
    return oos.subcategory_spike_threshold(
        t["spike_events"], t["item_catalog"], _single_day_calendar(spark), OosRun().rule
    ).drop("day_key")
