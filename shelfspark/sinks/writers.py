"""Writers for facts, dimensions, extracts and reports.

Partitioned writes replace only the partitions present in the data
(dynamic partition overwrite), so a rerun of the same days replaces them
instead of appending duplicates. Rows are rebalanced on the partition
columns first: adaptive execution splits oversized partitions, so each task
writes a few well-sized files instead of one file per partition per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.operators.incremental import stamp_load_columns
from shelfspark.session import path_exists


NULL_MARK = r"\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS[XXX]"


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite"
) -> None:
    """Write Parquet partitioned by ``by``.

    ``mode="overwrite"`` replaces exactly the partitions the data holds and
    leaves all others alone; ``mode="append"`` adds files.
    """
    writer = df.hint("rebalance", *by).write.partitionBy(*by)
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append unpartitioned Parquet."""
    df.write.mode("append").parquet(path)


def append_missing(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows of ``df`` whose keys the dataset at ``path`` doesn't hold; keys may be null."""
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path).select(*[F.col(key).alias(f"stored_{key}") for key in keys])
        same = [df[key].eqNullSafe(stored[f"stored_{key}"]) for key in keys]
        df = df.join(stored, same, "left_anti")
    append_parquet(df, path)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what a writer stored, with the writer's column types and order.

    Partition columns take their types from ``schema`` instead of being
    inferred from folder names.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def insert_append(df: DataFrame, table: str) -> None:
    """Append to a catalog table, matching columns by name, never by position."""
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    df.select(*target_cols).write.insertInto(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace a catalog table's contents, matching columns by name."""
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    df.select(*target_cols).write.insertInto(table, overwrite=True)


def publish_table(df: DataFrame, table: str, root: str) -> None:
    """Replace the whole content of catalog table ``table`` in one step.

    The rows are written to a new folder under ``root`` first. Then the catalog
    entry moves there, so readers of the name see the old or the new content, and
    a run that fails while writing leaves the old. Earlier folders stay for
    readers that have begun; ``df`` may read the table itself.
    """
    spark = df.sparkSession
    path = f"{root}/{table}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        held = [(field.name, field.dataType) for field in spark.table(table).schema]
        if held != [(field.name, field.dataType) for field in df.schema]:
            raise ValueError(f"{table} holds columns {held}")
        location = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET LOCATION '{location}'", args={"t": table})
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    spark.catalog.refreshTable(table)


def export_delimited(
    df: DataFrame,
    path: str,
    sep: str = "|",
    header: bool = False,
    single_file: bool = True,
    escape: str = '"',
    null_value: str = "",
    by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with delimited text; one file when ``single_file``, a folder for each ``by``.

    A single file means one writing task, which suits small extracts only.
    Quotes inside fields are doubled, the same convention the feed reader
    expects; outer spaces and microseconds are kept. With a ``null_value`` such as
    ``NULL_MARK``, readers that know it also tell nulls from empty texts.
    """
    out = df.repartition(1) if single_file else df.hint("rebalance", *by) if by else df
    (
        out.write.mode("overwrite")
        .partitionBy(*by)
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", escape)
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT.removesuffix("[XXX]"))
        .csv(path)
    )


def add_partitions(spark: SparkSession, table: str, partitions: Sequence[dict[str, int]]) -> None:
    """Make newly written partitions visible, without listing the table's other folders."""
    listed = " ".join(f"PARTITION ({', '.join(f'{k} = {int(v)}' for k, v in part.items())})" for part in partitions)
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD IF NOT EXISTS {listed}", args={"t": table})
    spark.catalog.refreshTable(table)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Make newly written folders visible: recover partitions, or refresh if unpartitioned."""
    if spark.catalog.tableExists(table) and _is_partitioned(spark, table):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def write_quality_report(report: DataFrame, path: str) -> None:
    """Write a report partitioned by feed: one folder per feed, as one sheet per feed was."""
    write_partitioned(report, path, ["feed"])


def convert_parquet_to_delimited(
    spark: SparkSession, src: str, dst: str, date_col: str, load_date, sep: str = "|"
) -> DataFrame:
    """Parquet to delimited text with a header line and the load stamps.

    Adds ``tx_date`` (the row's ``date_col`` as ``yyyyMMdd``) and
    ``load_date``; every task writes its own file, so nothing passes through
    one machine. Returns the rows written.
    """
    rows = stamp_load_columns(spark.read.parquet(src), date_col, load_date, batch=False)
    export_delimited(rows, dst, sep=sep, header=True, single_file=False)
    return rows
