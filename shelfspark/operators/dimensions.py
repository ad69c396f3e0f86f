"""Dimension upkeep: surrogate keys, attribute dictionaries, histories and extracts.

Keys are dense: the members added by one load get consecutive integers just
above the dimension's current maximum (30000 when empty). A global
``row_number`` would run in a single task, so members are instead spread
over buckets by the first two hex digits of ``md5(natural key)``, numbered
inside each bucket in parallel, and offset by the sizes of the buckets
before them. That equals a numbering ordered by ``(order columns, md5, key)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.dates import date_to_day_key, parse_text_date

UNKNOWN_KEY = 30000


def dense_keys(
    members: DataFrame,
    natural_key: str,
    base: Column | int,
    key_col: str = "member_key",
    order_cols: Sequence[str] = (),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Number ``members`` (one row per natural key) ``base + 1, base + 2, ...``.

    Numbering restarts for each ``group_cols`` group (``base`` may be a
    column of it) and follows ``order_cols`` first, so members of an earlier
    file get smaller keys than those of a later one. The only single-task
    step is a running sum over bucket sizes: at most 256 rows per distinct
    ``order_cols`` value.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    h = F.md5(F.col(natural_key).cast("string"))
    df = members.withColumn("__h", h).withColumn("__b", F.substring("__h", 1, 2))
    inner = Window.partitionBy(*group_cols, *order_cols, "__b").orderBy("__h", natural_key)
    df = df.withColumn("__rn", F.row_number().over(inner))
    sizes = df.groupBy(*group_cols, *order_cols, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(*order_cols, "__b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    base_col = F.lit(base) if isinstance(base, int) else base
    out = df.join(offsets, [*group_cols, *order_cols, "__b"]).withColumn(
        key_col, (base_col + F.col("__off") + F.col("__rn")).cast("bigint")
    )
    return out.drop("__h", "__b", "__rn", "__off")


def current_max_key(dim: DataFrame, key_col: str = "member_key", unknown_key: int = UNKNOWN_KEY) -> Column:
    """The dimension's largest key as a scalar subquery; ``unknown_key`` when empty."""
    return F.coalesce(dim.agg(F.max(key_col)).scalar(), F.lit(unknown_key)).cast("bigint")


def assign_surrogate_keys(
    source: DataFrame,
    dim: DataFrame,
    natural_key: str,
    dim_key: str = "natural_key",
    key_col: str = "member_key",
    unknown_key: int = UNKNOWN_KEY,
    order_col: str | None = None,
) -> DataFrame:
    """Keys for the distinct non-null natural keys not yet in ``dim``.

    Matching is exact text. New keys start above the dimension's maximum, so
    existing keys never change and applying the result then rerunning adds
    nothing. With ``order_col``, members are ordered by their smallest value
    of it (for example the first file holding them) before numbering.
    """
    keys = source.select(F.col(natural_key).alias(natural_key), *([order_col] if order_col else [])).where(
        F.col(natural_key).isNotNull()
    )
    if order_col:
        keys = keys.groupBy(natural_key).agg(F.min(order_col).alias(order_col))
    else:
        keys = keys.distinct()
    existing = dim.select(F.col(dim_key).alias(natural_key))
    new = keys.join(existing, natural_key, "left_anti")
    base = current_max_key(dim, key_col, unknown_key)
    return dense_keys(new, natural_key, base, key_col, order_cols=[order_col] if order_col else [])


def replay_dimension_loads(
    source: DataFrame,
    natural_key: str,
    file_col: str = "file_id",
    key_col: str = "member_key",
    unknown_key: int = UNKNOWN_KEY,
) -> DataFrame:
    """The dimension that loading every file in delivery order would leave, in one pass.

    Each member enters with the first file holding it; numbering by first
    file, then by hash, gives exactly the keys the file-by-file loads assign
    (within a file the order is free). Columns: natural key, ``first_file_id``
    and the key.
    """
    firsts = (
        source.where(F.col(natural_key).isNotNull())
        .groupBy(natural_key)
        .agg(F.min(file_col).alias("first_file_id"))
    )
    return dense_keys(firsts, natural_key, unknown_key, key_col, order_cols=["first_file_id"]).select(
        natural_key, "first_file_id", key_col
    )


def attribute_dictionaries(
    staged: DataFrame,
    attributes: Sequence[str],
    existing: DataFrame | None = None,
    unknown_key: int = UNKNOWN_KEY,
) -> DataFrame:
    """New ``(attribute, value, key)`` entries for every attribute at once.

    One unpivot gathers the distinct non-null values of all attributes;
    values already in ``existing`` (same columns) keep their keys, and new
    ones are numbered per attribute above that attribute's maximum.
    """
    values = (
        staged.select(
            F.explode(
                F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
            ).alias("kv")
        )
        .select("kv.attribute", "kv.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    if existing is None:
        new = values
        base = F.lit(unknown_key).cast("bigint")
        new = new.withColumn("__base", base)
    else:
        new = values.join(existing.select("attribute", "value"), ["attribute", "value"], "left_anti")
        maxes = existing.groupBy("attribute").agg(F.max("key").alias("__max"))
        new = new.join(maxes, "attribute", "left").withColumn(
            "__base", F.coalesce("__max", F.lit(unknown_key)).cast("bigint")
        ).drop("__max")
    keyed = dense_keys(new, "value", F.col("__base"), "key", group_cols=["attribute"])
    return keyed.select("attribute", "value", "key")


def key_attributes(staged: DataFrame, dictionary: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace each attribute value by its key (null stays null).

    One left join per attribute against that attribute's slice of the
    dictionary; adaptive execution broadcasts the slices that turn out small.
    """
    out = staged
    for a in attributes:
        d = dictionary.where(F.col("attribute") == a).select(
            F.col("value").alias(f"__{a}_v"), F.col("key").alias(f"{a}_key")
        )
        out = out.join(d, out[a].cast("string") == d[f"__{a}_v"], "left").drop(f"__{a}_v")
    return out


def extract_dimension(
    df: DataFrame, columns: Sequence[str], unknown_key: int = UNKNOWN_KEY, limit: int | None = None
) -> DataFrame:
    """Distinct key rows with null keys filled by ``unknown_key``.

    Fills after ``distinct``, as the extract always did, so two rows that
    differ only in which key was null can both appear. A ``limit`` takes the
    first rows in key order, so it is repeatable.
    """
    out = df.select(*columns).distinct()
    if limit is not None:
        out = out.orderBy(*columns).limit(limit)
    return out.na.fill(unknown_key, subset=list(columns))


# Status order of a purchase-order line; any other text ranks below OPEN.
PO_STATUS_RANK = {"OPEN": 1, "RECEIVED": 2, "CLOSED": 3}


def _status_rank(status: Column) -> Column:
    expr = F.lit(0)
    for name, rank in PO_STATUS_RANK.items():
        expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr


def line_status_per_file(staging: DataFrame) -> DataFrame:
    """``(po_num, po_line, file_id, po_status)``: a line's status in each file.

    Status is trimmed and upper-cased; several statuses in one file resolve
    to the latest in the order OPEN < RECEIVED < CLOSED.
    """
    s = F.upper(F.trim("po_status"))
    per = staging.select("po_num", "po_line", "file_id", s.alias("s")).groupBy("po_num", "po_line", "file_id").agg(
        F.max(F.struct(_status_rank(F.col("s")).alias("r"), F.col("s").alias("s"))).alias("m")
    )
    return per.select("po_num", "po_line", "file_id", F.col("m.s").alias("po_status"))


def status_versions(per_file: DataFrame) -> DataFrame:
    """SCD2 history: a version starts at the first file and wherever the status changes.

    Windows are per order line, bounded by the files that mention it.
    """
    line = Window.partitionBy("po_num", "po_line").orderBy("file_id")
    # The first file always starts a version; later files start one when the
    # status differs from the previous file's (nulls compare as equal).
    starts = per_file.withColumn("__n", F.row_number().over(line)).withColumn(
        "prev", F.lag("po_status").over(line)
    ).where((F.col("__n") == 1) | ~F.col("po_status").eqNullSafe(F.col("prev")))
    out = starts.select(
        "po_num",
        "po_line",
        F.col("file_id").alias("valid_from_file_id"),
        F.lead("file_id").over(line).alias("valid_to_file_id"),
        "po_status",
    )
    return out.withColumn("is_current", F.col("valid_to_file_id").isNull())


def apply_status_changes(history: DataFrame, new_file: DataFrame) -> DataFrame:
    """One incremental SCD2 step: close changed current versions and open new ones.

    ``new_file`` is :func:`line_status_per_file` of one newer file. Lines
    whose status did not change keep their current version.
    """
    current = history.where("is_current")
    joined = new_file.alias("n").join(current.alias("c"), ["po_num", "po_line"], "left")
    changed = joined.where(
        F.col("c.po_status").isNull() & F.col("c.valid_from_file_id").isNull()
        | ~F.col("n.po_status").eqNullSafe(F.col("c.po_status"))
    )
    opened = changed.select(
        "po_num",
        "po_line",
        F.col("n.file_id").alias("valid_from_file_id"),
        F.lit(None).cast("bigint").alias("valid_to_file_id"),
        F.col("n.po_status").alias("po_status"),
        F.lit(True).alias("is_current"),
    )
    closing = changed.where(F.col("c.valid_from_file_id").isNotNull()).select(
        "po_num", "po_line", F.col("n.file_id").alias("close_at")
    )
    kept = history.join(closing, ["po_num", "po_line"], "left").select(
        "po_num",
        "po_line",
        "valid_from_file_id",
        F.when(F.col("is_current") & F.col("close_at").isNotNull(), F.col("close_at"))
        .otherwise(F.col("valid_to_file_id"))
        .alias("valid_to_file_id"),
        "po_status",
        (F.col("is_current") & F.col("close_at").isNull()).alias("is_current"),
    )
    return kept.unionByName(opened)


def po_lead_times(staging: DataFrame) -> DataFrame:
    """Per order line: vendor, order date (first file) and received date (last file with one).

    Text dates in either form parse; empty or impossible ones are missing.
    The order date comes from the line's earliest file (the latest valid date
    if that file holds several rows), the received date from the latest file
    holding a valid one (the latest date on ties). One grouped aggregate of
    structs: no window, partial aggregation before the shuffle.
    """
    od = parse_text_date("order_date")
    rd = parse_text_date("received_date")
    rows = staging.select(
        "po_num",
        "po_line",
        "file_id",
        F.trim("vendor_num").alias("vendor_num"),
        od.alias("od"),
        rd.alias("rd"),
    )
    per_line = rows.groupBy("po_num", "po_line").agg(
        F.min(
            F.struct(
                F.col("file_id"),
                F.col("od").isNull().alias("missing"),
                (-date_to_day_key("od")).alias("neg_day"),
                F.col("od"),
                F.col("vendor_num"),
            )
        ).alias("o"),
        F.max(F.when(F.col("rd").isNotNull(), F.struct(F.col("file_id"), F.col("rd")))).alias("r"),
    )
    return per_line.select(
        "po_num",
        "po_line",
        F.col("o.vendor_num").alias("vendor_num"),
        F.col("o.od").alias("order_date"),
        F.col("r.rd").alias("received_date"),
    )


def lead_time_by_vendor(lines: DataFrame) -> DataFrame:
    """Lines with both dates, and their lead days' count, mean, min and max per vendor."""
    done = lines.where(F.col("order_date").isNotNull() & F.col("received_date").isNotNull()).withColumn(
        "lead_days", F.datediff("received_date", "order_date")
    )
    return done.groupBy("vendor_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.min("lead_days").cast("int").alias("min_lead_days"),
        F.max("lead_days").cast("int").alias("max_lead_days"),
    )
