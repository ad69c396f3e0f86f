"""Compare a Spark result with DuckDB over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "last_sold", "gap_thresholds", "velocity", "spike_events", "item_catalog", "venues", "fips_attrs",
    "fips_clusters", "inventory_fact", "po_staging", "feed_lines", "osa_extract",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, Decimal)):
        return (2, float(v))
    if isinstance(v, float):
        return (2, v) if not math.isnan(v) else (0, "nan")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b, rel=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] != nb[0]:
        return False
    if na[0] == 2:
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-12)
    return na == nb


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> str | None:
    """None when equal as multisets (floats within ``rel``); else a description."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    dcols, want = duckdb_rows(sql, data_dir)
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        idx = {c.lower(): i for i, c in enumerate(dcols)}
        missing = [c for c in cols if c.lower() not in idx]
        if missing:
            return f"columns differ: spark {cols} duckdb {dcols}"
        want = [tuple(row[idx[c.lower()]] for c in cols) for row in want]
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} duckdb {len(want)}"
    def key(row):
        return tuple(_norm(v) if _norm(v)[0] != 2 else (2, round(_norm(v)[1], 6)) for v in row)

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            return f"first differing row: spark {g} duckdb {w}"
    return None
