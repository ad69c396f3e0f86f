"""Reference SQL that states what a query returns, for cross-checking in DuckDB.

Each ``sql/<query>.sql`` file reads the input tables by name. A first line
``-- uses: stock_fact(first, last, fixed|as_of) [relabelling]`` prefixes it
with the shared CTEs of the stock fact (and of the relabelling steps), so
the classification rule is written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_USES = re.compile(r"--\s*uses:\s*stock_fact\((\d+),\s*(\d+),\s*(fixed|as_of)\)(\s+relabelling)?")

# Parameter versions read by each day: the run day's versions, or for
# history the latest version at or before the day.
_FIXED_VERSIONS = "SELECT day_key, 19841 AS gap_version, 19841 AS vel_version, 19841 AS spike_version FROM days"
_AS_OF_VERSIONS = """SELECT d.day_key,
  (SELECT max(end_day_key) FROM gap_thresholds g WHERE g.end_day_key <= d.day_key) AS gap_version,
  (SELECT max(curr_day_key) FROM velocity v WHERE v.curr_day_key <= d.day_key) AS vel_version,
  (SELECT max(exec_day_key) FROM spike_events e WHERE e.exec_day_key <= d.day_key) AS spike_version
FROM days d"""


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    m = _USES.match(first)
    if not m:
        return text
    lo, hi, mode, relabel = m.groups()
    versions = _FIXED_VERSIONS if mode == "fixed" else _AS_OF_VERSIONS
    template = (SQL_DIR / "stock_fact.sql.tmpl").read_text()
    template = "\n".join(line for line in template.splitlines() if not line.startswith("--"))
    ctes = template.replace("{versions}", versions).replace("{first}", lo).replace("{last}", hi)
    if relabel:
        more = (SQL_DIR / "relabelling.sql.tmpl").read_text()
        more = "\n".join(line for line in more.splitlines() if not line.startswith("--"))
        ctes = ctes + ",\n" + more
    rest = rest.strip()
    joiner = "\n" if rest.startswith(",") else "\n"
    return "WITH " + ctes + joiner + rest
