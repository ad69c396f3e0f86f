"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import functools
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500

PACKAGE = Path(__file__).resolve().parents[1]


@functools.cache
def _archive() -> str:
    folder = tempfile.mkdtemp(prefix="shelfspark-code-")
    return shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)


def ship_package(spark: SparkSession) -> None:
    """Send the package's code to the executors, once per session.

    Executors then need no installed copy, and what a worker has loaded (a
    tokenizer, say) stays for its later tasks. Batches of rows for Python are
    limited too, since rows here hold whole texts; a lower setting stays.
    """
    if int(spark.conf.get(BATCH_ROWS_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_ROWS_SETTING, BATCH_ROWS)
    context = spark.sparkContext
    if not any(Path(sent).name == Path(_archive()).name for sent in context.listFiles):
        context.addPyFile(_archive())
