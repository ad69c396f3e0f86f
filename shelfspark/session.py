"""Where jobs keep their work: the shared checkpoint folder of the session.

On a cluster the folder must be shared storage that every executor and the
driver can reach, so it is read from ``spark.checkpoint.dir``. Only a local
session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session with no such setting gets a fresh temporary folder,
    which is also registered as the checkpoint folder. A cluster session
    without the setting is an error: a machine-local folder would not be
    visible to the executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    folder = tempfile.mkdtemp(prefix="shelfspark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def warehouse_for(spark: SparkSession, source: str, area: str = "warehouse") -> str:
    """A stable folder under the work folder for outputs derived from ``source``.

    The same input folder always maps to the same output folder, so a rerun
    replaces its own partitions instead of piling up copies.
    """
    tag = hashlib.md5(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/shelfspark/{area}/{tag}"


def table_name(source: str, name: str) -> str:
    """A catalog name for table ``name`` of the input folder ``source``; each folder has its own."""
    return f"{name}_{hashlib.md5(source.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: names, sizes and modification times.

    Lists file metadata only (no data is read), so it is cheap at any size;
    any rewritten or added input file changes the digest.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    entries = []
    for p in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append(f"{p}|missing")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(entries)).encode("utf-8")).hexdigest()


def code_fingerprint() -> str:
    """A digest of this library's source files, so results of older code are never reused."""
    root = Path(__file__).parent
    h = hashlib.md5()
    for f in sorted(root.rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode("utf-8"))
        h.update(f.read_bytes())
    return h.hexdigest()
