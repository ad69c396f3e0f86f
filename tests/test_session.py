"""Where jobs keep their work, and how runs are identified."""

from __future__ import annotations

from shelfspark.session import code_fingerprint, file_fingerprint, warehouse_for, work_dir


def test_work_dir_comes_from_the_session(spark):
    folder = work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/") == folder


def test_warehouse_is_stable_per_input_folder(spark):
    a = warehouse_for(spark, "/data/one")
    assert a == warehouse_for(spark, "/data/one/") != warehouse_for(spark, "/data/two")
    assert a.startswith(work_dir(spark))


def test_fingerprints_follow_files_and_code(spark, scratch):
    from pathlib import Path

    f = Path(scratch) / "t"
    f.mkdir()
    (f / "part-0").write_text("a")
    before = file_fingerprint(spark, [str(f)])
    assert before == file_fingerprint(spark, [str(f)])
    (f / "part-1").write_text("b")
    assert file_fingerprint(spark, [str(f)]) != before
    assert code_fingerprint() == code_fingerprint()
