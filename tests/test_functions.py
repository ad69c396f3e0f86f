"""Column functions: delimited text, lenient keys, dates, tie-breaks and check digits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfspark.functions.dates import parse_text_date, saturday_on_or_before
from shelfspark.functions.keys import hex_tiebreak, lenient_int_key, md5_unit_below


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_lenient_int_key(spark):
    values = ["007", "7", " 7 ", "7.0", "12.7", "-3", "N/A", "", None, "12,5", "1e3"]
    assert _one(spark, lenient_int_key, values) == [7, 7, 7, 7, 12, -3, None, None, None, None, None]


def test_parse_text_date(spark):
    values = ["2024-04-18", "20240418", "2024-02-30", "20240230", "", None, " 2024-04-18", "2024/04/18"]
    assert _one(spark, parse_text_date, values) == [
        dt.date(2024, 4, 18), dt.date(2024, 4, 18), None, None, None, None, None, None
    ]


def test_saturday_on_or_before(spark):
    days = [dt.date(2021, 4, 17), dt.date(2021, 4, 18), dt.date(2021, 4, 23)]
    got = _one(spark, saturday_on_or_before, days, "date")
    assert got == [dt.date(2021, 4, 17), dt.date(2021, 4, 17), dt.date(2021, 4, 17)]


def test_hex_tiebreak_is_md5_of_pipe_joined_text(spark):
    import hashlib

    df = spark.createDataFrame([(19841, 1, 100001, 7)], "d int, r bigint, i bigint, c int")
    got = df.select(hex_tiebreak(20200501, "d", "r", "i", "c")).first()[0]
    assert got == hashlib.md5(b"20200501|19841|1|100001|7").hexdigest()


def test_md5_sample_bound(spark):
    import hashlib

    keys = [f"k{i}" for i in range(200)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k for r in df.where(md5_unit_below(429496730, "k")).collect()}
    want = {k for k in keys if int(hashlib.md5(k.encode()).hexdigest()[:8], 16) < 429496730}
    assert got == want
