"""Archives: an exact round trip, and damage that reading must notice."""

from __future__ import annotations

import pytest

from shelfspark.llm.storage import new_folder
from shelfspark.llm.warc import (
    base32_sha1, compress_archive, decompress_archive, parse_record, read_archives, record_bytes, write_archives,
)

PAGES = "page_id long, url string, html string"


def record(payload: bytes, **changes) -> bytes:
    fields = {"page_id": 1, "url": "http://a.example/", "size": len(payload), "digest": base32_sha1(payload), "refers_to": None}
    return record_bytes(payload=payload, **(fields | changes))


def test_pages_round_trip(spark):
    long = "".join(f"<p>{i * i}</p>" for i in range(60_000))
    rows = [
        (1, "http://a.example/", "same"), (5, None, "same"), (3, "x\r\ny", "same"), (7, "u", None), (8, "u", ""),
        (9, "u", "WARC/1.1\r\n\r\né"), (9, "u", "WARC/1.1\r\n\r\né"), (None, "u", "same"), (None, "u", "alone"), (12, "u", long),
    ]
    folder = new_folder(spark, "test-archives")
    assert write_archives(spark.createDataFrame(rows, PAGES).selectExpr("*", "1 AS payload"), folder) == len(rows)
    found = [
        (r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], None if r["payload"] is None else bytes(r["payload"]).decode())
        for r in read_archives(spark, folder).collect()
    ]
    expected = [
        (1, "revisit", 5, 4, None), (5, "response", None, 4, "same"), (3, "revisit", 5, 4, None),
        (7, "revisit", 8, 0, None), (8, "response", None, 0, ""), (9, "response", None, 14, rows[5][2]),
        (9, "response", None, 14, rows[5][2]), (None, "revisit", 5, 4, None), (None, "response", None, 5, "alone"),
        (12, "response", None, len(long), long),
    ]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_small_payloads_are_all_responses(spark):
    folder = new_folder(spark, "test-archives")
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(spark.createDataFrame(rows, PAGES), folder, revisit_from=3)
    assert {r["page_id"] for r in read_archives(spark, folder).where("record_type = 'revisit'").collect()} == {3}


def test_no_pages(spark):
    assert write_archives(spark.createDataFrame([], PAGES), new_folder(spark, "test-archives")) == 0


def test_each_record_has_its_own_frame():
    records = [record(bytes([65 + i]) * i * 5000) for i in range(20)]
    assert list(decompress_archive(compress_archive(records))) == records


# The damaged records below are made up for the test.
@pytest.mark.parametrize(
    "damaged",
    [record(b"text")[:-1], record(b"text").replace(b"text", b"taxt"), record(b"text", size=5), b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n\r\n\r\n"],
)
def test_damaged_records_raise(damaged):
    with pytest.raises(ValueError):
        parse_record(damaged)


def test_cut_archive_raises():
    archive = compress_archive([record(b"text" * 100)])
    with pytest.raises(ValueError):
        list(decompress_archive(archive[:-3]))
    with pytest.raises(ValueError):
        list(decompress_archive(b"no archive at all"))
