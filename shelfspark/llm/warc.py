"""Web archives compressed with Zstandard: writing and reading.

An archive begins with a skippable frame that holds a compression dictionary,
followed by one frame per WARC record, so that a record can be read alone. A
payload that many pages share is stored once, as a ``response``; the others are
``revisit`` records that name it.

Archives are written under a temporary name and renamed, and their rows are
sorted, so a task that runs again replaces its archives by the same ones.

Defined results for odd input:

- a null payload is stored like an empty one, a null URL as ``urn:page:<id>``;
- of equal payloads the one with the largest id is the response; rows that share
  that id are each a response; without any id, all are responses;
- an empty table gives no archives and an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.workers import ship_package

# The skippable frame type that marks a dictionary in an archive.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 15
SAMPLES = 100
READ_BYTES = 1 << 13
ARCHIVE_BYTES = 8 << 20
LEVEL = 3
LINE = b"\r\n"
CAPTURED_AT = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None
) -> bytes:
    """One WARC record; without a payload, a revisit that states its size and digest."""
    revisit, body = payload is None, payload or b""
    name = "" if page_id is None else str(page_id)
    # A line break inside a URL would end its header.
    target = (url or f"urn:page:{name}").replace("\r", "%0D").replace("\n", "%0A")
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{name}>"),
        ("WARC-Date", CAPTURED_AT),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Payload-Length", str(size)),
    ]
    if revisit:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    headers.append(("Content-Length", str(len(body))))
    lines = ["WARC/1.1", *(f"{key}: {value}" for key, value in headers), "", ""]
    return "\r\n".join(lines).encode("utf-8", "replace") + body + 2 * LINE


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> tuple:
    """The fields of RECORDS of one record; raises ValueError if it isn't valid."""
    head, divider, rest = data.partition(2 * LINE)
    version, *lines = head.decode("utf-8").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not divider or not version.startswith("WARC/1.") or len(rest) != length + 4 or rest[length:] != 2 * LINE:
        raise ValueError(f"not a whole WARC record: {head[:200]!r}")
    kind, body = headers["WARC-Type"], rest[:length]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (base32_sha1(body) != digest or length != int(headers["Payload-Length"])):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't have its stated digest and length")
    return (
        _page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind, _page(headers.get("WARC-Refers-To")),
        digest, int(headers["Payload-Length"]), body if kind == "response" else None,
    )


def _dictionary(records: list[bytes]) -> bytes:
    """A compression dictionary from a few of the records, spread over the archive."""
    samples = records[:: max(1, len(records) // SAMPLES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it serves as it is
        return b"".join(samples)[:DICTIONARY_BYTES]


def compress_archive(records: list[bytes]) -> bytes:
    """The dictionary frame, then a frame per record."""
    dictionary = _dictionary(records)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
    head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary))
    return b"".join([head, dictionary, *map(compressor.compress, records)])


def decompress_archive(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each from its own frame."""
    kind, size = struct.unpack_from("<II", archive)
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    at = 8 + size
    dictionary = archive[8:at]
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    while at < len(archive):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            block = archive[at : at + READ_BYTES]
            if not block:
                raise ValueError("the archive ends inside a frame")
            parts.append(frame.decompress(block))
            at += len(block)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        task = TaskContext.get()
        held, size, written = [], 0, []

        def close() -> None:
            name = f"{root}/part-{task.partitionId():06d}-{len(written):06d}.warc.zst"
            unfinished = f"{root}/_{task.taskAttemptId()}-{len(written):06d}"
            with files.open_output_stream(unfinished) as out:
                out.write(compress_archive(held))
            files.move(unfinished, name)
            written.append(len(held))

        for batch in batches:
            for page_id, url, payload, length, sha1, refers_to in zip(*(batch[name] for name in batch)):
                held.append(
                    record_bytes(
                        None if pd.isna(page_id) else int(page_id), url, payload, length,
                        base64.b32encode(bytes.fromhex(sha1)).decode(),
                        None if pd.isna(refers_to) else int(refers_to),
                    )
                )
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    close()
                    held, size = [], 0
        if held:
            close()
        yield pd.DataFrame({"records": written})

    return write


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> int:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); their number.

    Payloads of at least ``revisit_from`` bytes are stored once.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(
        "page_id", "url", html.cast("binary").alias("payload"),
        F.octet_length(html).cast("long").alias("length"), F.sha1(html.cast("binary")).alias("sha1"),
    )
    shared = (
        keyed.where(F.col("length") >= revisit_from)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    records = keyed.join(shared, "sha1", "left").select(
        "page_id", "url", F.when(~revisits, F.col("payload")).alias("payload"), "length", "sha1",
        F.when(revisits, F.col("owner")).alias("refers_to"),
    )
    written = records.sortWithinPartitions("page_id", "sha1", "url").mapInPandas(_writer(folder), "records long")
    return written.agg(F.sum("records")).first()[0] or 0


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    for batch in batches:
        for archive in batch["content"]:
            rows = [parse_record(record) for record in decompress_archive(archive)]
            found = pd.DataFrame(rows, columns=names)
            yield found.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, with the columns of RECORDS.

    Raises an error for a record whose headers, length or digest don't hold.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return archives.select("content").mapInPandas(_read, RECORDS)
