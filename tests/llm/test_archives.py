"""Reading small made-up WARC files."""

import gzip
import os
import random

import pytest

from cairn.llm import archives


def _record(i, content):
    head = (f"WARC/1.{i % 2}\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{i:032x}>\r\n"
            f"WARC-Date: 2025-01-01T00:00:00Z\r\ncontent-length: {len(content)}\r\n\r\n")
    return head.encode() + content + b"\r\n\r\n"


def _files():
    rng = random.Random(3)
    odd = [b"", b"\r\n", b"\r\n\r\n", b"\xff\x00\xfe", _record(7, b"an archive in an archive") * 3, b"WARC/1.", b"WARC/1.1\r\n",
           b"x" * 300_000, "é\n".encode() * 50]
    return [[_record(i, rng.choice(odd) + rng.randbytes(rng.randint(0, 300)) + rng.choice(odd)) for i in range(count)]
            for count in (60, 1, 0, 200)]


@pytest.mark.parametrize(("ending", "block"), [("warc.gz", "128m"), ("warc", "128m"), ("warc", "10007b")])
def test_records_and_offsets(spark, scratch, ending, block):
    files, want = _files(), []
    for number, records in enumerate(files):
        pack = gzip.compress if ending.endswith("gz") else bytes
        with open(os.path.join(scratch, f"{number}.{ending}"), "wb") as out:
            out.write(b"".join(map(pack, records)))  # each record is packed on its own, as is usual
        at = 0
        for record in records:
            want.append((f"{number}.{ending}", at, record))
            at += len(record)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = archives.read_records(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((os.path.basename(r.file), r.offset, bytes(r.record)) for r in rows) == want


def test_bytes_that_are_no_record(spark, scratch):
    short = b"WARC/1.1\r\nWARC-Target-URI: http://a.example/WARC/1.1/x\r\n\r\n"
    with open(os.path.join(scratch, "a.warc"), "wb") as out:
        out.write(b"stray" + short + _record(1, b"y"))
    rows = archives.read_records(spark, scratch).orderBy("offset").collect()
    assert [(r.offset, len(r.record)) for r in rows] == [(0, 5), (5, len(short)), (5 + len(short), len(_record(1, b"y")))]


def test_fields(spark):
    rows = spark.createDataFrame([(_record(5, b"\r\nWARC-Target-URI: none\r\n"),), (None,), (b"",)], "record binary")
    got = rows.select(archives.field(rows.record, "warc-type"), archives.field(rows.record, "WARC-Target-URI")).collect()
    assert [tuple(r) for r in got] == [("resource", None), (None, None), (None, None)]
