"""Reading WARC files, plain or gzipped, as a table of records.

Spark cuts the files at every place that looks like the start of a record.  A
page can quote such a place, so pieces are joined again until a record has the
length that its header declares.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What every record starts with, up to the digit after the point.
_START = b"WARC/1."
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE)


def _end(record: bytes) -> int | None:
    """Bytes up to the end of the content, by the header; None if the header goes on in the next piece."""
    head, blank, _ = record.partition(b"\r\n\r\n")
    if not blank and head.startswith(_START) and not head.endswith(b"\n"):
        return None
    declared = _LENGTH.search(head)
    return len(head) + 4 + int(declared[1]) if declared else 0


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from the pieces of files in order."""
    file, offset, size, end, parts = None, 0, 0, 0, []
    for batch in batches:
        found: list[tuple[str, int, bytes]] = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            first = name != file
            piece = piece if first else _START + piece
            if first or end is not None and size >= end:
                if size:
                    found.append((file, offset, b"".join(parts)))
                file, offset, size, end, parts = name, 0 if first else offset + size, 0, None, []
            parts.append(piece)
            size += len(piece)
            if end is None:
                end = _end(b"".join(parts))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], kind) for i, kind in
                                          enumerate((pa.string(), pa.int64(), pa.binary()))], ["file", "offset", "record"])
    if size:
        yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([offset]), pa.array([b"".join(parts)], pa.binary())],
                                         ["file", "offset", "record"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """file (full path), offset and record (header and content, as stored) of every record below ``path``.

    Offsets count uncompressed bytes.  Bytes before the first record of a file
    are a record of their own, and so is one whose header declares no length,
    up to the next start.  If a header declares more bytes than there are, the
    records in that range belong to it.  Empty files give no rows.  A
    gzipped file is read by one task; parts of a plain one are put in order by
    a shuffle.
    """
    pieces = (spark.read.option("lineSep", _START.decode()).option("recursiveFileLookup", True).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"),
                      F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")))
    if not all(f.endswith(".gz") for f in pieces.inputFiles()):
        pieces = pieces.repartition("file").sortWithinPartitions("file", "block", "place")
    return pieces.select("file", "piece").mapInArrow(_records, "file string, offset long, record binary")


def field(record: Column, name: str) -> Column:
    """Value of a field in a record's header; null if it has none."""
    head = F.substring_index(record.cast("string"), "\r\n\r\n", 1)
    return F.nullif(F.regexp_extract(head, rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1), F.lit(""))
