"""Versioned table storage with atomic, multi-table commits.

Parquet has no transactions, so a table is never overwritten in place.  Each
write goes to a fresh folder; a table becomes visible only when a commit
record naming that folder is appended to the store's log.  A commit may name
several tables, so readers see either all of them from one commit or all of
them from the previous one.  A failed or stopped job leaves at most an
unreferenced folder behind, and the previous version stays readable.

Layout below ``root``::

    data/<table>/<version>/   Parquet files of one write
    _log/                     JSON records, one file per record batch

Log records are small (one line per table write).  Each record file is
written under a hidden temporary name through the Hadoop FileSystem API and
then renamed into place, so it appears whole on any storage Spark can
write to.  One writer per store is assumed; threads of that writer share a
lock.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),       # "staged" or "commit"
    T.StructField("run_id", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("meta", T.StringType()),       # JSON text
    T.StructField("written_at", T.StringType()),
])


class TableStore:
    """Tables under ``root`` with an append-only commit log.

    ``schemas`` declares the columns of tables by name: other columns can't be
    written to them, and reading them infers nothing.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or {}
        self._cached: list[dict] | None = None
        self._lock = threading.Lock()

    # -- log -------------------------------------------------------------
    @property
    def log_dir(self) -> str:
        return f"{self.root}/_log"

    def log(self, refresh: bool = False) -> list[dict]:
        """All log records (metadata only: one row per table write).

        Records are cached by this object and refreshed after its own
        appends; pass ``refresh`` to see another writer's records.
        """
        with self._lock:
            if self._cached is None or refresh:
                self._cached = self._read_records()
            return list(self._cached)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _read_records(self) -> list[dict]:
        fs, directory = self._fs(self.log_dir)
        if not fs.exists(directory):
            return []
        jvm = self.spark.sparkContext._jvm
        records = []
        for status in fs.listStatus(directory):
            name = status.getPath().getName()
            if name.startswith(".") or not name.endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            records += [json.loads(line) for line in text.splitlines() if line.strip()]
        return records

    def _append(self, records: list[dict]) -> None:
        self.log()
        with self._lock:
            start = max((r["seq"] for r in self._cached), default=0) + 1
            now = _dt.datetime.now(_dt.timezone.utc).isoformat()
            rows = [dict(rec, seq=start + i, written_at=now) for i, rec in enumerate(records)]
            text = "".join(json.dumps(r, sort_keys=True) + "\n" for r in rows)
            name = f"{start:012d}-{uuid.uuid4().hex[:8]}.json"
            fs, final = self._fs(f"{self.log_dir}/{name}")
            _, temporary = self._fs(f"{self.log_dir}/.{name}.tmp")
            out = fs.create(temporary, False)
            try:
                out.write(bytearray(text.encode("utf-8")))
            finally:
                out.close()
            if not fs.rename(temporary, final):
                raise OSError(f"could not publish log record {final}")
            self._cached = self._cached + rows

    # -- writes ----------------------------------------------------------
    def stage(self, table: str, df: DataFrame, run_id: str, meta: dict | None = None) -> dict:
        """Write ``df`` to a new folder and record it as staged (not yet visible)."""
        if table in self.schemas:
            require_schema(df, self.schemas[table], table)
        version = f"{run_id}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/{table}/{version}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        rows = self.spark.read.parquet(path).count()
        entry = {"kind": "staged", "run_id": run_id, "table": table, "path": path,
                 "rows": rows, "meta": json.dumps(meta or {}, sort_keys=True)}
        self._append([entry])
        return entry

    def commit(self, run_id: str, entries: list[dict], meta: dict | None = None) -> None:
        """Make staged writes visible together, in one log record file.

        Without ``meta`` every table keeps what it was staged with.
        """
        text = None if meta is None else json.dumps(meta, sort_keys=True)
        self._append([{"kind": "commit", "run_id": run_id, "table": e["table"], "path": e["path"],
                       "rows": e["rows"], "meta": text or e["meta"]} for e in entries])

    def write(self, tables: dict[str, DataFrame], run_id: str | None = None,
              meta: dict | None = None) -> dict[str, int]:
        """Stage every table, then commit them together; returns row counts."""
        run_id = run_id or new_run_id()
        entries = [self.stage(name, df, run_id, meta) for name, df in tables.items()]
        self.commit(run_id, entries, meta)
        return {e["table"]: e["rows"] for e in entries}

    # -- reads -----------------------------------------------------------
    def current(self) -> dict[str, dict]:
        """Latest committed entry per table."""
        latest: dict[str, dict] = {}
        for rec in sorted(self.log(), key=lambda r: r["seq"]):
            if rec["kind"] == "commit":
                latest[rec["table"]] = rec
        return latest

    def history(self, table: str) -> list[dict]:
        """Every committed entry of ``table``, oldest first."""
        return [r for r in sorted(self.log(), key=lambda r: r["seq"])
                if r["kind"] == "commit" and r["table"] == table]

    def has(self, table: str) -> bool:
        return table in self.current()

    def table(self, table: str, entry: dict | None = None) -> DataFrame:
        """The committed contents of ``table``."""
        entry = entry or self.current().get(table)
        if entry is None:
            raise KeyError(f"table {table!r} has no committed version in {self.root}")
        reader = self.spark.read.schema(self.schemas[table]) if table in self.schemas else self.spark.read
        return reader.parquet(entry["path"])

    def rows(self, table: str) -> int:
        return int(self.current()[table]["rows"])

    def publish(self, views: dict[str, str]) -> None:
        """Register committed tables as temporary views: ``{view_name: table}``."""
        current = self.current()
        for view, table in views.items():
            self.table(table, current[table]).createOrReplaceTempView(view)


def require_schema(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Raise unless the columns have the declared names, order and types."""
    found, declared = ([(f.name, f.dataType.simpleString()) for f in s] for s in (df.schema, schema))
    if found != declared:
        raise ValueError(f"{table}: columns {found} differ from the declared {declared}")


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:6]}"
