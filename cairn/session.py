"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "cairn",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the warehouse jobs expect.

    Adaptive execution stays on so that joins whose small side turns out
    small at run time become broadcast joins, skewed join partitions are
    split and shuffle partitions are coalesced.  The web UI is off.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, staged tables and the default warehouse live below it.  On a
    cluster the setting must name storage every executor can reach.  When the
    session has no such setting (a local test session), a private folder is
    created once and registered, so later calls agree on it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cairn-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def partition_count(spark: SparkSession) -> int:
    """Number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
