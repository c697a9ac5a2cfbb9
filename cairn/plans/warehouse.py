"""Warehouse refresh: feeds to bronze, silver and gold in one atomic commit.

Every table of a refresh is written to a fresh folder and recorded as
staged; the tables become visible together in one commit record.  Readers
therefore see either the previous refresh or the new one, never a mix, and a
failed refresh leaves the previous tables readable.  Writes validate as they
go: a value the bronze tables cannot hold, or a column that differs from the
declared schema, fails the table before anything is committed.

With each table goes a signature of all that it was made from: its rules'
version, the run's parameters and the signatures of its sources, down to the
feed files.  A stored table whose signature still holds is not built again, so
a changed feed rebuilds the tables that depend on it and a stopped refresh
goes on where it ended.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans import bronze, gold, silver
from cairn.schemas import BRONZE_DDL, GOLD_DDL, SILVER_DDL, ddl_schema
from cairn.session import shared_dir
from cairn.sources.feeds import feed_path, read_feed
from cairn.sources.store import TableStore, new_run_id

# Silver table for each feed.
SILVER_TABLES = {
    "crm_cust_info": "silver_customers",
    "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_erp_customers",
    "erp_loca101": "silver_erp_locations",
    "erp_px_cat_g1v2": "silver_erp_categories",
}
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]
TABLE_ORDER = [*bronze.BRONZE_JOBS.values(), *SILVER_TABLES.values(), *GOLD_TABLES]

# What each table is made from: a feed or other tables.
SOURCES = {
    **{table: [feed] for feed, table in bronze.BRONZE_JOBS.items()},
    **{table: [bronze.BRONZE_JOBS[feed]] for feed, table in SILVER_TABLES.items()},
    "dim_customers": ["silver_customers", "silver_erp_customers", "silver_erp_locations"],
    "dim_products": ["silver_products", "silver_erp_categories"],
    "fact_sales": ["silver_sales", "dim_customers", "dim_products"],
}
# Tables of one step don't depend on each other.
STEPS = [list(bronze.BRONZE_JOBS.values()), list(SILVER_TABLES.values()), GOLD_TABLES[:2], GOLD_TABLES[2:]]

# Versions of the tables' rules.  Raise a table's number when its rules change,
# so that results stored under the old rules are built again.
RULES = dict.fromkeys(TABLE_ORDER, 1)

SCHEMAS = {
    **{table: ddl_schema(BRONZE_DDL[feed]) for feed, table in bronze.BRONZE_JOBS.items()},
    **{table: ddl_schema(SILVER_DDL[feed]) for feed, table in SILVER_TABLES.items()},
    **{table: ddl_schema(GOLD_DDL[table]) for table in GOLD_TABLES},
}

# SQL names under which the stored tables are published.
SQL_VIEWS = {
    "bronze_crm_cust_info": "bronze_crm_customers",
    "bronze_crm_prd_info": "bronze_crm_products",
    "bronze_crm_sales_details": "bronze_crm_sales",
    "bronze_erp_cust_az12": "bronze_erp_customers",
    "bronze_erp_loca101": "bronze_erp_locations",
    "bronze_erp_px_cat_g1v2": "bronze_erp_categories",
    "silver_crm_cust_info": "silver_customers",
    "silver_crm_prd_info": "silver_products",
    "silver_crm_sales_details": "silver_sales",
    "silver_erp_cust_az12": "silver_erp_customers",
    "silver_erp_local101": "silver_erp_locations",
    "silver_erp_px_cat_g1v2": "silver_erp_categories",
    "gold_dim_customers": "dim_customers",
    "gold_dim_products": "dim_products",
    "gold_fact_sales": "fact_sales",
}


def feed_fingerprint(spark: SparkSession, feeds_dir: str, feed: str, fmt: str = "parquet") -> str:
    """Number and digest of a feed's files by path, size and modification time; contents aren't read."""
    files = spark.read.format("binaryFile").load(feed_path(feeds_dir, feed, fmt))
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return "-".join(str(v) for v in files.agg(F.count("*"), F.sum(digest)).first())


def default_root(spark: SparkSession, feeds_dir: str, fmt: str = "parquet") -> str:
    """Warehouse folder for a feed folder, below the session's shared folder."""
    digest = hashlib.sha1(f"{feeds_dir.rstrip('/')}|{fmt}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cairn-warehouse/{digest}"


class Refresh:
    """One refresh attempt of some tables and of all that they are made from."""

    def __init__(self, spark: SparkSession, feeds_dir: str, root: str | None = None, as_of=None,
                 load_ts=None, fmt: str = "parquet"):
        self.spark, self.feeds_dir, self.fmt = spark, feeds_dir.rstrip("/"), fmt
        self.as_of = str(as_of or silver.DEFAULT_AS_OF)
        self.load_ts = str(load_ts or silver.DEFAULT_LOAD_TS)
        self.store = TableStore(spark, root or default_root(spark, feeds_dir, fmt), SCHEMAS)
        self.run_id = new_run_id()
        self.entries: dict[str, dict] = {}
        self.rebuilt: list[str] = []
        self._signatures: dict[str, str] = {}

    def signature(self, name: str) -> str:
        """Digest of all that a table, or a feed, is made from."""
        if name not in self._signatures:
            if name in SOURCES:
                parts = [name, RULES[name], *map(self.signature, SOURCES[name])]
                if name in SILVER_TABLES.values():
                    parts += [self.as_of, self.load_ts]
                self._signatures[name] = hashlib.sha1(json.dumps(parts).encode()).hexdigest()
            else:
                self._signatures[name] = feed_fingerprint(self.spark, self.feeds_dir, name, self.fmt)
        return self._signatures[name]

    def _read(self, table: str) -> DataFrame:
        return self.store.table(table, self.entries[table])

    def _rows(self, table: str) -> int:
        return int(self.entries[table]["rows"])

    def _plan(self, table: str) -> DataFrame:
        if table in bronze.BRONZE_JOBS.values():
            feed = SOURCES[table][0]
            return bronze.bronze_table(feed, read_feed(self.spark, self.feeds_dir, feed, self.fmt))
        inputs = [self._read(source) for source in SOURCES[table]]
        if table == "silver_erp_customers":
            return silver.silver_erp_customers(*inputs, self.as_of, self.load_ts)
        if table in SILVER_TABLES.values():
            return getattr(silver, table)(*inputs, self.load_ts)
        if table == "dim_customers":
            return gold.dim_customers(*inputs)
        if table == "dim_products":
            return gold.dim_products(*inputs, category_rows=self._rows("silver_erp_categories"))
        sales, customers, products = inputs
        return gold.fact_sales(sales, products, customers, product_rows=self._rows("dim_products"),
                               customer_rows=self._rows("dim_customers"))

    def _build(self, table: str, stored: dict[str, dict]) -> None:
        """Keep the stored table if it was made from the same, else build it."""
        made_from = {"signature": self.signature(table)}
        if table in stored and json.loads(stored[table]["meta"] or "{}") == made_from:
            self.entries[table] = stored[table]
        else:
            self.entries[table] = self.store.stage(table, self._plan(table), self.run_id, made_from)
            self.rebuilt.append(table)

    def build(self, stored: dict[str, dict], tables: Iterable[str] = TABLE_ORDER) -> list[Exception]:
        """Bring the tables up to date, those of one step side by side; returns what went wrong.

        An error stops only the tables that depend on the one it occurred in.
        """
        needed = set(tables)
        if needed & set(GOLD_TABLES):
            needed |= set(GOLD_TABLES)      # the fact holds the keys of its dimensions
        for step in reversed(STEPS):
            needed |= {source for table in step if table in needed for source in SOURCES[table] if source in SOURCES}
        errors = []
        for step in STEPS:
            ready = [t for t in step if t in needed and all(s in self.entries or s not in SOURCES for s in SOURCES[t])]
            with ThreadPoolExecutor(max_workers=len(step)) as pool:
                done = [pool.submit(self._build, table, stored) for table in ready]
            errors += [f.exception() for f in done if f.exception()]
        return errors

    def commit(self) -> None:
        """Make the tables built visible together; gold tables only if all three are up to date."""
        whole = all(t in self.entries for t in GOLD_TABLES)
        ready = [t for t in TABLE_ORDER if t in self.entries and (whole or t not in GOLD_TABLES)]
        current = self.store.current()
        new = [self.entries[t] for t in ready if current.get(t, {}).get("path") != self.entries[t]["path"]]
        if new:
            self.store.commit(self.run_id, new)
        self.store.publish({v: t for v, t in SQL_VIEWS.items() if t in ready})

    def finish(self, stored: dict[str, dict], shown: Iterable[str] = TABLE_ORDER) -> DataFrame:
        """Build and commit all tables or, after any error, none; returns row counts."""
        errors = self.build(stored)
        if errors:
            raise errors[0]
        self.commit()
        return self.spark.createDataFrame([(t, self._rows(t)) for t in shown], "table_name string, row_count bigint")


def build_warehouse(spark: SparkSession, feeds_dir: str, root: str | None = None,
                    as_of=None, load_ts=None, fmt: str = "parquet") -> DataFrame:
    """Full refresh of all fifteen tables; returns ``(table_name, row_count)``."""
    return Refresh(spark, feeds_dir, root, as_of, load_ts, fmt).finish({})


def resume_warehouse_build(spark: SparkSession, feeds_dir: str, root: str | None = None,
                           as_of=None, load_ts=None, fmt: str = "parquet") -> DataFrame:
    """Finish a stopped refresh with the same inputs and parameters.

    Tables that stopped refreshes completed are kept if they were made from
    the same; everything else is rebuilt in layer order; then all fifteen
    tables are committed together.  With no stopped run this is a full refresh.
    """
    refresh = Refresh(spark, feeds_dir, root, as_of, load_ts, fmt)
    log = sorted(refresh.store.log(), key=lambda r: r["seq"])
    committed = {r["path"] for r in log if r["kind"] == "commit"}
    return refresh.finish({r["table"]: r for r in log if r["path"] not in committed})


def refresh_gold(spark: SparkSession, feeds_dir: str, root: str | None = None,
                 as_of=None, load_ts=None, fmt: str = "parquet") -> DataFrame:
    """Rebuild and republish both dimensions and the fact together.

    Committed bronze and silver tables are used as they are if they were made
    from these feeds and parameters, else rebuilt and committed as well.
    """
    refresh = Refresh(spark, feeds_dir, root, as_of, load_ts, fmt)
    stored = {t: e for t, e in refresh.store.current().items() if t not in GOLD_TABLES}
    return refresh.finish(stored, GOLD_TABLES)


def refresh_changed(spark: SparkSession, feeds_dir: str, root: str | None = None,
                    as_of=None, load_ts=None, fmt: str = "parquet") -> DataFrame:
    """Rebuild the tables whose feeds, sources, rules or parameters changed.

    Returns ``(table_name, rebuilt, row_count)``.  A faulty feed stops only the
    tables that depend on it: the others are committed, then its error is raised.
    """
    refresh = Refresh(spark, feeds_dir, root, as_of, load_ts, fmt)
    errors = refresh.build(refresh.store.current())
    refresh.commit()
    if errors:
        raise errors[0]
    rows = [(t, t in refresh.rebuilt, int(refresh.entries[t]["rows"])) for t in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, rebuilt boolean, row_count bigint")


def ensure_warehouse(spark: SparkSession, feeds_dir: str, root: str | None = None, as_of=None,
                     load_ts=None, fmt: str = "parquet", tables: Iterable[str] = TABLE_ORDER) -> TableStore:
    """The store with the named tables up to date; only they and their sources are looked at."""
    refresh = Refresh(spark, feeds_dir, root, as_of, load_ts, fmt)
    errors = refresh.build(refresh.store.current(), tables)
    if errors:
        raise errors[0]
    refresh.commit()
    return refresh.store
