"""Publishing the warehouse as tables of a named database.

Silver tables are declared with fixed columns over the folders that a refresh
committed; publishing again points them at the folders of the newer refresh.
The gold tables are views.  Their rows lie in tables with one partition for each
published refresh, and all three views show the partition that one further
table names.  Pointing that table at another name is a single change, so
dimensions and fact always switch together.  No rows are copied, and a running
query keeps its files.  With a persistent metastore later sessions find the
tables by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.plans.warehouse import GOLD_TABLES, SQL_VIEWS
from cairn.sources.store import TableStore, new_run_id, require_schema

PUBLISHED = {name: table for name, table in SQL_VIEWS.items() if not name.startswith("bronze_")}
#: Database of what the gold views read, next to the published one.
REFRESHES = "{}_refreshes"


def _columns(store: TableStore, table: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in store.schemas[table].fields)


def _point(spark: SparkSession, table: str, columns: str, path: str) -> None:
    """Let a table show the files of a folder."""
    place = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{place}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
    spark.catalog.refreshTable(table)


def _add_gold(spark: SparkSession, store: TableStore, database: str, name: str, refresh: str) -> None:
    """Add the current version of a gold table, which its view doesn't show yet."""
    table, inner = PUBLISHED[name], REFRESHES.format(database)
    base, path = (p.replace("'", "\\'") for p in (f"{store.root}/published/{inner}/{name}", store.current()[table]["path"]))
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{inner}`.`{name}` ({_columns(store, table)}, refresh string) "
              f"USING parquet PARTITIONED BY (refresh) LOCATION '{base}'")
    spark.sql(f"ALTER TABLE `{inner}`.`{name}` ADD PARTITION (refresh = '{refresh}') LOCATION '{path}'")
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        columns = ", ".join(f"`{c}`" for c in store.schemas[table].names)
        spark.sql(f"CREATE VIEW `{database}`.`{name}` AS SELECT {columns} FROM `{inner}`.`{name}` "
                  f"WHERE refresh = (SELECT max(refresh) FROM `{inner}`.shown)")


def publish(spark: SparkSession, store: TableStore, database: str = "warehouse") -> DataFrame:
    """Publish the silver and gold tables; returns their columns as the database reports them.

    Columns of the result: table_name, position, column_name, data_type and
    row_count.  Nothing is changed if a table's columns differ from its
    declaration or from those of the table that the database already has.
    The gold tables are switched last, all at once.
    """
    current, inner, refresh = store.current(), REFRESHES.format(database), new_run_id()
    for name in (database, inner):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    for name, table in PUBLISHED.items():
        require_schema(spark.read.parquet(current[table]["path"]), store.schemas[table], name)
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            require_schema(spark.table(f"`{database}`.`{name}`"), store.schemas[table], name)
    shown = f"{store.root}/published/{inner}/shown/{refresh}"
    name_of = spark.range(1).selectExpr(f"'{refresh}' AS refresh")
    name_of.write.parquet(shown)
    if not spark.catalog.tableExists(f"`{inner}`.shown"):       # the first time, views are empty until all are there
        name_of.limit(0).write.parquet(f"{shown}-none")
        _point(spark, f"`{inner}`.shown", "refresh string", f"{shown}-none")
    for name, table in PUBLISHED.items():
        if table in GOLD_TABLES:
            _add_gold(spark, store, database, name, refresh)
        else:
            _point(spark, f"`{database}`.`{name}`", _columns(store, table), current[table]["path"])
    _point(spark, f"`{inner}`.shown", "refresh string", shown)
    rows = [(name, i, field.name, field.dataType.simpleString(), int(current[table]["rows"]))
            for name, table in PUBLISHED.items()
            for i, field in enumerate(spark.table(f"`{database}`.`{name}`").schema, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, row_count bigint")
