"""Registering lakehouse folders as SQL tables.

Tables are external Parquet tables over the job's folders, with columns and
types taken from the data (never from hand-written DDL) and ``event_date`` as
the partition column.  Registration is idempotent: a table that already
points at the folder is kept, one that points elsewhere is re-created (the
data of an external table is never touched), and partitions are recovered
from the folder so new dates become visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolake.feeds import FEEDS, GOLD_DATABASE, GOLD_TABLE, SILVER_DATABASE

COLUMN_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("is_partition", T.BooleanType()),
])


def _ddl_columns(schema: T.StructType, partition_col: str) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition_col]
    part = schema[partition_col]
    cols.append(f"`{partition_col}` {part.dataType.simpleString()}")
    return ", ".join(cols)


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and _plain(a) == _plain(b)


def register_table(spark: SparkSession, name: str, path: str, partition_col: str = "event_date") -> None:
    """Create ``name`` over a date-partitioned Parquet folder if needed, then recover partitions."""
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name) and not _same_path(_location(spark, name), path):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema, partition_col)}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {name}")


def lakehouse_tables(house) -> dict[str, str]:
    """Registered name -> folder for the four silver tables and gold."""
    names = {f"{SILVER_DATABASE}.{spec.silver_table}": house.silver(feed) for feed, spec in FEEDS.items()}
    names[f"{GOLD_DATABASE}.{GOLD_TABLE}"] = house.gold()
    return names


def register_lakehouse(spark: SparkSession, house) -> dict[str, str]:
    tables = lakehouse_tables(house)
    for name, path in tables.items():
        register_table(spark, name, path)
    return tables


def describe_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """Columns of registered tables as the catalog reports them."""
    rows = []
    for name in names:
        for col in spark.catalog.listColumns(name):
            rows.append((name, col.name, col.dataType, bool(col.isPartition)))
    return spark.createDataFrame(rows, COLUMN_SCHEMA)
