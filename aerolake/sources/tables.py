"""Readers and writers for landed feeds and lakehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.feeds import FeedSpec

# Spark's built-in Avro file format, addressed by class name so that it works
# whether or not the short name "avro" is registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet" if not name.endswith(".parquet") else f"{root.rstrip('/')}/{name}"


def read_bronze(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Read a landed feed table with its record schema (Parquet)."""
    return spark.read.schema(spec.schema).parquet(table_path(root, spec.bronze_table))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines; the schema is inferred when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_avro(spark: SparkSession, path: str, schema: T.StructType | None = None,
              ignore_corrupt: bool = False) -> DataFrame:
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    return reader.load(path)


def scan_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV with every column as a string; empty fields read as null."""
    return spark.read.option("header", str(header).lower()).option("inferSchema", "false").csv(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_parquet_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder with the union of all file schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "event_date",
                      replace: str = "all", max_records_per_file: int | None = None) -> None:
    """Write a table partitioned by date.

    ``replace="all"`` rewrites the whole table; ``replace="touched"`` replaces
    only the partitions present in ``df`` and leaves the others as they are.
    Rows are rebalanced by the partition column, which adaptive execution
    splits when one date is much larger than the others, so no single task
    writes a whole crowded day.
    """
    mode = "static" if replace == "all" else "dynamic"
    writer = (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_col)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def clear_dates(spark: SparkSession, path: str, schema: T.StructType, dates: Sequence[object],
                partition_col: str = "event_date") -> None:
    """Leave the given date partitions of a table without rows; other partitions stay as they are."""
    none = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition_col]))
    for date in dates:
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{partition_col}={date}")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Read a date-partitioned table back with a known schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


def filter_dates(df: DataFrame, start_date: str | None, end_date: str | None,
                 column: str = "event_date") -> DataFrame:
    """Inclusive date range; applied on a partition column it prunes folders."""
    if start_date is not None:
        df = df.where(F.col(column) >= F.lit(start_date).cast("date"))
    if end_date is not None:
        df = df.where(F.col(column) <= F.lit(end_date).cast("date"))
    return df
