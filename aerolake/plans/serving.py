"""Serving jobs: the latest-value store, latest documents, history and catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import columns as C
from aerolake.operators import clean
from aerolake.plans import frames
from aerolake.plans import lakehouse as L
from aerolake.session import staged, tune, work_root
from aerolake.sources import catalog, history, store, tables
from aerolake.sources.cell_log import CellLog

SILVER_TIE_BREAK = {
    "weather": clean.WEATHER_SILVER, "traffic": clean.TRAFFIC_SILVER, "air": clean.AIR_SILVER,
    "uv": clean.UV_SILVER,
}


def read_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed snapshot of the latest-value store cells."""
    return tables.read_table(spark, source_dir, "serving_cells")


def merge_into_store(spark: SparkSession, source_dir: str, newest: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Put the newest rows of some parts into the store under ``out_dir`` and return all its cells.

    A store without cells starts from the landed snapshot.  Only changed cells are written.
    """
    cells = CellLog(spark, f"{out_dir}/store")
    cells.load(read_store(spark, source_dir))
    for part, rows in newest.items():
        cells.apply(part, store.LAYOUTS[part].cells(rows))
    return cells.read()


def _newest_silver(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return store.newest_rows(frames.silver(spark, source_dir, feed), SILVER_TIE_BREAK[feed])


def upsert_latest_cells(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each site's newest cleaned air reading into the latest-value store."""
    tune(spark)
    return merge_into_store(spark, source_dir, {"air": _newest_silver(spark, source_dir, "air")}, out_dir or work_root(spark, "cells-air"))


def backfill_silver_latest_cells(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the newest cleaned reading per site of all four feeds into the store."""
    tune(spark)
    newest = {feed: _newest_silver(spark, source_dir, feed) for feed in store.SILVER_LAYOUTS}
    return merge_into_store(spark, source_dir, newest, out_dir or work_root(spark, "cells-silver"))


def upsert_gold_latest_cells(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the newest gold feature row per site into the gold latest-features cells."""
    tune(spark)
    gold = store.newest_rows(frames.gold(spark, source_dir))
    return merge_into_store(spark, source_dir, {"gold": gold}, out_dir or work_root(spark, "cells-gold"))


def read_serving_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest-value store snapshot decoded into typed values."""
    return store.decode_cells(read_store(spark, source_dir))


def audit_store(held: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
    """How the stored cells of each site and feed compare with its newest cleaned reading.

    ``status`` tells whether the stored event time is missing, stale, current or
    ahead, or that there is no reading to compare with (unmatched).
    ``cells_to_write`` counts the cells that a backfill would add or change.
    """
    held = held.where(F.col("store_table") == store.SILVER_STORE)
    newest = staged(reduce(DataFrame.unionByName, [
        store.SILVER_LAYOUTS[feed].cells(store.newest_rows(rows, SILVER_TIE_BREAK[feed])) for feed, rows in silver.items()]), "newest-cells")
    event_ts = F.when(F.col("qualifier") == "event_ts", C.bytes_to_long("cell_value"))
    # Three short lists with the same key, stacked and grouped once instead of joined.
    about = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        held.select("row_key", event_ts.alias("stored_ms")),
        newest.select("row_key", F.col("new_ms").alias("newest_ms")),
        store.changed_cells(held, newest).select("row_key", F.lit(1).alias("change")),
    ]).groupBy("row_key").agg(F.max("stored_ms").alias("stored"), F.max("newest_ms").alias("newest"), F.count("change").alias("cells_to_write"))
    stored, new = F.col("stored"), F.col("newest")
    status = (F.when(new.isNull(), "unmatched").when(stored.isNull(), "missing").when(stored < new, "stale")
              .when(stored == new, "current").otherwise("ahead"))
    return about.select("row_key", F.timestamp_millis(stored).alias("stored_event_ts"), F.timestamp_millis(new).alias("newest_event_ts"),
                        status.alias("status"), "cells_to_write")


def audit_serving_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sites whose values in the latest-value store are missing, outdated or wrong, by the cleaned tables."""
    tune(spark)
    return audit_store(read_store(spark, source_dir), {feed: frames.silver(spark, source_dir, feed) for feed in store.SILVER_LAYOUTS})


def document_rows(weather: DataFrame) -> DataFrame:
    """Cleaned weather readings shaped as latest documents keyed by the rounded site."""
    return weather.select(
        C.geo_key("lat", "lon").alias("key"), "lat", "lon", "event_ts", "temperature", "humidity", "wind_speed",
        "conditions", "data_provider",
    )


def expire_history(spark: SparkSession, source_dir: str, as_of: str = "2026-03-31T00:00:00Z",
                   ttl_seconds: int = 172800, out_dir: str | None = None) -> DataFrame:
    """Apply the 48-hour time-to-live to a history table of cleaned air readings.

    The cleaned air rows are written as the date-partitioned history table,
    registered, and the expiry rewrites only the partitions holding expired
    rows.  Returns the remaining rows.
    """
    tune(spark)
    root = out_dir or work_root(spark, "history")
    path = f"{root}/air_history"
    air = frames.silver(spark, source_dir, "air")
    tables.write_partitioned(air, path)
    name = f"history.air_history_{abs(hash(root)) % 10**8}"
    catalog.register_table(spark, name, path)
    history.expire_partitions(spark, name, as_of, ttl_seconds)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*clean.AIR_SILVER)


def register_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build silver and gold, register all five tables, and list their catalog columns."""
    house = L.Lakehouse(out_dir or work_root(spark, "lakehouse"))
    L.build_lakehouse(spark, source_dir, house)
    names = catalog.register_lakehouse(spark, house)
    catalog.register_lakehouse(spark, house)  # a second registration changes nothing
    return catalog.describe_columns(spark, list(names))


def refresh_lakehouse(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily entry point: rebuild silver and gold, register them, report rows and partitions per table."""
    house = L.Lakehouse(out_dir or work_root(spark, "lakehouse"))
    L.build_lakehouse(spark, source_dir, house)
    names = catalog.register_lakehouse(spark, house)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"),
                              F.countDistinct("event_date").alias("partition_count"))
        .select(F.lit(name).alias("table_name"), "row_count", "partition_count")
        for name in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
