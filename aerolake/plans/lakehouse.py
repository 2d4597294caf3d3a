"""Daily batch jobs: bronze feeds to silver tables to the gold feature table.

Each job reads its inputs, writes its table as date-partitioned Parquet and
returns the table read back from storage, so downstream steps start from the
written files instead of re-running the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.feeds import AIR, FEEDS, GOLD_TABLE, TRAFFIC, UV, WEATHER, FeedSpec
from aerolake.functions import columns as C
from aerolake.operators import align, clean, windows
from aerolake.session import tune
from aerolake.sources import tables

GOLD_BASE = [
    "lat", "lon", "event_ts", "event_ts_sec", "label_aqi", "pm25", "pm10", "temperature", "humidity",
    "free_flow_speed", "free_flow_travel_time", "current_travel_time",
]
GOLD_COLUMNS = [
    "event_ts", "event_date", "event_ts_sec", "lat", "lon", "label_aqi", "pm25", "pm10", "temperature",
    "humidity", "free_flow_speed", "free_flow_travel_time", "current_travel_time",
    *windows.FEATURE_COLUMNS,
]


@dataclass(frozen=True)
class Lakehouse:
    """Folder layout of the silver and gold tables under one root."""

    root: str

    def silver(self, feed: str) -> str:
        return f"{self.root.rstrip('/')}/silver/{FEEDS[feed].silver_table}"

    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold/{GOLD_TABLE}"

    def staging(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{name}"


# --- silver -----------------------------------------------------------------------

def clean_feed(raw: DataFrame, spec: FeedSpec, parser: str = "lenient") -> DataFrame:
    """The silver rows of one feed, as a lazy DataFrame."""
    return clean.CLEANERS[spec.name](raw, parser=parser)


def build_silver(spark: SparkSession, bronze_root: str, house: Lakehouse, feed: str,
                 parser: str = "lenient") -> DataFrame:
    """Clean one bronze feed, overwrite its silver table and return it read back."""
    tune(spark)
    spec = FEEDS[feed]
    silver = clean_feed(tables.read_bronze(spark, bronze_root, spec), spec, parser)
    path = house.silver(feed)
    tables.write_partitioned(silver, path)
    return tables.read_partitioned(spark, path, silver.schema)


def build_all_silver(spark: SparkSession, bronze_root: str, house: Lakehouse,
                     parser: str = "lenient") -> dict[str, DataFrame]:
    return {feed: build_silver(spark, bronze_root, house, feed, parser) for feed in FEEDS}


def read_silver(spark: SparkSession, house: Lakehouse, feed: str) -> DataFrame:
    return spark.read.parquet(house.silver(feed))


# --- gold -------------------------------------------------------------------------

def gold_base(weather: DataFrame, traffic: DataFrame, air: DataFrame, tolerance_s: int = 120,
              air_match: str = "exact") -> DataFrame:
    """Weather readings aligned with traffic and per-second air quality.

    One row per weather reading that has a traffic reading at its site within
    ``tolerance_s``; the air group of the neighbouring second (``exact``) or
    the nearest second within one (``within``) is attached when present.
    """
    joined = align.join_weather_traffic(weather, traffic, tolerance_s)
    air_groups = align.air_per_second(air)
    with_air = align.attach_per_second(joined, air_groups, ["label_aqi", "pm25", "pm10"], "air_sec", air_match)
    return with_air.select(*GOLD_BASE)


def gold_features(weather: DataFrame, traffic: DataFrame, air: DataFrame, keys=("lat", "lon"),
                  order=("event_ts",), chunk_seconds: int = 3600, air_match: str = "exact",
                  stage_dir: str | None = None) -> DataFrame:
    """The gold feature rows: aligned readings plus per-site sequence features.

    ``keys=()`` with ``order=("event_ts_sec", "event_ts", "lat", "lon")`` gives
    one sequence over all sites instead of one per site.  The aligned rows are
    read twice by the sequence windows, so they are materialised once: written
    as Parquet to ``stage_dir`` when given, else checkpointed.
    """
    base = gold_base(weather, traffic, air, air_match=air_match)
    if stage_dir is not None:
        base.write.mode("overwrite").parquet(stage_dir)
        base = base.sparkSession.read.schema(base.schema).parquet(stage_dir)
    feats = windows.add_gold_features(base, keys=keys, order=order, chunk_seconds=chunk_seconds,
                                      materialize=stage_dir is None)
    return feats.withColumn("event_date", C.event_date("event_ts")).select(*GOLD_COLUMNS)


def gold_features_all_matches(weather: DataFrame, traffic: DataFrame, air: DataFrame, uv: DataFrame,
                              chunk_seconds: int = 3600) -> DataFrame:
    """Gold variant that keeps every neighbouring-second air and UV match.

    A weather reading can have an air group one second before and one after,
    and likewise for UV, so it yields up to four rows; the sequence features
    then run over all of them, ordered by time and the matched seconds.
    """
    joined = align.join_weather_traffic(weather, traffic)
    with_air = align.attach_all_per_second(joined, align.air_per_second(air), ["label_aqi", "pm25", "pm10"], "air_sec")
    both = align.attach_all_per_second(with_air, align.uv_per_second(uv), ["uv_index"], "uv_sec")
    base = both.select(*GOLD_BASE, "air_sec", "uv_sec", "uv_index")
    feats = windows.add_gold_features(
        base, keys=("lat", "lon"), order=("event_ts", "air_sec", "uv_sec"), chunk_seconds=chunk_seconds
    )
    return feats.withColumn("event_date", C.event_date("event_ts")).select(
        *GOLD_COLUMNS, "air_sec", "uv_sec", "uv_index"
    )


def build_gold(spark: SparkSession, house: Lakehouse, chunk_seconds: int = 3600) -> DataFrame:
    """Rebuild the gold table from the silver tables and return it read back."""
    tune(spark)
    gold = gold_features(
        read_silver(spark, house, "weather"), read_silver(spark, house, "traffic"),
        read_silver(spark, house, "air"), chunk_seconds=chunk_seconds, stage_dir=house.staging("gold_base"),
    )
    tables.write_partitioned(gold, house.gold())
    return tables.read_partitioned(spark, house.gold(), gold.schema)


def build_gold_incremental(spark: SparkSession, house: Lakehouse, start_date: str, end_date: str,
                           chunk_seconds: int = 3600) -> DataFrame:
    """Recompute gold for an inclusive date range and replace only those partitions.

    Only readings of the range are aligned (plus a day of traffic and air on
    each side for the time tolerances).  The sequence features need each
    site's preceding rows, which are taken from the gold table's earlier
    partitions: the last three rows per site before the range (a per-site
    limit applied before the shuffle).  A date of the range that has no rows any
    more loses its old ones.  Other date partitions are untouched.
    """
    tune(spark)
    start = F.lit(start_date).cast("date")
    end = F.lit(end_date).cast("date")
    weather = tables.filter_dates(read_silver(spark, house, "weather"), start_date, end_date)
    near = (F.col("event_date") >= F.date_sub(start, 1)) & (F.col("event_date") <= F.date_add(end, 1))
    traffic = read_silver(spark, house, "traffic").where(near)
    air = read_silver(spark, house, "air").where(near)
    base = gold_base(weather, traffic, air)
    stage = house.staging("gold_base_incremental")
    base.write.mode("overwrite").parquet(stage)
    base = spark.read.schema(base.schema).parquet(stage).withColumn("_prior", F.lit(False))
    earlier = spark.read.parquet(house.gold()).where(F.col("event_date") < start).select(*GOLD_BASE)
    prior = latest_rows_per_site(earlier, windows.FRAME - 1).withColumn("_prior", F.lit(True))
    rows = base.unionByName(prior)
    feats = windows.add_gold_features(rows, chunk_seconds=chunk_seconds, materialize=False)
    gold = feats.where(~F.col("_prior")).withColumn("event_date", C.event_date("event_ts")).select(*GOLD_COLUMNS)
    held = tables.filter_dates(spark.read.parquet(house.gold()), start_date, end_date).select("event_date").distinct()
    dates = base.select(C.event_date("event_ts").alias("event_date"))
    emptied = [r.event_date for r in held.join(dates, "event_date", "left_anti").collect()]
    tables.write_partitioned(gold, house.gold(), replace="touched")
    tables.clear_dates(spark, house.gold(), gold.schema, emptied)
    written = tables.read_partitioned(spark, house.gold(), gold.schema)
    return tables.filter_dates(written, start_date, end_date)


def latest_rows_per_site(df: DataFrame, n: int) -> DataFrame:
    """The n newest rows of each site."""
    from pyspark.sql import Window

    w = Window.partitionBy("lat", "lon").orderBy(F.col("event_ts").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def build_lakehouse(spark: SparkSession, bronze_root: str, house: Lakehouse) -> dict[str, DataFrame]:
    """Rebuild the four silver tables, then gold."""
    out = build_all_silver(spark, bronze_root, house)
    out["gold"] = build_gold(spark, house)
    return out
