"""Named batch jobs.

Each job takes a session and the folder of landed tables (plus optional
parameters), runs on Spark and returns its result as a DataFrame.  Jobs that
maintain tables write them under a fresh folder in the cluster's shared
checkpoint location (or ``out_dir`` when given) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.feeds import FEEDS
from aerolake.functions import columns as C
from aerolake.operators import align, clean, latest, windows
from aerolake.plans import frames
from aerolake.plans import lakehouse as L
from aerolake.session import tune, work_root
from aerolake.sources.history import path_exists
from aerolake.sources import tables


def _house(spark: SparkSession, out_dir: str | None, name: str) -> L.Lakehouse:
    return L.Lakehouse(out_dir or work_root(spark, name))


# --- silver and gold tables ----------------------------------------------------------

def silver_weather(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bronze weather into the weather_clean table."""
    return L.build_silver(spark, source_dir, _house(spark, out_dir, "silver-weather"), "weather")


def silver_traffic(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bronze traffic into traffic_clean with median imputation and congestion metrics."""
    return L.build_silver(spark, source_dir, _house(spark, out_dir, "silver-traffic"), "traffic")


def silver_air(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bronze air readings into air_quality_clean."""
    return L.build_silver(spark, source_dir, _house(spark, out_dir, "silver-air"), "air")


def silver_uv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bronze UV readings into uv_clean."""
    return L.build_silver(spark, source_dir, _house(spark, out_dir, "silver-uv"), "uv")


def gold_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the four silver tables, then the gold feature table; return gold."""
    house = _house(spark, out_dir, "gold")
    L.build_all_silver(spark, source_dir, house)
    return L.build_gold(spark, house)


def gold_features_incremental(spark: SparkSession, source_dir: str, start_date: str = "2026-03-10",
                              end_date: str = "2026-03-12", out_dir: str | None = None) -> DataFrame:
    """Rebuild gold for a date range only, replacing just those partitions.

    Silver is rebuilt from the landed tables (traffic medians need the whole
    history).  When ``out_dir`` holds no gold table yet, a full gold build runs
    first so that the partial rebuild has a table to update.
    """
    house = _house(spark, out_dir, "gold-incremental")
    L.build_all_silver(spark, source_dir, house)
    if not path_exists(spark, house.gold()):
        L.build_gold(spark, house)
    return L.build_gold_incremental(spark, house, start_date, end_date)


def gold_features_all_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold variant keeping every neighbouring-second air and UV match."""
    return L.gold_features_all_matches(
        frames.silver(spark, source_dir, "weather"), frames.silver(spark, source_dir, "traffic"),
        frames.silver(spark, source_dir, "air"), frames.silver(spark, source_dir, "uv"),
    )


def gold_features_global_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold with one feature sequence over all sites (event second, time, lat, lon)."""
    return frames.gold(spark, source_dir, keys=(), order=("event_ts_sec", "event_ts", "lat", "lon"))


def join_weather_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned weather reading with the nearest traffic reading within two minutes."""
    return frames.joined_weather_traffic(spark, source_dir)


def air_per_second(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned air readings averaged per site and epoch second."""
    return align.air_per_second(frames.silver(spark, source_dir, "air"))


def uv_per_second(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned UV readings averaged per site and epoch second."""
    return align.uv_per_second(frames.silver(spark, source_dir, "uv"))


def attach_uv_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """UV group of the second before each aligned row, else of the second after."""
    joined = frames.joined_weather_traffic(spark, source_dir)
    out = align.attach_per_second(joined, uv_per_second(spark, source_dir), ["uv_index", "uv_provider"],
                                  "uv_sec", "exact")
    return out.select("lat", "lon", "event_ts", "event_ts_sec", "uv_sec", "uv_index", "uv_provider")


def attach_air_within(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air group of the nearest second within one of each aligned row (same second allowed)."""
    joined = frames.joined_weather_traffic(spark, source_dir)
    out = align.attach_per_second(joined, air_per_second(spark, source_dir), ["label_aqi", "pm25", "pm10"],
                                  "air_sec", "within")
    return out.select("lat", "lon", "event_ts", "event_ts_sec", "air_sec", "label_aqi", "pm25", "pm10")


def sort_gold_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold base columns in event-time order (ties by lat, then lon)."""
    base = L.gold_base(frames.silver(spark, source_dir, "weather"), frames.silver(spark, source_dir, "traffic"),
                       frames.silver(spark, source_dir, "air"))
    return base.orderBy("event_ts", "lat", "lon")


# --- snapshots, previews and model inputs ----------------------------------------

def latest_gold_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest gold feature row of every site."""
    gold = frames.gold(spark, source_dir)
    return latest.latest_per_key(gold, ["lat", "lon"]).select(
        "lat", "lon", "event_ts", "event_ts_sec", "label_aqi", "aqi_lag_1", "aqi_delta_1", "pm25_roll_mean_4",
        "temp_centered",
    )


def latest_reading_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest cleaned weather reading of every site."""
    weather = frames.silver(spark, source_dir, "weather")
    return latest.latest_per_key(weather, ["lat", "lon"], tie_break=clean.WEATHER_SILVER)


def recent_readings_top5(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k newest cleaned air readings, newest first."""
    return latest.topk_recent(frames.silver(spark, source_dir, "air"), k)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first n gold rows, in scan order, for a quick look."""
    gold = frames.gold(spark, source_dir)
    return latest.preview_rows(
        gold.select("event_ts", "lat", "lon", "label_aqi", "temperature", "current_travel_time", "aqi_lag_1"), n
    )


def read_silver_date_range(spark: SparkSession, source_dir: str, start_date: str = "2026-03-10",
                           end_date: str = "2026-03-12", out_dir: str | None = None) -> DataFrame:
    """Cleaned traffic for an inclusive date range, reading only those partitions."""
    house = _house(spark, out_dir, "silver-range")
    L.build_silver(spark, source_dir, house, "traffic")
    df = tables.filter_dates(spark.read.parquet(house.silver("traffic")), start_date, end_date)
    return df.select("lat", "lon", "event_ts", "event_date", "current_travel_time_imputed",
                     "free_flow_travel_time_imputed", "congestion_index", "is_congested")


# --- column-level views ------------------------------------------------------------

def geo_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serving keys of every cleaned weather site: rounded geo key and row keys."""
    sites = frames.silver(spark, source_dir, "weather").select("lat", "lon").distinct()
    return sites.select(
        "lat", "lon", C.geo_key("lat", "lon").alias("geo_key"),
        C.row_key("lat", "lon", "weather").alias("weather_row_key"), C.row_key("lat", "lon").alias("gold_row_key"),
    )


def _bronze_union(spark: SparkSession, source_dir: str, column_of) -> DataFrame:
    parts = [frames.bronze(spark, source_dir, feed).select(F.col(column_of(spec)).alias("text"))
             for feed, spec in FEEDS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct site text of the landed feeds parsed into latitude and longitude."""
    texts = _bronze_union(spark, source_dir, lambda spec: "location").where(F.col("text").isNotNull()).distinct()
    lat, lon = C.parse_location("text")
    return texts.select(F.col("text").alias("location"), lat.alias("lat"), lon.alias("lon"))


def parse_reading_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct time text of the landed feeds under the strict, lenient and millisecond rules."""
    tune(spark)
    texts = _bronze_union(spark, source_dir, lambda spec: spec.time_field).where(F.col("text").isNotNull()).distinct()
    return texts.select(
        F.col("text").alias("time_text"), C.parse_ts_strict("text").alias("strict_ts"),
        C.parse_ts_lenient("text").alias("lenient_ts"), C.parse_ts_millis("text").alias("millis_ts"),
    )


def congestion_metrics_zeroed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Congestion on imputed times; an unusable free-flow time gives index 0 and not congested."""
    traffic = frames.silver(spark, source_dir, "traffic").select(
        "lat", "lon", "event_ts", "current_travel_time_imputed", "free_flow_travel_time_imputed")
    out = clean.congestion_metrics(traffic, "current_travel_time_imputed", "free_flow_travel_time_imputed", "zeroed")
    return out.select("lat", "lon", "event_ts", "delay_seconds", "congestion_index", "is_congested")


def congestion_metrics_guarded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Congestion on raw times; an unusable free-flow time gives a null index, never a null flag."""
    traffic = frames.silver(spark, source_dir, "traffic").select(
        "lat", "lon", "event_ts", "current_travel_time", "free_flow_travel_time")
    out = clean.congestion_metrics(traffic, "current_travel_time", "free_flow_travel_time", "guarded")
    return out.select("lat", "lon", "event_ts", "delay_seconds", "congestion_index", "is_congested")


def median_travel_time_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate lower-median travel times per site, the values used for imputation."""
    rows = clean.clean_traffic_rows(frames.bronze(spark, source_dir, "traffic"))
    m = clean.median_per_site(rows, ["current_travel_time", "free_flow_travel_time"])
    return m.select(
        "lat", "lon", "readings",
        F.col("current_travel_time_n").alias("current_n"),
        F.col("current_travel_time_median").cast("bigint").alias("current_median"),
        F.col("free_flow_travel_time_n").alias("free_flow_n"),
        F.col("free_flow_travel_time_median").cast("bigint").alias("free_flow_median"),
    )


def aqi_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled gold rows with the nine model features, nulls as 0.0."""
    from aerolake.ml import model

    gold = frames.gold(spark, source_dir)
    return model.training_rows(gold).select("lat", "lon", "event_ts", "label_aqi", *model.FEATURES)
