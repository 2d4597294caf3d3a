"""Operational reports over the landed and cleaned tables.

All reports are grouped aggregates, so Spark combines partial results per task
before shuffling and no group is ever gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.feeds import FEEDS
from aerolake.operators import clean
from aerolake.plans import frames
from aerolake.session import tune, work_root
from aerolake.sources import tables

AS_OF = "2026-03-31T00:00:00Z"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of each landed feed and each cleaned table."""
    parts = []
    for feed, spec in FEEDS.items():
        parts.append(frames.bronze(spark, source_dir, feed).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(spec.bronze_table).alias("table_name"), "row_count"))
    for feed, spec in FEEDS.items():
        parts.append(frames.silver(spark, source_dir, feed).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(spec.silver_table).alias("table_name"), "row_count"))
    return _union(parts)


def duplicate_readings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats and repeated (lat, lon, event_ts) keys per landed feed."""
    parts = []
    for feed, spec in FEEDS.items():
        raw = frames.bronze(spark, source_dir, feed)
        # Distinct rows with their multiplicity (nulls compare equal when grouping).
        row_stats = raw.groupBy(*raw.columns).count().agg(
            F.sum("count").alias("bronze_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        keyed = clean.filter_required_keys(clean.with_site_and_time(clean.cast_to_spec(raw, spec), spec))
        key_stats = keyed.groupBy(*clean.KEY).count().agg(
            F.sum("count").alias("keyed_rows"), F.count(F.lit(1)).alias("distinct_keys"))
        stats = row_stats.withColumn("feed", F.lit(feed)).join(key_stats.withColumn("feed", F.lit(feed)), "feed")
        parts.append(stats.select(
            "feed", F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
            (F.col("bronze_rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
            F.coalesce(F.col("keyed_rows"), F.lit(0)).cast("bigint").alias("keyed_rows"),
            F.coalesce(F.col("keyed_rows") - F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("repeated_keys"),
        ))
    return _union(parts)


def rejected_rows(spark: SparkSession, source_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(rejected rows of all feeds with a reason, accepted rows per feed)."""
    rejected, accepted = [], {}
    for feed, spec in FEEDS.items():
        parsed = clean.with_site_and_time(clean.cast_to_spec(frames.bronze(spark, source_dir, feed), spec), spec)
        flagged = parsed.withColumn("reason", clean.reject_reason(spec))
        accepted[feed] = flagged.where(F.col("reason").isNull()).drop("reason")
        rejected.append(flagged.where(F.col("reason").isNotNull()).select(
            F.lit(feed).alias("feed"), "reason", "location", F.col(spec.time_field).alias("time_text")))
    return _union(rejected), accepted


def quarantine_bad_readings(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split landed rows into accepted rows and a quarantine table with a reason.

    Accepted rows are written per feed for the cleaning step; rejected rows go
    to the quarantine table, which is returned read back.
    """
    tune(spark)
    root = out_dir or work_root(spark, "quarantine")
    bad, good = rejected_rows(spark, source_dir)
    for feed, df in good.items():
        df.write.mode("overwrite").parquet(f"{root}/accepted/{feed}")
    bad.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("feed").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("feed", "reason", "location", "time_text")


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per feed and reason, with their share of the feed's rows."""
    bad, _ = rejected_rows(spark, source_dir)
    counts = bad.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    totals = _union([
        frames.bronze(spark, source_dir, feed).agg(F.count(F.lit(1)).alias("total")).select(
            F.lit(feed).alias("feed"), "total")
        for feed in FEEDS
    ])
    return counts.join(totals, "feed").select(
        "feed", "reason", "rejected",
        F.try_divide(F.col("rejected").cast("double"), F.col("total").cast("double")).alias("share"))


def feed_freshness(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per feed and site: readings, first and last event time, hours since the last."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    parts = []
    for feed in FEEDS:
        s = frames.silver(spark, source_dir, feed)
        parts.append(s.groupBy("lat", "lon").agg(
            F.count(F.lit(1)).alias("readings"), F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        ).select(F.lit(feed).alias("feed"), "*"))
    out = _union(parts)
    hours = (F.unix_micros(as_of_ts) - F.unix_micros("last_event_ts")).cast("double") / F.lit(3_600_000_000.0)
    return out.withColumn("hours_since_last", hours)


def hourly_congestion_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Congestion by site and hour of day from the cleaned traffic table."""
    traffic = frames.silver(spark, source_dir, "traffic")
    flag = F.col("is_congested")
    return traffic.groupBy("lat", "lon", "event_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("congestion_index").alias("mean_congestion_index"),
        F.try_divide(F.count(F.when(flag, 1)).cast("double"), F.count(flag).cast("double")).alias(
            "congested_share"),
        F.avg("delay_seconds").alias("mean_delay_seconds"),
    )


def daily_air_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily air-quality summary per site from the cleaned air table."""
    air = frames.silver(spark, source_dir, "air")
    return air.groupBy("lat", "lon", "event_date").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("max_aqi"),
        F.avg("pm25").alias("mean_pm25"), F.avg("pm10").alias("mean_pm10"),
    )


def gold_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date: cleaned weather rows, gold rows, labelled gold rows and shares."""
    weather = frames.silver(spark, source_dir, "weather").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("weather_rows"))
    gold = frames.gold(spark, source_dir).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.count("label_aqi").alias("labelled_rows"))
    j = weather.join(gold, "event_date", "left").fillna(0, ["gold_rows", "labelled_rows"])
    return j.select(
        "event_date", "weather_rows", "gold_rows", "labelled_rows",
        F.try_divide(F.col("gold_rows").cast("double"), F.col("weather_rows").cast("double")).alias("match_share"),
        F.when(F.col("gold_rows") > 0,
               F.try_divide(F.col("labelled_rows").cast("double"), F.col("gold_rows").cast("double"))).alias(
            "label_share"),
    )





def daily_weather_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and date: readings, temperature range and mean, mean humidity, strongest wind."""
    weather = frames.silver(spark, source_dir, "weather")
    return weather.groupBy("lat", "lon", "event_date").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("mean_temperature"),
        F.avg("humidity").alias("mean_humidity"), F.max("wind_speed").alias("max_wind_speed"),
    )


def congestion_hotspots(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per site: observed hours, hours whose congested share reaches the threshold, and their share.

    Two grouped aggregates: per (site, date, hour), then per site; both
    combine partial results before shuffling.
    """
    traffic = frames.silver(spark, source_dir, "traffic")
    hourly = traffic.groupBy("lat", "lon", "event_date", "event_hour").agg(
        F.try_divide(F.count(F.when(F.col("is_congested"), 1)).cast("double"),
                     F.count("is_congested").cast("double")).alias("share"))
    return hourly.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.count(F.when(F.col("share") >= threshold, 1)).alias("congested_hours"),
    ).withColumn("hotspot_share", F.col("congested_hours").cast("double") / F.col("hours_observed").cast("double"))
