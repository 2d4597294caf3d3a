"""Hourly forecasts from each series' own level and a daily course that all share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import staged


def forecast_hours(readings: DataFrame, key: str, value: str, as_of: str, hours: int) -> DataFrame:
    """``predicted`` per series (``key``) and hour from ``as_of`` on, learned from readings (``event_ts``) before it.

    A series' level is drawn towards the mean of all, the more so the fewer
    readings it has and the less series differ from each other (their variance
    within and between series decides).  Only series with readings get a
    forecast, and none leaves the range of earlier values.
    """
    start = F.to_timestamp(F.lit(as_of))
    # At most 24 rows for each series; everything else is learned from these.
    cells = staged(readings.where((F.col("event_ts") < start) & F.col(value).isNotNull()).groupBy(key, F.hour("event_ts").alias("hour")).agg(
        F.count("*").alias("n"), F.sum(value).alias("total"), F.sum(F.col(value) * F.col(value)).alias("squares"),
        F.min(value).alias("low"), F.max(value).alias("high")), "hours-of-day")
    every = cells.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
                                   F.min("low").alias("low"), F.max("high").alias("high")).agg(
        F.count("*").alias("series"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.sum(F.col("total") * F.col("total") / F.col("n")).alias("explained"), F.sum(F.col("n") * F.col("n")).alias("n_squared"),
        F.min("low").alias("low"), F.max("high").alias("high")).first()
    n, series = every["n"] or 0, every["series"]
    mean = every["total"] / n if n else 0.0
    within = (every["squares"] - every["explained"]) / (n - series) if n > series else 0.0
    spread = n - every["n_squared"] / n if n else 0.0
    between = (every["explained"] - n * mean * mean - (series - 1) * within) / spread if spread > 0 else 0.0

    course = cells.groupBy("hour").agg((F.sum("total") / F.sum("n") - mean).alias("course"))
    rest = F.sum(F.col("total") - F.col("n") * (F.col("course") + mean))
    level = rest / (F.sum("n") + within / between) if between > 0 else F.lit(0.0)
    levels = cells.join(course, "hour").groupBy(key).agg(level.alias("level"))
    ahead = levels.withColumn("hour_ts", F.explode(F.sequence(start, start + F.make_dt_interval(hours=F.lit(hours - 1)), F.expr("interval 1 hour"))))
    guess = F.lit(mean) + F.col("level") + F.coalesce("course", F.lit(0.0))
    bounded = F.greatest(F.least(F.round(guess, 6), F.lit(every["high"])), F.lit(every["low"]))
    return ahead.withColumn("hour", F.hour("hour_ts")).join(course, "hour", "left").select(key, "hour_ts", bounded.cast("double").alias("predicted"))
