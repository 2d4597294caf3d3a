"""Spells of high values in a sequence of readings per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def high_spells(readings: DataFrame, keys: Sequence[str], value: str, threshold: float, max_gap_s: int,
                chunk_seconds: int = 86_400) -> DataFrame:
    """Runs of successive readings that reach the threshold, none more than ``max_gap_s`` after the one before.

    ``readings`` has one row per key and ``event_ts``.  Returns the keys,
    ``started_at``, ``ended_at``, ``readings``, ``peak`` and ``ending``: cleared
    by a reading below the threshold, silent if the next reading came too late,
    open if there is none.

    Readings are taken in chunks of time, and what a chunk needs of others is
    carried over from a table with one row per key and chunk, so that a site
    with very many readings is never in one task.
    """
    chunk = [*keys, CHUNK]
    rows = readings.select(*keys, "event_ts", value, (F.col(value) >= threshold).alias("high"),
                           F.floor(F.unix_seconds("event_ts") / chunk_seconds).alias(CHUNK))
    edge = F.struct("event_ts", "high")
    inside, across = Window.partitionBy(*chunk).orderBy("event_ts"), Window.partitionBy(*keys).orderBy(CHUNK)
    edges = rows.groupBy(*chunk).agg(F.min_by(edge, "event_ts").alias("first"), F.max_by(edge, "event_ts").alias("last")).select(
        *chunk, F.lag("last").over(across).alias("before"), F.lead("first").over(across).alias("after"))
    rows = rows.join(edges, chunk).withColumns({
        "before": F.coalesce(F.lag(edge).over(inside), "before"), "after": F.coalesce(F.lead(edge).over(inside), "after")})

    def near(earlier: str, later: str) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier) <= max_gap_s * 1_000_000

    goes_on = F.coalesce(F.col("before.high") & near("before.event_ts", "event_ts"), F.lit(False))
    high = rows.where("high").select(
        *chunk, "event_ts", value, F.when(~goes_on, F.col("event_ts")).alias("start"),
        F.when(F.col("after").isNull(), "open").when(near("event_ts", "after.event_ts"), "cleared").otherwise("silent").alias("ending"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = high.groupBy(*chunk).agg(F.max("start").alias("start")).select(*chunk, F.max("start").over(earlier).alias("carried"))
    started = F.coalesce(F.max("start").over(inside.rowsBetween(Window.unboundedPreceding, 0)), "carried")
    return high.join(carried, chunk).withColumn("started_at", started).groupBy(*keys, "started_at").agg(
        F.max("event_ts").alias("ended_at"), F.count("*").alias("readings"), F.max(value).alias("peak"),
        F.max_by("ending", "event_ts").alias("ending"))
