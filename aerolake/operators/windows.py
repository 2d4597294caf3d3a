"""Row-based sequence features (lags, deltas, rolling means) that scale.

A window partitioned only by site sends every row of a site to one task, and a
window with no partition sends the whole table to one task.  Both break when
one site holds a large share of the data.  ``sequence_window`` computes the
same row-frame results while partitioning by (site, time chunk):

1. For every (site, chunk) the last ``history`` rows are taken (a per-group
   limit that Spark applies partially before the shuffle, so only a few rows
   per group move).
2. Over these tails, ordered per site, the ``history`` rows that precede each
   chunk are collected.  The tails table has at most ``history`` rows per
   (site, chunk), so its size depends on the time span, not the row count.
3. Those preceding rows are added to their chunk as context rows, the window
   runs per (site, chunk), and the context rows are dropped again.

Every row therefore sees exactly the rows it would see in one window over the
whole site (or the whole table, with no keys).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import checkpoint_dir

CTX = "_ctx"
CHUNK = "_chunk"


def sequence_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    history: int,
    features: Callable[[Window], dict[str, Column]],
    carry: Sequence[str],
    materialize: bool = True,
) -> DataFrame:
    """Add window features computed over each key's full ordered sequence.

    ``order`` must give a total order within a key and ``chunk`` must be
    non-decreasing along it (a time bucket of the first order column).
    ``features(w)`` returns the new columns given the row window ``w``; frames
    must reach back at most ``history`` rows.  ``carry`` lists the columns the
    features read, which are copied for context rows.

    The input is read twice (rows and tails), so by default it is checkpointed
    once to the shared checkpoint folder; otherwise its whole lineage (scans,
    joins) would run twice.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn(CHUNK, chunk)
    if materialize:
        checkpoint_dir(df.sparkSession)
        base = base.checkpoint(eager=True)
    part = [*keys, CHUNK]
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    payload = [c for c in dict.fromkeys([*order, *carry]) if c not in part]

    # 1. Last `history` rows of each (key, chunk).
    tails = (
        base.select(*part, *payload)
        .withColumn("_tail_rank", F.row_number().over(Window.partitionBy(*part).orderBy(*desc)))
        .where(F.col("_tail_rank") <= history)
        .drop("_tail_rank")
    )
    # 2. For the first tail row of each chunk, the `history` tail rows before it.
    by_key = Window.partitionBy(*keys).orderBy(*asc) if keys else Window.partitionBy(F.lit(0)).orderBy(*asc)
    row = F.struct(*[F.col(c) for c in payload])
    halo = (
        tails.select(
            *part,
            (F.coalesce(F.lag(CHUNK, 1).over(by_key) != F.col(CHUNK), F.lit(True))).alias("_first"),
            F.collect_list(row).over(by_key.rowsBetween(-history, -1)).alias("_before"),
        )
        .where(F.col("_first") & (F.size("_before") > 0))
        .select(*part, F.explode("_before").alias("_r"))
        .select(*part, *[F.col(f"_r.{c}").alias(c) for c in payload])
        .withColumn(CTX, F.lit(True))
    )
    # 3. Window per (key, chunk) with the context rows in front.
    rows = base.withColumn(CTX, F.lit(False))
    combined = rows.unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(*part).orderBy(*asc)
    out = combined.withColumns(features(w))
    return out.where(~F.col(CTX)).drop(CTX, CHUNK)


# Gold feature definitions --------------------------------------------------------

ROLLING = ["pm25", "pm10", "free_flow_speed", "free_flow_travel_time", "current_travel_time"]
CENTERED = {"temp_centered": "temperature", "humidity_centered": "humidity"}
FEATURE_INPUTS = ["label_aqi", *ROLLING, "temperature", "humidity"]
FEATURE_COLUMNS = [
    "aqi_lag_1", "aqi_lag_2", "aqi_delta_1", *[f"{c}_roll_mean_4" for c in ROLLING], *CENTERED.keys(),
]
FRAME = 4  # rows in a rolling frame, the current one included


def gold_window_features(w: Window) -> dict[str, Column]:
    """Lag, delta, rolling-mean and centred features over window ``w``."""
    frame = w.rowsBetween(-(FRAME - 1), 0)
    cols: dict[str, Column] = {
        "aqi_lag_1": F.lag("label_aqi", 1).over(w),
        "aqi_lag_2": F.lag("label_aqi", 2).over(w),
    }
    cols["aqi_delta_1"] = F.col("label_aqi") - F.lag("label_aqi", 1).over(w)
    for c in ROLLING:
        cols[f"{c}_roll_mean_4"] = F.avg(F.col(c)).over(frame)
    for name, src in CENTERED.items():
        cols[name] = F.col(src) - F.avg(F.col(src)).over(frame)
    return cols


def add_gold_features(df: DataFrame, keys: Sequence[str] = ("lat", "lon"),
                      order: Sequence[str] = ("event_ts",), chunk_seconds: int = 3600,
                      materialize: bool = True) -> DataFrame:
    """Gold lag/rolling features per key (or over all rows when ``keys`` is empty)."""
    chunk = F.floor(F.unix_seconds(F.col("event_ts")) / F.lit(chunk_seconds)).cast("bigint")
    return sequence_window(
        df, keys, order, chunk, history=FRAME - 1, features=gold_window_features,
        carry=[*keys, *FEATURE_INPUTS], materialize=materialize,
    )
