"""Aligning feeds by site and time.

Every alignment is site equality plus a time condition.  Spark has no range
join, and a plain join on the site alone would pair every reading of a busy
site with every other one.  The time-band join below adds a time bucket to
the join key instead, so each task only sees readings that can match, and a
site that holds a large share of the rows is spread over many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import columns as C

SITE = ["lat", "lon"]


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_us: str, right_us: str,
              tolerance_us: int, how: str = "inner") -> DataFrame:
    """Join rows with equal keys whose microsecond times differ by at most the tolerance.

    Times are cut into buckets twice the tolerance wide.  A left row lives in
    one bucket; a right row is copied into the (at most two) buckets its
    tolerance interval touches.  The equi-join on (keys, bucket) then sees
    every candidate pair exactly once and the residual condition keeps the
    exact band.  The result carries ``_bucket`` (the left row's bucket), so a
    following per-left-row window or aggregate over (keys, _bucket, ...) needs
    no further shuffle.
    """
    width = 2 * tolerance_us
    l = left.withColumn("_bucket", F.floor(F.col(left_us) / F.lit(width)).cast("bigint"))
    lo = F.floor((F.col(right_us) - F.lit(tolerance_us)) / F.lit(width)).cast("bigint")
    hi = F.floor((F.col(right_us) + F.lit(tolerance_us)) / F.lit(width)).cast("bigint")
    r = right.withColumn("_bucket", F.explode(F.array_distinct(F.array(lo, hi))))
    cond = [l[k] == r[k] for k in keys] + [l["_bucket"] == r["_bucket"]]
    band = F.abs(r[right_us] - l[left_us]) <= F.lit(tolerance_us)
    joined = l.join(r, on=[*cond, band], how=how)
    # Keep one copy of the key columns, taken from the left side.
    out_cols = [l[c] for c in l.columns] + [r[c] for c in r.columns if c not in set(keys) | {"_bucket"}]
    return joined.select(*out_cols)


def join_weather_traffic(weather: DataFrame, traffic: DataFrame, tolerance_s: int = 120) -> DataFrame:
    """Pair each weather reading with the nearest traffic reading at its site.

    Candidates lie within ``tolerance_s`` seconds, inclusive, to the
    microsecond.  The nearest wins, then the earlier, then the first by the
    remaining traffic columns (nulls last).  Weather rows without a candidate
    are dropped.  Travel times are the un-imputed values.
    """
    w = weather.select(
        "lat", "lon", "event_ts", "temperature", "humidity",
        F.col("data_provider").alias("weather_provider"),
        F.unix_micros("event_ts").alias("_w_us"),
    )
    t = traffic.select(
        "lat", "lon",
        F.col("event_ts").alias("traffic_event_ts"),
        "free_flow_speed", "current_travel_time", "free_flow_travel_time",
        F.col("data_provider").alias("traffic_provider"),
        F.unix_micros("event_ts").alias("_t_us"),
    )
    j = band_join(w, t, SITE, "_w_us", "_t_us", tolerance_s * 1_000_000)
    order = [
        F.abs(F.col("_t_us") - F.col("_w_us")).asc(), F.col("_t_us").asc(),
        *[F.col(c).asc_nulls_last() for c in
          ("free_flow_speed", "current_travel_time", "free_flow_travel_time", "traffic_provider")],
    ]
    rank = Window.partitionBy("lat", "lon", "_bucket", "event_ts").orderBy(*order)
    best = j.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") == 1)
    return best.select(
        "lat", "lon", "event_ts", C.epoch_seconds("event_ts").alias("event_ts_sec"),
        "temperature", "humidity", "weather_provider", "traffic_event_ts", "free_flow_speed",
        F.col("current_travel_time").cast("bigint").alias("current_travel_time"),
        F.col("free_flow_travel_time").cast("bigint").alias("free_flow_travel_time"),
        "traffic_provider",
    )


def per_second(df: DataFrame, means: dict[str, str], provider_alias: str) -> DataFrame:
    """One row per (lat, lon, epoch second): row count, means and first provider.

    A grouped aggregate with map-side partial aggregation; the key includes the
    second, so even the busiest site spreads over many groups.
    """
    keyed = df.withColumn("event_ts_sec", C.epoch_seconds("event_ts"))
    first = F.min(F.struct(
        F.col("event_ts").alias("t"), F.col("data_provider").isNull().alias("n"), F.col("data_provider").alias("p")
    ))
    out = keyed.groupBy("lat", "lon", "event_ts_sec").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(src).alias(dst) for dst, src in means.items()],
        first.alias("_first"),
    )
    return out.select(
        "lat", "lon", "event_ts_sec", "readings", *means.keys(), F.col("_first.p").alias(provider_alias)
    )


AIR_MEANS = {"label_aqi": "aqi", "pm25": "pm25", "pm10": "pm10", "no2": "no2", "so2": "so2", "o3": "o3",
             "co": "co", "nh3": "nh3"}


def air_per_second(air: DataFrame) -> DataFrame:
    return per_second(air, AIR_MEANS, "air_provider")


def uv_per_second(uv: DataFrame) -> DataFrame:
    return per_second(uv, {"uv_index": "uv_index"}, "uv_provider")


def attach_per_second(rows: DataFrame, groups: DataFrame, columns: Sequence[str], sec_alias: str,
                      match: str = "exact") -> DataFrame:
    """Left-attach one per-second group to each row by site and second.

    ``match="exact"`` accepts only the group one second before the row, else
    the one a second after; a group in the same second never matches.
    ``match="within"`` accepts a difference of at most one second, nearest
    first, then earlier.  Each group is copied to the row seconds it may serve
    so that the attachment is a plain equi-join; the best candidate per row is
    then picked without another shuffle.
    """
    if match == "exact":
        offsets = [(1, 0), (-1, 1)]           # (row second - group second, priority)
    elif match == "within":
        offsets = [(0, 0), (1, 1), (-1, 2)]
    else:
        raise ValueError(f"unknown match rule {match!r}")
    options = F.array(*[
        F.struct(F.lit(off).alias("off"), F.lit(prio).alias("prio")) for off, prio in offsets
    ])
    g = groups.select(
        F.col("lat").alias("_g_lat"), F.col("lon").alias("_g_lon"),
        F.col("event_ts_sec").alias(sec_alias), *columns, F.explode(options).alias("_o"),
    ).select("*", (F.col(sec_alias) + F.col("_o.off")).alias("_target"), F.col("_o.prio").alias("_prio")).drop("_o")
    j = rows.join(
        g,
        (rows["lat"] == g["_g_lat"]) & (rows["lon"] == g["_g_lon"]) & (rows["event_ts_sec"] == g["_target"]),
        "left",
    )
    rank = Window.partitionBy("lat", "lon", "event_ts_sec", "event_ts").orderBy(F.col("_prio").asc_nulls_last())
    best = j.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") == 1)
    return best.drop("_rn", "_g_lat", "_g_lon", "_target", "_prio")


def attach_all_per_second(rows: DataFrame, groups: DataFrame, columns: Sequence[str], sec_alias: str,
                          offsets: Sequence[int] = (1, -1)) -> DataFrame:
    """Left-attach every per-second group whose second is the row's minus an offset.

    Keeps all matches (a row can multiply), and one row of nulls when none
    matches.  Groups are copied to each target second so the join is an
    equi-join on (site, second).
    """
    g = groups.select(
        F.col("lat").alias("_g_lat"), F.col("lon").alias("_g_lon"),
        F.col("event_ts_sec").alias(sec_alias), *columns,
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_off"),
    ).withColumn("_target", F.col(sec_alias) + F.col("_off"))
    j = rows.join(
        g,
        (rows["lat"] == g["_g_lat"]) & (rows["lon"] == g["_g_lon"]) & (rows["event_ts_sec"] == g["_target"]),
        "left",
    )
    return j.drop("_g_lat", "_g_lon", "_target", "_off")
