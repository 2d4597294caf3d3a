"""Bronze-to-silver cleaning operators.

Each operator is a ``DataFrame -> DataFrame`` function shared by the batch
jobs and the streaming jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.feeds import AIR, TRAFFIC, UV, WEATHER, FeedSpec
from aerolake.functions import columns as C

KEY = ["lat", "lon", "event_ts"]

# Plausible weather values; bounds are inclusive and nulls pass.
WEATHER_RANGES = {"temperature": (-40.0, 60.0), "humidity": (0.0, 100.0), "wind_speed": (0.0, None)}
# Traffic measures that must not be negative; nulls pass.
TRAFFIC_NON_NEGATIVE = ["free_flow_speed", "current_travel_time", "free_flow_travel_time"]
CONGESTION_THRESHOLD = 1.2


def cast_to_spec(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Select the feed's fields in record order, each cast to its record type.

    A value that does not convert becomes null instead of failing the job.
    """
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def with_site_and_time(df: DataFrame, spec: FeedSpec, parser: str = "lenient") -> DataFrame:
    """Add lat, lon, event_ts, event_date and event_hour parsed from the record."""
    lat, lon = C.parse_location("location")
    ts = C.PARSERS[parser](F.col(spec.time_field))
    return (
        df.withColumns({"lat": lat, "lon": lon, "event_ts": ts})
        .withColumns({"event_date": C.event_date("event_ts"), "event_hour": C.event_hour("event_ts")})
    )


def filter_required_keys(df: DataFrame) -> DataFrame:
    """Drop rows whose site or time did not parse."""
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("event_ts").isNotNull())


def weather_in_range() -> Column:
    cond = F.lit(True)
    for name, (lo, hi) in WEATHER_RANGES.items():
        c = F.col(name)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (c >= lo)
        if hi is not None:
            ok = ok & (c <= hi)
        cond = cond & (c.isNull() | ok)
    return cond


def traffic_in_range() -> Column:
    cond = F.lit(True)
    for name in TRAFFIC_NON_NEGATIVE:
        cond = cond & (F.col(name).isNull() | (F.col(name) >= 0))
    return cond


def range_condition(spec: FeedSpec) -> Column | None:
    """The plausibility test of a feed, or None when it has none."""
    if spec.name == WEATHER.name:
        return weather_in_range()
    if spec.name == TRAFFIC.name:
        return traffic_in_range()
    return None


def filter_ranges(df: DataFrame, spec: FeedSpec) -> DataFrame:
    cond = range_condition(spec)
    return df if cond is None else df.where(cond)


def reject_reason(spec: FeedSpec, check_ranges: bool = True) -> Column:
    """First failing check of a parsed bronze row, or null when it passes."""
    reason = F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_location")).when(
        F.col("event_ts").isNull(), F.lit("bad_time")
    )
    cond = range_condition(spec) if check_ranges else None
    if cond is not None:
        reason = reason.when(~cond, F.lit("out_of_range"))
    return reason


def tie_break_order(columns: Sequence[str]) -> list[Column]:
    """Ascending order over the given columns with nulls last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def dedup_readings(df: DataFrame, order_columns: Sequence[str], keys: Sequence[str] = KEY) -> DataFrame:
    """Keep one row per key: the first when ordered by ``order_columns``.

    Exact repeats collapse.  ``row_number() == 1`` lets Spark insert a partial
    per-key limit before the shuffle, so repeated rows are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*tie_break_order(order_columns))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def median_per_site(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("lat", "lon"),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate lower median of each column per site.

    The result is an actual element of the group (rank error at most n /
    accuracy).  Computed as a grouped aggregate, so each task merges partial
    sketches and a crowded site never has to fit in one task.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}_n"))
        aggs.append(F.percentile_approx(c, 0.5, accuracy).alias(f"{c}_median"))
    return df.groupBy(*keys).agg(*aggs)


def impute_median(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("lat", "lon"),
                  accuracy: int = 10000) -> DataFrame:
    """Add ``<col>_imputed``: the value, else the site's approximate median."""
    medians = median_per_site(df, columns, keys, accuracy).select(
        *keys, *[F.col(f"{c}_median").alias(f"_{c}_median") for c in columns]
    )
    joined = df.join(medians, on=list(keys), how="left")
    out = joined.withColumns({
        f"{c}_imputed": F.coalesce(F.col(c), F.col(f"_{c}_median")).cast("bigint") for c in columns
    })
    return out.drop(*[f"_{c}_median" for c in columns])


def congestion_metrics(df: DataFrame, current: str, free_flow: str, policy: str = "null",
                       threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Add delay_seconds, congestion_index and is_congested.

    ``policy`` decides what an unusable free-flow time does:
    ``null``    zero or null divisor gives a null index and a null flag;
    ``zeroed``  divisor <= 0 or null gives index 0.0 and flag false;
    ``guarded`` divisor <= 0 or null gives a null index; the flag is never null.
    """
    c, f = F.col(current), F.col(free_flow)
    delay = (c - f).cast("bigint")
    ratio = c.cast("double") / f.cast("double")
    if policy == "null":
        index = F.when(f.isNotNull() & (f != 0), F.try_divide(c.cast("double"), f.cast("double")))
        flag = index > threshold
    elif policy == "zeroed":
        index = F.when(f.isNotNull() & (f > 0) & c.isNotNull(), ratio).otherwise(F.lit(0.0))
        flag = index > threshold
    elif policy == "guarded":
        index = F.when(f.isNotNull() & (f > 0) & c.isNotNull(), ratio)
        flag = F.coalesce(index > threshold, F.lit(False))
    else:
        raise ValueError(f"unknown congestion policy {policy!r}")
    return df.withColumns({"delay_seconds": delay, "congestion_index": index, "is_congested": flag})


def conform_air(df: DataFrame) -> DataFrame:
    """Silver air columns: aqi as double, pm25 copied from pm2_5, nh3 null."""
    return df.withColumns({
        "aqi": F.col("aqi").cast("double"),
        "pm25": F.col("pm2_5").cast("double"),
        "nh3": F.lit(None).cast("double"),
    })


# Silver column lists, in table order.
PARSED = ["lat", "lon", "event_ts", "event_date", "event_hour"]
WEATHER_SILVER = WEATHER.field_names + PARSED
TRAFFIC_SILVER = TRAFFIC.field_names + PARSED + [
    "current_travel_time_imputed", "free_flow_travel_time_imputed", "delay_seconds", "congestion_index",
    "is_congested",
]
AIR_SILVER = [c for c in AIR.field_names] + ["pm25", "nh3"] + PARSED
UV_SILVER = UV.field_names + PARSED


def clean_weather(raw: DataFrame, parser: str = "lenient", dedup: bool = True) -> DataFrame:
    df = with_site_and_time(cast_to_spec(raw, WEATHER), WEATHER, parser)
    df = filter_ranges(filter_required_keys(df), WEATHER)
    if dedup:
        df = dedup_readings(df, WEATHER.field_names)
    return df.select(*WEATHER_SILVER)


def clean_traffic_rows(raw: DataFrame, parser: str = "lenient", dedup: bool = True) -> DataFrame:
    """Traffic rows as silver keeps them: parsed, filtered, deduplicated, travel times as bigint."""
    df = cast_to_spec(raw, TRAFFIC).withColumns({
        "current_travel_time": F.col("current_travel_time").cast("bigint"),
        "free_flow_travel_time": F.col("free_flow_travel_time").cast("bigint"),
    })
    df = with_site_and_time(df, TRAFFIC, parser)
    df = filter_ranges(filter_required_keys(df), TRAFFIC)
    if dedup:
        df = dedup_readings(df, TRAFFIC.field_names)
    return df


def clean_traffic(raw: DataFrame, parser: str = "lenient") -> DataFrame:
    df = clean_traffic_rows(raw, parser)
    df = impute_median(df, ["current_travel_time", "free_flow_travel_time"])
    df = congestion_metrics(df, "current_travel_time_imputed", "free_flow_travel_time_imputed", "null")
    return df.select(*TRAFFIC_SILVER)


def clean_air(raw: DataFrame, parser: str = "lenient") -> DataFrame:
    df = with_site_and_time(cast_to_spec(raw, AIR), AIR, parser)
    df = conform_air(filter_required_keys(df))
    return df.select(*AIR_SILVER)


def clean_uv(raw: DataFrame, parser: str = "lenient") -> DataFrame:
    df = with_site_and_time(cast_to_spec(raw, UV), UV, parser)
    return filter_required_keys(df).select(*UV_SILVER)


CLEANERS = {"weather": clean_weather, "traffic": clean_traffic, "air": clean_air, "uv": clean_uv}
