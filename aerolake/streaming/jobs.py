"""Streaming jobs over the feed message log.

Every job takes a session, the log source (a Kafka configuration or a folder
of log files replayed in arrival order), and an output folder holding its
checkpoints and sinks.  Jobs run with an ``availableNow`` trigger by default
(drain what is there, then stop; rerunning resumes from the checkpoint) and
return the table they maintain, read back.  With another ``trigger``, such as
``{"processingTime": "30 seconds"}``, a job runs until its query is stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.feeds import AIR, FEEDS, TRAFFIC, UV, WEATHER, FeedSpec
from aerolake.functions import columns as C
from aerolake.ml import model as aqi_model
from aerolake.operators import clean, latest
from aerolake.session import tune
from aerolake.sources import history, store
from aerolake.sources.cell_log import CellLog
from aerolake.sources.history import make_folder
from aerolake.streaming import sinks, stateful
from aerolake.streaming.source import FEED_DELAY, feed_stream, landed_avro_stream, log_stream, with_geo_key

TEN_MINUTES_MS = 10 * 60 * 1000
TWO_HOURS_MS = 2 * 60 * 60 * 1000


@dataclass(frozen=True)
class LogSource:
    """Where the message log comes from."""

    path: str | None = None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    files_per_trigger: int = 1

    def read(self, spark: SparkSession, *feeds: FeedSpec) -> DataFrame:
        """The log as a stream; from Kafka only the topics of the given feeds are read (all without any)."""
        return log_stream(spark, self.path, self.fmt, self.options, self.files_per_trigger, [f.topic for f in feeds])


def _prepare(spark: SparkSession) -> None:
    tune(spark)
    # Small state per key; one shuffle partition per core is plenty for state stores.
    spark.conf.set("spark.sql.streaming.statefulOperator.checkCorrectness.enabled", "true")


# --- per-feed serving streams -----------------------------------------------------------

SERVING_COLUMNS = {
    "weather": ["temperature", "humidity", "wind_speed", "conditions", "data_provider"],
    "traffic": ["current_travel_time_imputed", "free_flow_travel_time_imputed", "free_flow_speed",
                "congestion_index", "delay_seconds", "is_congested", "road_closure", "data_provider"],
    "air": ["aqi", "pm25", "pm10", "no2", "so2", "o3", "co", "nh3", "data_provider"],
    "uv": ["uv_index", "data_provider"],
}


def serving_rows(cells: CellLog, feed: str) -> DataFrame:
    """The latest-value rows of one feed, decoded from the cell store."""
    rows = store.cells_to_rows(cells.read(feed), store.SILVER_LAYOUTS[feed])
    return rows.select("row_key", "event_ts_ms", *SERVING_COLUMNS[feed])


def traffic_imputed_stream(log: DataFrame) -> DataFrame:
    """Cleaned traffic with travel times imputed from each site's previous reading by event time.

    The rows lie behind the watermark, so only a sink may follow; a join would
    drop them as late.  ``ordered_traffic`` gives them to joins.
    """
    imputed = stateful.impute_last_value(feed_stream(log, TRAFFIC), in_order=True)
    return clean.congestion_metrics(imputed, "current_travel_time_imputed", "free_flow_travel_time_imputed",
                                    "zeroed")


def start_latest_stream(spark: SparkSession, source: LogSource, cells: CellLog, checkpoint: str, feed: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start a query that puts the newest readings of one feed into its part of the latest-value store."""
    _prepare(spark)
    log = source.read(spark, FEEDS[feed])
    rows = traffic_imputed_stream(log) if feed == "traffic" else feed_stream(log, FEEDS[feed])
    return sinks.start(rows, checkpoint, sink=sinks.latest_cells_sink(cells, feed), trigger=trigger, name=f"latest-{feed}-{uuid.uuid4().hex[:6]}")


def silver_latest_stream(spark: SparkSession, source: LogSource, out_dir: str, feed: str,
                         trigger: dict | None = None) -> DataFrame:
    """Decode and clean one feed's messages and keep the latest value per site in the cell store."""
    cells = CellLog(spark, f"{out_dir}/store")
    sinks.run_to_end(start_latest_stream(spark, source, cells, f"{out_dir}/checkpoint", feed, trigger))
    return serving_rows(cells, feed)


def serve_all_feeds(spark: SparkSession, source: LogSource, cells: CellLog, checkpoints: str,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep one latest-value store fresh from all four feeds, with one running query for each.

    The queries run until they are stopped, by default with a micro-batch every
    ten seconds.  Started again with the same ``checkpoints`` folder, they go on
    where they stopped.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    return [start_latest_stream(spark, source, cells, f"{checkpoints}/{feed}", feed, trigger) for feed in FEEDS]


# --- single-operator streams --------------------------------------------------------------

def _drain_to_folder(df: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    spark = df.sparkSession
    q = sinks.start(df, f"{out_dir}/checkpoint", path=f"{out_dir}/rows", trigger=trigger)
    sinks.run_to_end(q)
    return spark.read.schema(df.schema).parquet(f"{out_dir}/rows")


def dedup_readings_stream(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Air readings, one per (lat, lon, event_ts) across micro-batches (state evicted by watermark)."""
    _prepare(spark)
    air = feed_stream(source.read(spark, AIR), AIR)
    return _drain_to_folder(air.select("lat", "lon", "event_ts", "aqi", "pm25", "data_provider"), out_dir, trigger)


def late_drop_stream(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None, delay: str = "2 hours") -> DataFrame:
    """Cleaned weather readings; readings later than the lateness bound are dropped."""
    _prepare(spark)
    weather = feed_stream(source.read(spark, WEATHER), WEATHER, delay=delay)
    return _drain_to_folder(weather.select("lat", "lon", "event_ts", "temperature", "humidity", "wind_speed"),
                            out_dir, trigger)


def downsample_minute(df: DataFrame, unit: str = "minute") -> DataFrame:
    """At most one reading per rounded site and time bucket (first arrival kept).

    Uses deduplication within the watermark, so a bucket's state is dropped
    once the watermark passes it; the lateness bound must cover the bucket.
    """
    bucketed = with_geo_key(df).withColumn("minute_ts", F.date_trunc(unit, "event_ts"))
    return bucketed.dropDuplicatesWithinWatermark(["geo_key", "minute_ts"])


def downsample_minute_stream(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Weather readings downsampled to one per rounded site and minute."""
    _prepare(spark)
    weather = feed_stream(source.read(spark, WEATHER), WEATHER, delay="6 hours", ranges=False, dedup=False)
    out = downsample_minute(weather).select("geo_key", "minute_ts", "event_ts", "temperature", "humidity")
    return _drain_to_folder(out, out_dir, trigger)


def impute_last_travel_time_stream(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None,
                                   idle_ms: int | None = None) -> DataFrame:
    """Traffic travel times filled from each site's previous reading by event time, carried in keyed state.

    A reading appears once the watermark has passed it.
    """
    _prepare(spark)
    traffic = feed_stream(source.read(spark, TRAFFIC), TRAFFIC)
    imputed = stateful.impute_last_value(traffic, idle_ms=idle_ms, in_order=True)
    out = imputed.select("lat", "lon", "event_ts", "current_travel_time_imputed", "free_flow_travel_time_imputed",
                         "state_fresh")
    return _drain_to_folder(out, out_dir, trigger)


def landed_avro_rows(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Stream landed Avro air files into typed rows, skipping empty and corrupt files."""
    _prepare(spark)
    return _drain_to_folder(landed_avro_stream(spark, folder, AIR.schema), out_dir)


def rolling_features_stream(spark: SparkSession, folder: str, schema, out_dir: str,
                            idle_ms: int | None = None, lateness: str | None = None) -> DataFrame:
    """Per-site lag and rolling features over a stream of aligned rows.

    Files are in event order, unless ``lateness`` says how far rows may lag
    behind; rows then wait until the watermark has passed them.
    """
    _prepare(spark)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
    if lateness:
        rows = rows.withWatermark("event_ts", lateness)
    feats = stateful.rolling_features(rows, idle_ms=idle_ms, in_order=bool(lateness))
    out = feats.select("lat", "lon", "event_ts", "event_ts_sec", "aqi_lag_1", "aqi_lag_2", "aqi_delta_1",
                       "pm25_roll_mean_4", "pm10_roll_mean_4", "free_flow_speed_roll_mean_4",
                       "free_flow_travel_time_roll_mean_4", "current_travel_time_roll_mean_4", "temp_centered",
                       "humidity_centered")
    return _drain_to_folder(out, out_dir)


# --- stream-stream joins ------------------------------------------------------------------

def slot_ends_stream(rows: DataFrame, out_dir: str, name: str, delay: str, trigger: dict | None = None,
                     tolerance_s: int = 120) -> DataFrame:
    """Readings as a stream for joins that need any one match within the tolerance, by way of a folder that a query of its own fills.

    Of each micro-batch the folder gets every site's first and last reading in
    slots twice the tolerance wide.  Wherever there is a match, one of those
    matches too, so a busy site doesn't make the join pair all its readings.
    With a trigger that drains the log the folder is complete when this
    returns, else its query goes on.
    """
    spark, folder = rows.sparkSession, f"{out_dir}/{name}"
    make_folder(spark, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        history.append_batch(spark, latest.slot_ends(batch, 2 * tolerance_s), batch_id, folder)

    query = sinks.start(rows, f"{out_dir}/{name}_checkpoint", sink=write, trigger=trigger)
    if sinks.drains(trigger):
        sinks.run_to_end(query)
    found = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(folder)
    return found.withWatermark("event_ts", delay)


def ordered_traffic(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Imputed traffic as a stream that may be joined where any one match is enough.

    Imputation in event-time order holds readings back until the watermark has
    passed them.  Read from a folder they start a watermark of their own, so a
    join doesn't take them for late.
    """
    rows = traffic_imputed_stream(source.read(spark, TRAFFIC)).drop("state_fresh")
    return slot_ends_stream(rows, out_dir, "ordered_traffic", FEED_DELAY["traffic"], trigger)


def join_weather_traffic_stream(weather: DataFrame, traffic: DataFrame, tolerance_s: int = 120) -> DataFrame:
    """Inner interval join by exact site within the tolerance, then one row per weather reading.

    The join key carries a time bucket twice the tolerance wide (traffic rows
    are copied to the buckets their interval touches), so join state is
    probed per bucket rather than per site.
    """
    width = 2 * tolerance_s
    w = weather.select(
        "lat", "lon", "event_ts", "temperature", "humidity", F.col("data_provider").alias("weather_provider"),
        F.floor(F.unix_seconds("event_ts") / width).alias("_bucket"),
    )
    t = traffic.select(
        F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), F.col("event_ts").alias("traffic_event_ts"),
        "free_flow_speed", "current_travel_time_imputed", "free_flow_travel_time_imputed",
        F.col("data_provider").alias("traffic_provider"),
        F.explode(F.array_distinct(F.array(
            F.floor((F.unix_seconds("event_ts") - tolerance_s) / width),
            F.floor((F.unix_seconds("event_ts") + tolerance_s) / width),
        ))).alias("t_bucket"),
    )
    tol = F.expr(f"INTERVAL {tolerance_s} SECONDS")
    cond = (
        (w["lat"] == t["t_lat"]) & (w["lon"] == t["t_lon"]) & (w["_bucket"] == t["t_bucket"])
        & (t["traffic_event_ts"] >= w["event_ts"] - tol) & (t["traffic_event_ts"] <= w["event_ts"] + tol)
    )
    joined = w.join(t, cond, "inner").drop("_bucket", "t_bucket", "t_lat", "t_lon")
    return plain_time(joined, "traffic_event_ts").dropDuplicates(["lat", "lon", "event_ts"])


def plain_time(df: DataFrame, column: str) -> DataFrame:
    """Keep a joined-in time as a value without its event-time role.

    A stream may carry one event-time column into the next stateful operator;
    after a join the left side's time keeps that role and the right side's
    time is re-derived as a plain timestamp.
    """
    return df.withColumn(column, F.timestamp_micros(F.unix_micros(F.col(column))))


def _bucket_pair(left_time: F.Column, right_time: F.Column, tolerance_s: int) -> tuple[F.Column, F.Column]:
    """Time-bucket keys for an interval join: one bucket per left row, up to two per right row."""
    width = 2 * tolerance_s
    left_bucket = F.floor(F.unix_seconds(left_time) / width)
    right_buckets = F.explode(F.array_distinct(F.array(
        F.floor((F.unix_seconds(right_time) - tolerance_s) / width),
        F.floor((F.unix_seconds(right_time) + tolerance_s) / width),
    )))
    return left_bucket, right_buckets


def attach_stream(left: DataFrame, right: DataFrame, columns: dict[str, str], time_alias: str,
                  tolerance_s: int = 120, key=("lat", "lon"), left_time: str = "event_ts",
                  how: str = "leftOuter") -> DataFrame:
    """Interval join keeping every match within the tolerance (left outer: no match gives nulls).

    The join key carries a time bucket as in the batch band join, so each
    left row meets each right row in exactly one bucket.
    """
    key = list(key)
    lb, rb = _bucket_pair(F.col(left_time), F.col("event_ts"), tolerance_s)
    l = left.withColumn("_lb", lb)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key], F.col("event_ts").alias(time_alias),
                     *[F.col(src).alias(dst) for dst, src in columns.items()], rb.alias("_rb"))
    tol = F.expr(f"INTERVAL {tolerance_s} SECONDS")
    cond = [l[k] == r[f"_r_{k}"] for k in key]
    cond.append(l["_lb"] == r["_rb"])
    cond.append(r[time_alias] >= l[left_time] - tol)
    cond.append(r[time_alias] <= l[left_time] + tol)
    out = l.join(r, cond, how)
    return plain_time(out.drop(*[f"_r_{k}" for k in key], "_lb", "_rb"), time_alias)


def weather_with_traffic(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Weather joined with imputed traffic by exact site within two minutes, one row per reading."""
    traffic = ordered_traffic(spark, source, out_dir, trigger)
    return join_weather_traffic_stream(feed_stream(source.read(spark, WEATHER), WEATHER), traffic)


def with_air(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None, every_match: bool = True) -> DataFrame:
    """The joined rows with every air reading within two minutes, or with at least one of them."""
    air = feed_stream(source.read(spark, AIR), AIR, dedup=False)
    if not every_match:
        air = slot_ends_stream(air, out_dir, "air", FEED_DELAY["air"], trigger)
    return attach_stream(weather_with_traffic(spark, source, out_dir, trigger), air,
                         {"label_aqi": "aqi", "pm25": "pm25", "pm10": "pm10"}, "air_event_ts")


def joined_feature_inputs(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None, every_match: bool = True) -> DataFrame:
    """Weather joined with imputed traffic, then air and UV readings within two minutes (every one, or at least one)."""
    uv = feed_stream(source.read(spark, UV), UV, dedup=False)
    if not every_match:
        uv = slot_ends_stream(uv, out_dir, "uv", FEED_DELAY["uv"], trigger)
    return attach_stream(with_air(spark, source, out_dir, trigger, every_match), uv,
                         {"uv_index": "uv_index", "uv_provider": "data_provider"}, "uv_event_ts")


def join_weather_traffic_job(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Weather joined with imputed traffic by exact site within two minutes, one row per reading."""
    _prepare(spark)
    out = weather_with_traffic(spark, source, out_dir, trigger).select(
        "lat", "lon", "event_ts", "temperature", "humidity", "current_travel_time_imputed", "free_flow_travel_time_imputed",
        "free_flow_speed")
    return _drain_to_folder(out, out_dir, trigger)


def attach_air_job(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Weather-traffic rows left-joined with raw air readings within two minutes."""
    _prepare(spark)
    joined = with_air(spark, source, out_dir, trigger)
    return _drain_to_folder(joined.select("lat", "lon", "event_ts", "air_event_ts", "label_aqi", "pm25", "pm10"), out_dir, trigger)


def attach_uv_job(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Air-enriched rows left-joined with raw UV readings within two minutes."""
    _prepare(spark)
    joined = joined_feature_inputs(spark, source, out_dir, trigger)
    return _drain_to_folder(
        joined.select("lat", "lon", "event_ts", "air_event_ts", "uv_event_ts", "uv_index", "uv_provider"), out_dir, trigger)


def join_geo_stream(log: DataFrame, tolerance_s: int = 60, delay: str = "6 hours", downsample: bool = False
                    ) -> DataFrame:
    """Four feeds joined on the rounded site within the tolerance: weather with traffic, then air and UV."""
    def feed(spec):
        df = with_geo_key(feed_stream(log, spec, delay=delay, ranges=False, dedup=False))
        return downsample_minute(df) if downsample else df

    weather = feed(WEATHER)
    traffic = feed(TRAFFIC)
    air = feed(AIR)
    uv = feed(UV)
    w = weather.select("geo_key", "lat", "lon", "event_ts", "event_date", "event_hour", "conditions", "temperature",
                       "humidity", "wind_speed", F.col("data_provider").alias("weather_provider"))
    wt = attach_stream(
        w, traffic,
        {"current_travel_time": "current_travel_time", "free_flow_speed": "free_flow_speed",
         "free_flow_travel_time": "free_flow_travel_time", "road_closure": "road_closure",
         "traffic_provider": "data_provider"},
        "traffic_event_ts", tolerance_s, key=("geo_key",), how="inner",
    )
    with_air = attach_stream(
        wt, air, {"label_aqi": "aqi", "pm25": "pm25", "pm10": "pm10", "no2": "no2", "so2": "so2", "o3": "o3",
                  "co": "co", "nh3": "nh3", "air_provider": "data_provider"},
        "air_event_ts", tolerance_s, key=("geo_key",))
    return attach_stream(with_air, uv, {"uv_index": "uv_index", "uv_provider": "data_provider"}, "uv_event_ts",
                         tolerance_s, key=("geo_key",))


def join_geo_job(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Four feeds joined on the rounded site within sixty seconds."""
    _prepare(spark)
    joined = join_geo_stream(source.read(spark))
    out = joined.select("geo_key", "event_ts", "traffic_event_ts", "air_event_ts", "uv_event_ts", "temperature",
                        "current_travel_time", "label_aqi", "uv_index")
    return _drain_to_folder(out, out_dir, trigger)


# --- end-to-end streams ---------------------------------------------------------------------

def gold_features_stream(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None,
                         idle_ms: int | None = TWO_HOURS_MS) -> DataFrame:
    """Join the four feeds, compute per-site features in state and serve the latest feature row.

    Queries follow each other by way of folders: the readings to join, aligned
    rows, and the features, which follow event time whatever order readings
    arrive in.  A row is served once the watermark, six hours behind the newest
    reading, has passed it.  With a trigger that doesn't drain the log all
    run until they are stopped.
    """
    _prepare(spark)
    joined = joined_feature_inputs(spark, source, out_dir, trigger, every_match=False).select(
        "lat", "lon", "event_ts", "label_aqi", "pm25", "pm10", "temperature", "humidity", "free_flow_speed",
        F.col("free_flow_travel_time_imputed").alias("free_flow_travel_time"),
        F.col("current_travel_time_imputed").alias("current_travel_time"),
    ).dropDuplicates(["lat", "lon", "event_ts"])
    folder = f"{out_dir}/aligned"
    make_folder(spark, folder)
    aligning = sinks.start(joined, f"{out_dir}/aligned_checkpoint", path=folder, trigger=trigger)
    if sinks.drains(trigger):
        sinks.run_to_end(aligning)
    # Rows without an air or UV reading leave the joins only once the watermark of those feeds has passed them.
    rows = spark.readStream.schema(joined.schema).parquet(folder).withWatermark("event_ts", FEED_DELAY["air"])
    cells = CellLog(spark, f"{out_dir}/store")
    feats = stateful.rolling_features(rows, idle_ms=idle_ms, in_order=True)
    sinks.run_to_end(sinks.start(feats, f"{out_dir}/features_checkpoint", sink=sinks.latest_cells_sink(cells, "gold"), trigger=trigger))
    return store.cells_to_rows(cells.read("gold"), store.GOLD_LAYOUT)


SCORED_COLUMNS = [
    "lat", "lon", "geo_key", "event_ts", "event_date", "event_hour", "conditions", "temperature", "humidity",
    "wind_speed", "weather_provider", "current_travel_time", "free_flow_speed", "free_flow_travel_time",
    "road_closure", "traffic_provider", "label_aqi", "pm25", "pm10", "no2", "so2", "o3", "co", "nh3",
    "air_provider", "uv_index", "uv_provider", "key", "event_ts_mongo", "event_ts_sec", "congestion_index",
    "delay_seconds", "is_congested", "predicted_aqi",
]


def scored_batch(batch: DataFrame, forest, features) -> DataFrame:
    """Score joined rows and add the serving key, expiry time and congestion metrics."""
    scored = aqi_model.score(batch, forest, features, output="predicted_aqi")
    scored = clean.congestion_metrics(scored, "current_travel_time", "free_flow_travel_time", "guarded")
    return scored.withColumns({
        "key": F.col("geo_key"), "event_ts_mongo": F.col("event_ts"),
        "event_ts_sec": C.epoch_seconds("event_ts"),
    }).select(*SCORED_COLUMNS)


def gold_scored_stream(spark: SparkSession, source: LogSource, model_dir: str, out_dir: str, trigger: dict | None = None,
                       monitor: bool = True) -> DataFrame:
    """Downsample, join on the rounded site, score AQI, append history and replace latest documents.

    With ``monitor`` each micro-batch's five newest rows also go to a monitor table.
    """
    _prepare(spark)
    forest, features = aqi_model.load(spark, model_dir)
    joined = join_geo_stream(source.read(spark), downsample=True)
    history_path, latest_path = f"{out_dir}/history", f"{out_dir}/latest"
    counts_path = f"{out_dir}/batch_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = scored_batch(batch, forest, features).persist()
        try:
            if scored.isEmpty():
                return
            history.append_batch(spark, scored, batch_id, history_path)
            history.upsert_documents(spark, latest_path, scored, batch_id, key="key")
            counts = scored.agg(F.count(F.lit(1)).alias("rows")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            history.append_batch(spark, counts, batch_id, counts_path)
            if monitor:
                watch(scored, batch_id)
        finally:
            scored.unpersist()

    watch = monitor_sink(spark, f"{out_dir}/monitor")
    sinks.run_to_end(sinks.start(joined, f"{out_dir}/checkpoint", sink=write, trigger=trigger))
    return history.read_documents(spark, latest_path)


def monitor_sink(spark: SparkSession, path: str, k: int = 5):
    """foreachBatch writer: each batch's k newest rows, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        top = latest.topk_recent(batch, k).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        history.append_batch(spark, top, batch_id, path)

    return write


def monitor_recent_stream(spark: SparkSession, source: LogSource, out_dir: str, trigger: dict | None = None, k: int = 5) -> DataFrame:
    """Side query: five newest joined rows of every micro-batch, appended to a monitor table.

    Runs every 30 seconds until it is stopped, unless another ``trigger`` is given.
    """
    trigger = trigger or {"processingTime": "30 seconds"}
    _prepare(spark)
    joined = join_geo_stream(source.read(spark), downsample=True).select(
        "geo_key", "event_ts", "temperature", "current_travel_time", "label_aqi", "uv_index")
    q = sinks.start(joined, f"{out_dir}/checkpoint", sink=monitor_sink(spark, f"{out_dir}/monitor", k), trigger=trigger)
    sinks.run_to_end(q)
    return spark.read.parquet(f"{out_dir}/monitor")
