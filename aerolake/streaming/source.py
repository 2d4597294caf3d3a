"""Streaming sources: the feed message log and landed files.

``log_stream`` reads the message log either from Kafka (``fmt="kafka"``,
subscribed to the wanted feeds' topics from the earliest offset) or from a folder
of log files with the same columns, one or more files per micro-batch.
``feed_stream`` decodes one feed's messages, cleans them like the batch jobs
and declares the event-time watermark once, on the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.feeds import FEEDS_BY_TOPIC, FeedSpec
from aerolake.functions import columns as C
from aerolake.operators import clean, messages
from aerolake.sources.tables import AVRO

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

# Allowed lateness per feed for the per-feed serving streams.
FEED_DELAY = {"weather": "2 hours", "traffic": "10 minutes", "air": "6 hours", "uv": "6 hours"}


def log_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None, files_per_trigger: int = 1,
               topics: Sequence[str] = ()) -> DataFrame:
    """The message log as a streaming DataFrame with the log's column names."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", ",".join(topics or FEEDS_BY_TOPIC))
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "false")
        return messages.from_kafka(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.options(**opts).format(fmt).load(path)


def feed_stream(log: DataFrame, spec: FeedSpec, delay: str | None = None, ranges: bool = True,
                dedup: bool = True, parser: str = "lenient") -> DataFrame:
    """One feed's readings from the log: decoded, cleaned, watermarked, deduplicated.

    A repeated (lat, lon, event_ts) counts once across micro-batches; the
    watermark lets Spark drop deduplication state once it has passed.
    """
    records = messages.decode_feed(log, spec)
    df = clean.with_site_and_time(records, spec, parser)
    df = clean.filter_required_keys(df)
    if ranges:
        df = clean.filter_ranges(df, spec)
    if spec.name == "air":
        df = clean.conform_air(df)
    if spec.name == "traffic":
        df = df.withColumns({
            "current_travel_time": F.col("current_travel_time").cast("bigint"),
            "free_flow_travel_time": F.col("free_flow_travel_time").cast("bigint"),
        })
    df = df.withWatermark("event_ts", delay or FEED_DELAY[spec.name])
    if dedup:
        df = df.dropDuplicates(["lat", "lon", "event_ts"])
    return df


def with_geo_key(df: DataFrame) -> DataFrame:
    return df.withColumn("geo_key", C.geo_key("lat", "lon"))


def landed_avro_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Landed Avro container files as a stream; empty or corrupt files are skipped."""
    return (spark.readStream.format(AVRO).schema(schema)
            .option("ignoreCorruptFiles", "true")
            .option("maxFilesPerTrigger", str(files_per_trigger))
            .load(path))
