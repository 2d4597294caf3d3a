"""Decoding the feed message log.

The log has one row per message: ``topic, kafka_partition, kafka_offset,
msg_key, msg_value (bytes), broker_ts``.  A Kafka source yields the same data
as ``topic, partition, offset, key, value, timestamp``; ``from_kafka`` renames
those columns so batch and streaming code share one decoder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.feeds import ALL_MESSAGE_FIELDS, FEEDS_BY_TOPIC, FeedSpec
from aerolake.functions import columns as C
from aerolake.functions import json as J

LOG_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "broker_ts"]


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the log's names."""
    return df.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def message_text(value="msg_value") -> Column:
    """The message as text when it is valid UTF-8 holding a JSON object, else null."""
    text = J.utf8_text(value)
    return F.when(J.is_object(J.kind(J.parse(text))), text)


def decode_text_fields(log: DataFrame, fields: list[str] = ALL_MESSAGE_FIELDS) -> DataFrame:
    """Every listed top-level field as text; unreadable messages give nulls."""
    rows = log.select("topic", "kafka_partition", "kafka_offset", message_text().alias("_text"))
    rows = rows.withColumn("_fields", J.text_fields("_text", fields))
    return rows.select("topic", "kafka_partition", "kafka_offset",
                       *[J.as_spelt("_text", f, F.col("_fields").getField(f)).alias(f) for f in fields])


def decode_feed(log: DataFrame, spec: FeedSpec, keep: list[str] = ("broker_ts", "kafka_partition",
                                                                  "kafka_offset")) -> DataFrame:
    """Messages of one feed's topic as bronze records of that feed.

    Fields are read as text and then cast to the record's types, so a quoted
    number is accepted; messages that are not JSON objects are dropped.
    """
    # Later filters don't pass a generator.  Moved before a plain column, each would parse the message again.
    record = F.explode(F.array(J.text_fields(message_text(), spec.field_names)))
    decoded = log.where(F.col("topic") == spec.topic).select(*keep, record.alias("_r")).where(F.col("_r").isNotNull())
    return decoded.select(
        *[F.col(f"_r.`{f}`").try_cast(t.dataType).alias(f) for f, t in zip(spec.field_names, spec.schema.fields)],
        *keep,
    )


# Required JSON type of each record field: text, integral number, boolean or number.
FIELD_TYPES = {
    "location": "string", "updated_at": "string", "timestamp": "string", "conditions": "string",
    "data_provider": "string", "current_travel_time": "integral", "free_flow_travel_time": "integral",
    "aqi": "integral", "road_closure": "boolean",
}


def validate_messages(log: DataFrame) -> DataFrame:
    """Flag each message that is not a complete, well-typed record of its feed."""
    v = J.parse(J.utf8_text("msg_value"))
    topic_checks = []
    for topic, spec in FEEDS_BY_TOPIC.items():
        ok = J.is_object(J.kind(v))
        for f in spec.field_names:
            ok = ok & J.has_type(v, f"$.{f}", FIELD_TYPES.get(f, "number"))
        topic_checks.append((topic, ok))
    valid = F.lit(False)
    for topic, ok in reversed(topic_checks):
        valid = F.when(F.col("topic") == topic, ok).otherwise(valid)
    return log.select("topic", "kafka_partition", "kafka_offset", F.coalesce(valid, F.lit(False)).alias("is_valid"))


def lateness_report(log: DataFrame) -> DataFrame:
    """Per topic: counted messages and how many arrived more than 10 min, 2 h, 6 h late."""
    fields = J.text_fields(message_text(), ["updated_at", "timestamp"])
    time_text = F.when(F.col("topic") == "raw_uv", fields.getField("timestamp")).otherwise(
        fields.getField("updated_at"))
    timed = log.select("topic", "broker_ts", C.parse_ts_lenient(time_text).alias("event_ts")).where(
        F.col("event_ts").isNotNull())
    lateness = (F.unix_micros("broker_ts") - F.unix_micros("event_ts")).cast("double") / F.lit(1e6)
    timed = timed.withColumn("lateness", lateness)
    return timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lateness") > 600, 1)).alias("late_10m"),
        F.count(F.when(F.col("lateness") > 7200, 1)).alias("late_2h"),
        F.count(F.when(F.col("lateness") > 21600, 1)).alias("late_6h"),
        F.max("lateness").alias("max_lateness_s"),
    )
