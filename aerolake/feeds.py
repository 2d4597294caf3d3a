"""Declarative description of the four reading feeds.

One spec per feed drives the batch cleaners, the message decoders and the
serving jobs, so that batch and streaming code read and type the same fields.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    name: str                      # short feed name: weather, traffic, air, uv
    bronze_table: str              # landed table name
    silver_table: str              # cleaned table name
    topic: str                     # message-log topic
    time_field: str                # field holding the reading time as text
    schema: T.StructType           # bronze record schema, in field order
    row_key_prefix: str            # prefix of serving-store row keys
    dedup: bool                    # whether the batch cleaner keeps one row per key
    landed_format: str             # landing format: json or avro
    # Fields whose JSON value must be an integral number in a valid record.
    integral_fields: tuple = field(default_factory=tuple)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]


WEATHER = FeedSpec(
    name="weather",
    bronze_table="weather_readings",
    silver_table="weather_clean",
    topic="raw_weather",
    time_field="updated_at",
    schema=T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("data_provider", T.StringType()),
    ]),
    row_key_prefix="weather",
    dedup=True,
    landed_format="json",
)

TRAFFIC = FeedSpec(
    name="traffic",
    bronze_table="traffic_readings",
    silver_table="traffic_clean",
    topic="raw_traffic",
    time_field="updated_at",
    schema=T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("current_travel_time", T.IntegerType()),
        T.StructField("free_flow_travel_time", T.IntegerType()),
        T.StructField("road_closure", T.BooleanType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("data_provider", T.StringType()),
    ]),
    row_key_prefix="traffic",
    dedup=True,
    landed_format="avro",
    integral_fields=("current_travel_time", "free_flow_travel_time"),
)

AIR = FeedSpec(
    name="air",
    bronze_table="air_readings",
    silver_table="air_quality_clean",
    topic="raw_air_quality",
    time_field="updated_at",
    schema=T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("aqi", T.IntegerType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("no2", T.DoubleType()),
        T.StructField("so2", T.DoubleType()),
        T.StructField("o3", T.DoubleType()),
        T.StructField("co", T.DoubleType()),
        T.StructField("data_provider", T.StringType()),
    ]),
    row_key_prefix="air",
    dedup=False,
    landed_format="avro",
    integral_fields=("aqi",),
)

UV = FeedSpec(
    name="uv",
    bronze_table="uv_readings",
    silver_table="uv_clean",
    topic="raw_uv",
    time_field="timestamp",
    schema=T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("uv_index", T.DoubleType()),
        T.StructField("data_provider", T.StringType()),
    ]),
    row_key_prefix="uv",
    dedup=False,
    landed_format="avro",
)

FEEDS = {spec.name: spec for spec in (WEATHER, TRAFFIC, AIR, UV)}
FEEDS_BY_TOPIC = {spec.topic: spec for spec in FEEDS.values()}

# Silver and gold tables as SQL users see them.
SILVER_DATABASE = "silver"
GOLD_DATABASE = "gold"
GOLD_TABLE = "enriched_air_traffic"

# Every field name that appears in any feed's record, in a stable order.
ALL_MESSAGE_FIELDS = [
    "location", "updated_at", "timestamp", "temperature", "humidity", "wind_speed", "conditions",
    "free_flow_speed", "current_travel_time", "free_flow_travel_time", "road_closure",
    "aqi", "pm2_5", "pm10", "no2", "so2", "o3", "co", "uv_index", "data_provider",
]
