"""Column functions: site and time parsing, keys, text and byte encodings."""

from __future__ import annotations

import datetime as dt
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.functions import columns as C


def test_parse_location_keeps_only_well_formed_pairs(spark):
    rows = [("40.7, -74.0",), ("40.7",), ("x,y",), (None,), (" 44.1, 5.2 ",), ("44.1,5.2,0",), (",",),
            ("44.1;5.2",), ("",)]
    df = spark.createDataFrame(rows, "location string")
    lat, lon = C.parse_location("location")
    got = {r.location: (r.lat, r.lon) for r in df.select("location", lat.alias("lat"), lon.alias("lon")).collect()}
    assert got["40.7, -74.0"] == (40.7, -74.0)
    assert got["40.7"] == (40.7, None)
    assert got["x,y"] == (None, None)
    assert got[" 44.1, 5.2 "] == (44.1, 5.2)
    assert got["44.1,5.2,0"] == (44.1, 5.2)
    assert got[","] == (None, None)
    assert got["44.1;5.2"] == (None, None)
    assert got[""] == (None, None)


def test_time_parsers(spark):
    rows = [("2024-01-01T10:00:00",), ("2024-01-01T10:00:00.123999",), ("2024-01-01T10:00:00.123+02:00",),
            ("2026-03-04T12:00:00+02:00",), ("2026-03-04T12:00:00Z",), ("2026-13-45T99:00:00",), ("n/a",),
            ("1772323200",), ("04/03/2026 10:15",), ("",)]
    df = spark.createDataFrame(rows, "t string").select(
        "t", C.parse_ts_strict("t").alias("strict"), C.parse_ts_lenient("t").alias("lenient"),
        C.parse_ts_millis("t").alias("millis"))
    got = {r.t: r for r in df.collect()}
    assert got["2024-01-01T10:00:00"].strict is None
    assert got["2024-01-01T10:00:00"].lenient == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert got["2024-01-01T10:00:00.123999"].strict == dt.datetime(2024, 1, 1, 10, 0, 0, 123999)
    assert got["2024-01-01T10:00:00.123999"].millis == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)
    assert got["2024-01-01T10:00:00.123+02:00"].lenient == dt.datetime(2024, 1, 1, 8, 0, 0, 123000)
    assert got["2026-03-04T12:00:00+02:00"].millis == dt.datetime(2026, 3, 4, 10, 0, 0)
    assert got["2026-03-04T12:00:00Z"].lenient == dt.datetime(2026, 3, 4, 12, 0, 0)
    for bad in ("2026-13-45T99:00:00", "n/a", "1772323200", "04/03/2026 10:15", ""):
        assert got[bad].lenient is None and got[bad].strict is None and got[bad].millis is None


def test_keys_use_shortest_decimal_text(spark):
    df = spark.createDataFrame([(40.7128, -74.0060), (44.0, 5.0444), (44.0005, 0.0004)], "lat double, lon double")
    out = df.select(C.geo_key("lat", "lon").alias("g"), C.row_key("lat", "lon", "air").alias("r"),
                    C.row_key("lat", "lon").alias("k")).collect()
    assert [r.g for r in out] == ["40.713#-74.006", "44.0#5.044", "44.001#0.0"]
    assert [r.r for r in out] == ["air#40.7128#-74.006", "air#44.0#5.0444", "air#44.0005#0.0004"]
    assert out[2].k == "44.0005#0.0004"


def test_title_case_runs_of_letters(spark):
    df = spark.createDataFrame([("sand/dust whirls",), ("HEAVY intensity rain",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(C.title_case("s")).collect()] == [
        "Sand/Dust Whirls", "Heavy Intensity Rain", "", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=20),
       st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=20))
def test_byte_encodings_round_trip(spark, doubles, longs):
    ddf = spark.createDataFrame([(d,) for d in doubles], "x double")
    for r in ddf.select("x", C.double_to_bytes("x").alias("b")).select(
            "x", "b", C.bytes_to_double("b").alias("y")).collect():
        assert bytes(r.b) == struct.pack(">d", r.x)
        assert struct.pack(">d", r.y) == struct.pack(">d", r.x)
    ldf = spark.createDataFrame([(v,) for v in longs], "x long")
    for r in ldf.select("x", C.long_to_bytes("x").alias("b")).select(
            "x", "b", C.bytes_to_long("b").alias("y")).collect():
        assert bytes(r.b) == struct.pack(">q", r.x) and r.y == r.x


def test_bytes_of_wrong_length_decode_to_null(spark):
    df = spark.createDataFrame([(bytearray(b"\x01\x02"),)], "b binary")
    r = df.select(C.bytes_to_long("b").alias("l"), C.bytes_to_double("b").alias("d"),
                  C.byte_to_bool(F.col("b")).alias("t")).first()
    assert r.l is None and r.d is None and r.t is None
