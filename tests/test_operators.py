"""Cleaning, alignment and window operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolake.operators import align, clean, windows

T0 = dt.datetime(2026, 3, 4, 10, 0, 0)


def test_weather_ranges_are_inclusive_and_nulls_pass(spark):
    df = spark.createDataFrame([(-40.0,), (60.0,), (60.1,), (None,)], "temperature double").withColumns(
        {"humidity": F.lit(50.0), "wind_speed": F.lit(1.0)})
    kept = [r.temperature for r in df.where(clean.weather_in_range()).collect()]
    assert sorted(kept, key=lambda x: (x is None, x)) == [-40.0, 60.0, None]


def test_congestion_policies(spark):
    df = spark.createDataFrame([(12, 10), (13, 10), (10, 0), (10, None)], "c long, f long")
    null = {(r.c, r.f): r for r in clean.congestion_metrics(df, "c", "f", "null").collect()}
    zero = {(r.c, r.f): r for r in clean.congestion_metrics(df, "c", "f", "zeroed").collect()}
    guard = {(r.c, r.f): r for r in clean.congestion_metrics(df, "c", "f", "guarded").collect()}
    assert null[(12, 10)].is_congested is False and null[(13, 10)].is_congested is True
    assert (null[(10, 0)].congestion_index, null[(10, 0)].is_congested) == (None, None)
    assert (zero[(10, 0)].congestion_index, zero[(10, 0)].is_congested) == (0.0, False)
    assert (guard[(10, 0)].congestion_index, guard[(10, 0)].is_congested) == (None, False)
    assert null[(10, 0)].delay_seconds == zero[(10, 0)].delay_seconds == guard[(10, 0)].delay_seconds == 10
    assert zero[(10, None)].delay_seconds is None and zero[(10, None)].congestion_index == 0.0


def test_median_imputation_uses_lower_median(spark):
    rows = [(1.0, 1.0, v) for v in (1, 2, 3, 10, None)] + [(2.0, 2.0, None)]
    df = spark.createDataFrame(rows, "lat double, lon double, current_travel_time long")
    out = clean.impute_median(df, ["current_travel_time"]).collect()
    site1 = sorted(r.current_travel_time_imputed for r in out if r.lat == 1.0)
    assert site1 == [1, 2, 2, 3, 10]
    assert [r.current_travel_time_imputed for r in out if r.lat == 2.0] == [None]


def test_dedup_keeps_first_by_remaining_columns_nulls_last(spark):
    rows = [("b", T0, None), ("a", T0, 5.0), ("a", T0, None), ("a", T0, 5.0)]
    df = spark.createDataFrame(rows, "location string, event_ts timestamp, temperature double").withColumns(
        {"lat": F.lit(1.0), "lon": F.lit(2.0)})
    out = clean.dedup_readings(df, ["location", "temperature"]).collect()
    assert [(r.location, r.temperature) for r in out] == [("a", 5.0)]


def _weather(spark, times):
    return spark.createDataFrame(
        [(1.0, 2.0, t, 10.0, 50.0, "w") for t in times],
        "lat double, lon double, event_ts timestamp, temperature double, humidity double, data_provider string")


def _traffic(spark, times):
    return spark.createDataFrame(
        [(1.0, 2.0, t, 50.0, i, 100, "t") for i, t in enumerate(times)],
        "lat double, lon double, event_ts timestamp, free_flow_speed double, current_travel_time long, "
        "free_flow_travel_time long, data_provider string")


def test_weather_traffic_tolerance_is_inclusive_to_the_microsecond(spark):
    w = _weather(spark, [T0, T0 + dt.timedelta(hours=1)])
    t = _traffic(spark, [T0 + dt.timedelta(seconds=120),
                         T0 + dt.timedelta(hours=1, seconds=120, microseconds=1)])
    out = align.join_weather_traffic(w, t).collect()
    assert [r.event_ts for r in out] == [T0]


def test_weather_traffic_tie_takes_the_earlier(spark):
    w = _weather(spark, [T0])
    t = _traffic(spark, [T0 + dt.timedelta(seconds=30), T0 - dt.timedelta(seconds=30)])
    out = align.join_weather_traffic(w, t).collect()
    assert len(out) == 1 and out[0].traffic_event_ts == T0 - dt.timedelta(seconds=30)


def test_attach_exact_prefers_the_second_before(spark):
    rows = spark.createDataFrame([(1.0, 2.0, T0, 100)], "lat double, lon double, event_ts timestamp, event_ts_sec long")
    groups = spark.createDataFrame([(1.0, 2.0, s, float(s)) for s in (99, 100, 101, 102)],
                                   "lat double, lon double, event_ts_sec long, v double")
    exact = align.attach_per_second(rows, groups, ["v"], "g_sec", "exact").first()
    within = align.attach_per_second(rows, groups, ["v"], "g_sec", "within").first()
    assert exact.g_sec == 99 and within.g_sec == 100
    every = align.attach_all_per_second(rows, groups, ["v"], "g_sec").collect()
    assert sorted(r.g_sec for r in every) == [99, 101]
    none = align.attach_per_second(rows, groups.where("event_ts_sec = 100"), ["v"], "g_sec", "exact").first()
    assert none.g_sec is None and none.v is None


def _base(spark, rows):
    return spark.createDataFrame(
        rows, "lat double, lon double, event_ts timestamp, label_aqi double, pm25 double, pm10 double, "
              "free_flow_speed double, free_flow_travel_time long, current_travel_time long, temperature double, "
              "humidity double")


def test_lags_keep_nulls_and_rolling_means_skip_them(spark):
    aqi = [1.0, None, 4.0]
    pm = [10.0, None, 20.0, 30.0, 40.0]
    rows = [(1.0, 2.0, T0 + dt.timedelta(minutes=i), aqi[i] if i < 3 else None, pm[i], None, None, None, None,
             None, None) for i in range(5)]
    out = sorted(windows.add_gold_features(_base(spark, rows)).collect(), key=lambda r: r.event_ts)
    assert [r.aqi_lag_1 for r in out[:3]] == [None, 1.0, None]
    assert [r.aqi_lag_2 for r in out[:3]] == [None, None, 1.0]
    assert all(r.aqi_delta_1 is None for r in out[:3])
    assert [r.pm25_roll_mean_4 for r in out] == [10.0, 10.0, 15.0, 20.0, 30.0]


def test_chunked_window_equals_one_window_per_site(spark):
    rnd = random.Random(3)
    rows = []
    for site in range(4):
        t = T0
        for _ in range(60 if site == 0 else rnd.randint(1, 12)):
            t = t + dt.timedelta(seconds=rnd.choice([5, 40, 700, 5000, 90000]))
            val = None if rnd.random() < 0.2 else float(rnd.randint(1, 50))
            rows.append((float(site), 5.0, t, val, val, None, 40.0, 100, 120, val, 50.0))
    base = _base(spark, rows)
    plain_w = Window.partitionBy("lat", "lon").orderBy("event_ts")
    want = {(r.lat, r.event_ts): r for r in base.withColumns(windows.gold_window_features(plain_w)).collect()}
    for chunk in (60, 3600, 86400 * 10):
        got = windows.add_gold_features(base, chunk_seconds=chunk).collect()
        assert len(got) == len(want)
        for r in got:
            w = want[(r.lat, r.event_ts)]
            for c in windows.FEATURE_COLUMNS:
                a, b = r[c], w[c]
                assert (a is None and b is None) or abs(a - b) < 1e-9, (chunk, c, a, b)


def test_global_window_spans_sites(spark):
    rows = [(float(i % 2), 5.0, T0 + dt.timedelta(seconds=i), float(i), None, None, None, None, None, None, None)
            for i in range(6)]
    base = _base(spark, rows).withColumn("event_ts_sec", F.unix_seconds("event_ts"))
    out = sorted(windows.add_gold_features(base, keys=(), order=("event_ts_sec", "event_ts", "lat", "lon"),
                                           chunk_seconds=2).collect(), key=lambda r: r.event_ts)
    assert [r.aqi_lag_1 for r in out] == [None, 0.0, 1.0, 2.0, 3.0, 4.0]
