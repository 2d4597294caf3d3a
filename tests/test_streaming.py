"""Streaming operators over small logs written batch by batch.

The messages are made up for the test; each list of messages becomes one
file, and the stream reads one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolake.feeds import TRAFFIC
from aerolake.operators import windows
from aerolake.streaming import jobs as S
from aerolake.streaming import sinks, stateful
from aerolake.streaming.source import LOG_SCHEMA, feed_stream

T0 = dt.datetime(2026, 3, 4, 10, 0, 0)


def _write_log(spark, path, batches):
    offset = 0
    for batch in batches:
        rows = []
        for topic, record in batch:
            rows.append((topic, 0, offset, record.get("location"), json.dumps(record).encode(),
                         T0 + dt.timedelta(seconds=offset)))
            offset += 1
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _traffic(ts, current, free_flow=100, site="44.0,5.0"):
    return ("raw_traffic", {"location": site, "free_flow_speed": 50.0, "current_travel_time": current,
                            "free_flow_travel_time": free_flow, "road_closure": None,
                            "updated_at": ts.strftime("%Y-%m-%dT%H:%M:%S.%f"), "data_provider": "p"})


def _at(minute):
    return T0 + dt.timedelta(minutes=minute)


# A reading whose watermark releases all earlier ones.
END = _traffic(_at(100_000), 1, site="1.0,1.0")


def _imputed(spark, scratch, batches, **options):
    log = f"{scratch}/log"
    _write_log(spark, log, [*batches, [END]])
    rows = S.impute_last_travel_time_stream(spark, S.LogSource(path=log), f"{scratch}/out", **options).collect()
    return [(r.current_travel_time_imputed, r.state_fresh) for r in sorted(rows, key=lambda r: r.event_ts)]


def test_imputation_carries_across_batches(spark, scratch):
    got = _imputed(spark, scratch, [[_traffic(_at(0), None), _traffic(_at(1), 10)],
                                    [_traffic(_at(2), 20), _traffic(_at(3), None)]])
    assert got == [(0, True), (10, False), (20, False), (20, False)]


def test_imputation_follows_event_time_not_arrival(spark, scratch):
    got = _imputed(spark, scratch, [[_traffic(_at(0), 10)], [_traffic(_at(5), 50)], [_traffic(_at(2), 20)],
                                    [_traffic(_at(6), None), _traffic(_at(3), None)]])
    assert [value for value, _ in got] == [10, 20, 20, 50, 50]


def test_many_sites_share_one_state(spark, scratch):
    sites = [f"44.0,{i}.0" for i in range(150)] + [f"45.0,{i}.0" for i in range(150)]
    source = _source(spark, scratch, [[_traffic(_at(0), i, site=site) for i, site in enumerate(sites)],
                                      [_traffic(_at(1), None, site=site) for site in sites], [END]])
    rows = stateful.impute_last_value(feed_stream(source.read(spark, TRAFFIC), TRAFFIC), in_order=True)
    query = sinks.start(rows, f"{scratch}/checkpoint", path=f"{scratch}/rows")
    sinks.run_to_end(query)
    kept = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"] if op["operatorName"] == "applyInPandasWithState"]
    assert kept[0] <= stateful.SITE_GROUPS < len(sites)
    got = spark.read.parquet(f"{scratch}/rows").where(F.col("event_ts") == F.lit(_at(1))).collect()
    assert {r.location: r.current_travel_time_imputed for r in got} == {site: i for i, site in enumerate(sites)}


def test_idle_site_starts_afresh_and_accepts_older_rows(spark, scratch):
    got = _imputed(spark, scratch, [[_traffic(_at(0), 10)], [_traffic(_at(30), 5, site="2.0,2.0"), _traffic(_at(1), None)],
                                    [_traffic(_at(40), None)]], idle_ms=S.TEN_MINUTES_MS)
    assert got == [(10, True), (10, False), (5, True), (0, True)]


def test_traffic_latest_values_are_imputed_in_event_order(spark, scratch):
    log = f"{scratch}/log"
    _write_log(spark, log, [[_traffic(_at(0), 100), _traffic(_at(5), 150)], [_traffic(_at(2), 110)], [_traffic(_at(6), None)], [END]])
    (row,) = S.silver_latest_stream(spark, S.LogSource(path=log), f"{scratch}/out", "traffic").collect()
    assert (row.current_travel_time_imputed, row.delay_seconds, row.is_congested) == (150, 50, True)


def _weather(ts):
    return ("raw_weather", {"location": "44.0,5.0", "updated_at": ts.strftime("%Y-%m-%dT%H:%M:%S+00:00"),
                            "temperature": 1.0, "humidity": 2.0, "wind_speed": 3.0, "conditions": "c",
                            "data_provider": "p"})


def _air(ts, aqi=2, site="44.0,5.0"):
    return ("raw_air_quality", {"location": site, "updated_at": ts.strftime("%Y-%m-%dT%H:%M:%S.%f"), "aqi": aqi, "pm2_5": 1.0 * aqi,
                                "pm10": 5.0, "no2": 1.0, "so2": 1.0, "o3": 1.0, "co": 1.0, "data_provider": "p"})


def _uv(ts, uv_index=4.0, site="44.0,5.0"):
    return ("raw_uv", {"location": site, "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%f"), "uv_index": uv_index, "data_provider": "p"})


def _source(spark, scratch, batches):
    _write_log(spark, f"{scratch}/log", batches)
    return S.LogSource(path=f"{scratch}/log")


# Readings of all feeds whose watermarks release everything before them.
ENDS = [[_weather(_at(100_000)), _traffic(_at(100_000), 1), _air(_at(100_000)), _uv(_at(100_000))], [_traffic(_at(200_000), 1)]]


def test_joined_travel_times_are_imputed_in_event_order(spark, scratch):
    late = [[_weather(_at(0)), _traffic(_at(0), 10)], [_weather(_at(8)), _traffic(_at(8), 50)], [_weather(_at(4)), _traffic(_at(4), None)],
            [_weather(_at(12)), _traffic(_at(12), None)], [_weather(_at(20)), _traffic(_at(30), 7)]]
    rows = S.join_weather_traffic_job(spark, _source(spark, scratch, [*late, *ENDS]), f"{scratch}/out").where("event_ts < '2026-03-05'").collect()
    assert sorted((r.event_ts, r.current_travel_time_imputed) for r in rows) == [(_at(0), 10), (_at(4), 10), (_at(8), 50), (_at(12), 50)]


def test_air_and_uv_readings_are_attached_or_left_out(spark, scratch):
    source = _source(spark, scratch, [[_weather(_at(0)), _traffic(_at(1), 10), _air(_at(1), 3), _air(_at(-1), 4), _air(_at(3), 5)],
                                      [_weather(_at(10)), _traffic(_at(10), 10), _uv(_at(11), 6.0)], *ENDS])
    early = "event_ts < '2026-03-05'"
    air = S.attach_air_job(spark, source, f"{scratch}/air").where(early).collect()
    assert sorted((r.event_ts, r.label_aqi or 0) for r in air) == [(_at(0), 3), (_at(0), 4), (_at(10), 0)]
    uv = S.attach_uv_job(spark, source, f"{scratch}/uv").where(early).collect()
    assert sorted((r.event_ts, r.uv_index or 0) for r in uv) == [(_at(0), 0), (_at(0), 0), (_at(10), 6.0)]


def test_gold_features_follow_event_time(spark, scratch):
    def minute(i):
        return [_weather(_at(i)), _traffic(_at(i), i + 1), _air(_at(i), 1 + i % 3), _uv(_at(i))]

    source = _source(spark, scratch, [minute(i) for i in (0, 20, 10, 40, 30)] + ENDS)
    (row,) = S.gold_features_stream(spark, source, f"{scratch}/out").collect()
    assert row.event_ts_sec == (_at(40) - dt.datetime(1970, 1, 1)).total_seconds()
    assert (row.label_aqi, row.aqi_lag_1, row.aqi_lag_2, row.current_travel_time_roll_mean_4) == (2.0, 1.0, 3.0, (41 + 31 + 21 + 11) / 4)


def test_busy_site_is_joined_with_few_of_its_matches(spark, scratch):
    crowd = [make(_at(i / 60)) for i in range(60) for make in (_air, _uv, lambda ts: _traffic(ts, 10))]
    rows = S.joined_feature_inputs(spark, _source(spark, scratch, [[_weather(_at(1)), *crowd], *ENDS]), f"{scratch}/out", every_match=False)
    found = S._drain_to_folder(rows.select("event_ts", "current_travel_time_imputed", "label_aqi", "uv_index"), f"{scratch}/joined")
    found = [tuple(r) for r in found.where("event_ts < '2026-03-05'").collect()]
    assert set(found) == {(_at(1), 10, 2.0, 4.0)} and len(found) <= 4


def test_repeated_and_late_readings_are_left_out(spark, scratch):
    source = _source(spark, scratch, [[_air(_at(0)), _weather(_at(0))], [_air(_at(0)), _weather(_at(600))], [_weather(_at(500)), _air(_at(1))],
                                      [_weather(_at(400)), _weather(_at(490))]])
    assert sorted(r.event_ts for r in S.dedup_readings_stream(spark, source, f"{scratch}/air").collect()) == [_at(0), _at(1)]
    assert sorted(r.event_ts for r in S.late_drop_stream(spark, source, f"{scratch}/late").collect()) == [_at(0), _at(490), _at(500), _at(600)]


def test_minute_downsampling_keeps_first_arrival_per_minute(spark, scratch):
    log = f"{scratch}/log"
    _write_log(spark, log, [[_weather(T0 + dt.timedelta(seconds=5))], [_weather(T0 + dt.timedelta(seconds=50))],
                            [_weather(T0 + dt.timedelta(seconds=60))]])
    out = S.downsample_minute_stream(spark, S.LogSource(path=log), f"{scratch}/out").collect()
    assert sorted(r.event_ts for r in out) == [T0 + dt.timedelta(seconds=5), T0 + dt.timedelta(seconds=60)]


def test_latest_value_stream_keeps_newest_and_older_values_for_nulls(spark, scratch):
    log = f"{scratch}/log"
    newer = dict(_weather(T0 + dt.timedelta(hours=1))[1], temperature=None)
    _write_log(spark, log, [[_weather(T0)], [("raw_weather", newer)], [_weather(T0 - dt.timedelta(minutes=30))]])
    rows = S.silver_latest_stream(spark, S.LogSource(path=log), f"{scratch}/out", "weather").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.row_key == "weather#44.0#5.0"
    assert r.event_ts_ms == int((T0 + dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert r.temperature == 1.0 and r.humidity == 2.0


@pytest.mark.parametrize("lateness", [None, "20 minutes"])
def test_rolling_features_stream_equals_batch(spark, scratch, lateness):
    rows = [(1.0, 2.0, _at(i), float(i % 3) if i % 4 else None, float(i), 1.0, 40.0, 100, 120, float(i), 50.0)
            for i in range(10)]
    schema = ("lat double, lon double, event_ts timestamp, label_aqi double, pm25 double, pm10 double, "
              "free_flow_speed double, free_flow_travel_time long, current_travel_time long, temperature double, "
              "humidity double")
    folder = f"{scratch}/rows"
    df = spark.createDataFrame(rows, schema)
    # With rows allowed to be late, the files come in another order, and a last row releases those that wait.
    for lo in (4, 0, 8, 2, 6) if lateness else range(0, 10, 2):
        df.where((F.minute("event_ts") >= lo) & (F.minute("event_ts") < lo + 2)).coalesce(1).write.mode(
            "append").parquet(folder)
    if lateness:
        spark.createDataFrame([(9.0, 9.0, _at(100_000), *rows[0][3:])], schema).coalesce(1).write.mode("append").parquet(folder)
    out = S.rolling_features_stream(spark, folder, df.schema, f"{scratch}/out", lateness=lateness)
    got = {r.event_ts: r for r in out.collect()}
    want = {r.event_ts: r for r in windows.add_gold_features(df).collect()}
    assert set(got) == set(want)
    for ts, r in got.items():
        for c in windows.FEATURE_COLUMNS:
            a, b = r[c], want[ts][c]
            assert (a is None and b is None) or abs(a - b) < 1e-9, (ts, c, a, b)
