"""Provider payload normalisation and message decoding on hand-built responses.

Every payload here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from aerolake.operators import messages

FETCHED = dt.datetime(2026, 3, 2, 12, 0, 0, 250000)


def _payloads(spark, feed, bodies):
    rows = [(i, feed, 44.0, 5.0444, FETCHED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, feed string, lat double, lon double, fetched_at timestamp, "
                                       "payload string")


def test_decode_and_validate_messages(spark):
    rows = [
        ("raw_air_quality", 0, 1, '{"location":"1,2","updated_at":"t","aqi":"3","pm2_5":1.5,"pm10":1,"no2":1,'
                                  '"so2":1,"o3":1,"co":1,"data_provider":"p"}'.encode()),
        ("raw_air_quality", 0, 2, '{"location":"1,2","updated_at":"t","aqi":3,"pm2_5":1.5,"pm10":1,"no2":1,'
                                  '"so2":1,"o3":1,"co":1,"data_provider":"p","extra":1}'.encode()),
        ("raw_uv", 1, 3, b"PING"),
        ("raw_uv", 1, 4, b'{"location":"\xff"}'),
    ]
    log = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_value binary")
    dec = {r.kafka_offset: r for r in messages.decode_text_fields(log).collect()}
    assert dec[1].aqi == "3" and dec[2].aqi == "3" and dec[1].pm2_5 == "1.5"
    assert dec[3].location is None and dec[4].location is None
    val = {r.kafka_offset: r.is_valid for r in messages.validate_messages(log).collect()}
    assert val == {1: False, 2: True, 3: False, 4: False}
