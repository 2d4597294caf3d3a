"""Newest rows and previews; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from aerolake.operators import latest

T0 = dt.datetime(2026, 3, 1)


def test_newest_rows_come_first_and_previews_are_actual_rows(spark):
    times = [3, None, 7, 1, 7, 5, 2, 6]
    rows = [(i, None if h is None else T0 + dt.timedelta(hours=h)) for i, h in enumerate(times)]
    df = spark.createDataFrame(rows, "id int, event_ts timestamp").repartition(3)
    top = [tuple(r) for r in latest.topk_recent(df).collect()]
    assert [t for _, t in top] == [T0 + dt.timedelta(hours=h) for h in (7, 7, 6, 5, 3)] and set(top) <= set(rows)
    assert len(latest.topk_recent(df, 20).collect()) == len(rows)
    some = [tuple(r) for r in latest.preview_rows(df, 3).collect()]
    assert len(set(some)) == 3 and set(some) <= set(rows)
    assert latest.preview_rows(df.limit(0)).count() == 0


def test_slot_ends_are_few_and_hit_by_every_interval_that_holds_a_row(spark):
    seconds = [0, 1, 2, 50, 51, 99, 100, 130, 260, 299, 777]
    df = spark.createDataFrame([(1.0, 2.0, T0 + dt.timedelta(seconds=s)) for s in seconds], "lat double, lon double, event_ts timestamp")
    kept = sorted((r.event_ts - T0).total_seconds() for r in latest.slot_ends(df.repartition(3), 100).collect())
    assert kept == [0, 99, 100, 130, 260, 299, 777]
    for start in range(-100, 800):
        assert any(start <= s <= start + 100 for s in seconds) == any(start <= s <= start + 100 for s in kept)
