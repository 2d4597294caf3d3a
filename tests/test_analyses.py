"""Response ingest, spells and the model's backtest; the readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F
from aerolake.operators.spells import high_spells

T0 = dt.datetime(2026, 3, 4, 10)


def test_spells_cross_chunks(spark):
    # One site; minutes and values.  With chunks of ten minutes most spells cross several.
    series = [(0, 5), (4, 5), (29, 4), (31, 1), (35, 4), (70, 4), (75, 4), (104, 5), (134, 6)]
    rows = spark.createDataFrame([("s", T0 + dt.timedelta(minutes=m), float(v)) for m, v in series], "site string, event_ts timestamp, v double")
    for chunk in (600, 86_400):
        got = high_spells(rows, ["site"], "v", 4, 30 * 60, chunk_seconds=chunk).orderBy("started_at").collect()
        minutes = [[int((t - T0).total_seconds() // 60) for t in (r.started_at, r.ended_at)] + [r.readings, r.peak, r.ending] for r in got]
        assert minutes == [[0, 29, 3, 5.0, "cleared"], [35, 35, 1, 4.0, "silent"], [70, 134, 4, 6.0, "open"]]
