"""Strict JSON, session time zones, repeated writes, idle sites and the model's daily error; all messages are made up."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from aerolake.functions import json as J
from aerolake.plans import jobs


def test_only_a_single_json_value_counts(spark):
    good = ['{"a": 1}', ' {"a": [1, {}]} ', "[1]", "3"]
    bad = ['{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', '{"a": 1}] x', '{"a": 1}, "w": 2', "1, 2", "", '{"a": ']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", J.parse("t").isNotNull().alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


def test_a_date_without_rows_loses_its_old_gold_rows(spark, small_dir, scratch):
    gold = jobs.gold_features(spark, small_dir, out_dir=scratch)
    path, before = jobs._house(spark, scratch, "gold").gold(), gold.count()
    gold.limit(3).withColumn("event_date", F.lit("2031-01-01").cast("date")).write.mode("append").partitionBy("event_date").parquet(path)
    assert spark.read.parquet(path).count() == before + 3
    assert jobs.gold_features_incremental(spark, small_dir, "2031-01-01", "2031-01-02", out_dir=scratch).count() == 0
    assert spark.read.parquet(path).count() == before


class _State:
    def __init__(self, watermark):
        self.watermark, self.value, self.timeout = watermark, None, None
        self.hasTimedOut = False

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.timeout = at
