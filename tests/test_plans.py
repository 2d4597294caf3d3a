"""Physical plans of the batch pipeline stay on the JVM and never gather data into one task."""

from __future__ import annotations

import glob

import pytest

from aerolake.feeds import FEEDS, GOLD_TABLE, TRAFFIC
from aerolake.operators import clean, messages
from aerolake.plans import frames, jobs, serving
from aerolake.plans import lakehouse as L
from aerolake.sources import tables

BANNED = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("part", ["base", "gold"])
def test_gold_plan_has_no_slow_or_gathering_operators(spark, small_dir, part):
    if part == "base":
        df = L.gold_base(frames.silver(spark, small_dir, "weather"), frames.silver(spark, small_dir, "traffic"),
                         frames.silver(spark, small_dir, "air"))
    else:
        df = frames.gold(spark, small_dir)
    plan = _plan(df)
    for op in BANNED:
        assert op not in plan, op
    assert "PushedFilters" in plan or part == "gold"


def test_aligned_rows_come_in_time_order(spark, small_dir):
    rows = [(r.event_ts, r.lat, r.lon) for r in jobs.sort_gold_base(spark, small_dir).collect()]
    assert len(rows) > 100 and rows == sorted(rows)


def test_refresh_registers_what_it_builds(spark, small_dir, scratch):
    report = {r.table_name: (r.row_count, r.partition_count) for r in serving.refresh_lakehouse(spark, small_dir, scratch).collect()}
    house = L.Lakehouse(scratch)
    paths = {f"silver.{spec.silver_table}": house.silver(feed) for feed, spec in FEEDS.items()} | {f"gold.{GOLD_TABLE}": house.gold()}
    assert report == {name: (spark.read.parquet(path).count(), len(glob.glob(f"{path}/event_date=*"))) for name, path in paths.items()}
    assert report["silver.air_quality_clean"][0] == frames.silver(spark, small_dir, "air").count() > 0


def test_filters_do_not_parse_messages_again(spark, small_dir):
    log = tables.read_table(spark, small_dir, "topic_messages")
    cleaned = clean.filter_required_keys(clean.with_site_and_time(messages.decode_feed(log, TRAFFIC), TRAFFIC))
    assert _plan(cleaned).count("from_json(") == 1
