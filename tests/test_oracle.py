"""Silver and gold jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from aerolake.plans import frames
from aerolake.plans import lakehouse as L

from oracle import assert_same, run_reference

FEED_OF = {"silver_weather": "weather", "silver_traffic": "traffic", "silver_air": "air", "silver_uv": "uv"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", list(FEED_OF))
def test_silver_matches_reference(spark, request, which, name):
    source = request.getfixturevalue(which)
    cols, rows = run_reference(source, name)
    assert_same(frames.silver(spark, source, FEED_OF[name]), cols, rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_gold_matches_reference(spark, request, which):
    source = request.getfixturevalue(which)
    cols, rows = run_reference(source, "gold_features")
    assert_same(frames.gold(spark, source), cols, rows)


def test_gold_written_and_read_back(spark, small_dir, scratch):
    house = L.Lakehouse(scratch)
    L.build_all_silver(spark, small_dir, house)
    gold = L.build_gold(spark, house)
    cols, rows = run_reference(small_dir, "gold_features")
    assert gold.columns == L.GOLD_COLUMNS
    assert_same(gold, cols, rows)
    again = L.build_gold_incremental(spark, house, "2026-03-10", "2026-03-12")
    in_range = [r for r in rows if str(r[cols.index("event_date")]) in ("2026-03-10", "2026-03-11", "2026-03-12")]
    assert_same(again, cols, in_range)
    assert_same(spark.read.parquet(house.gold()), cols, rows)
