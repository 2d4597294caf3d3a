"""Lazy silver and gold frames computed straight from the landed tables.

Jobs that only read the cleaned or gold rows (reports, alignments, model
inputs) build them here without writing the tables first; Catalyst then
prunes everything the job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.feeds import FEEDS
from aerolake.plans import lakehouse as L
from aerolake.session import tune, work_root
from aerolake.sources import tables


def bronze(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return tables.read_bronze(spark, source_dir, FEEDS[feed])


def silver(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    tune(spark)
    return L.clean_feed(bronze(spark, source_dir, feed), FEEDS[feed])


def gold(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Gold rows; the aligned base is staged as Parquet in a fresh shared folder."""
    tune(spark)
    kwargs.setdefault("stage_dir", f"{work_root(spark, 'gold-base')}/aligned")
    return L.gold_features(
        silver(spark, source_dir, "weather"), silver(spark, source_dir, "traffic"),
        silver(spark, source_dir, "air"), **kwargs,
    )


def joined_weather_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    from aerolake.operators import align

    return align.join_weather_traffic(silver(spark, source_dir, "weather"), silver(spark, source_dir, "traffic"))
