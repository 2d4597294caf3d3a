"""The gold table, kept up to date from the message log.

Each run takes the messages that arrived since the last one, lands them as
bronze records and rewrites only those dates of gold whose rows change.  A run
that failed can be repeated: it lands the same messages, each once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.feeds import FEEDS, FeedSpec
from aerolake.functions import columns as C
from aerolake.operators import clean, messages, windows
from aerolake.plans import ingest
from aerolake.plans import lakehouse as L
from aerolake.session import drop_work, staged, tune, work_root
from aerolake.sources import history, tables

GOLD_TYPES = {"event_ts": "timestamp", "event_date": "date", "event_ts_sec": "long", "free_flow_travel_time": "long", "current_travel_time": "long"}
GOLD_SCHEMA = ", ".join(f"{c} {GOLD_TYPES.get(c, 'double')}" for c in L.GOLD_COLUMNS)

# Feeds that gold reads, and how many seconds from a reading the weather readings lie that may be aligned with it.
REACH = {"weather": 0, "traffic": 120, "air": 2}


def _take_messages(spark: SparkSession, log: DataFrame, run: int, root: str) -> DataFrame:
    """The messages of a run: those after the offsets that earlier runs reached.

    The offsets are committed before anything else, so a repeated run takes the
    same messages, whatever has arrived since.
    """
    path, part = f"{root}/runs", ["topic", "kafka_partition"]
    if not history.batch_committed(spark, path, run):
        new = log.select(*part, "kafka_offset")
        if history.path_exists(spark, path):
            reached = spark.read.schema("topic string, kafka_partition int, last long").parquet(path).groupBy(*part).agg(F.max("last").alias("reached"))
            new = new.join(reached, part, "left").where("reached is null or kafka_offset > reached")
        history.append_batch(spark, new.groupBy(*part).agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last")), run, path)
    return log.join(spark.read.parquet(f"{path}/batch_id={run}"), part).where("kafka_offset between first and last")


def _landed(spark: SparkSession, root: str, spec: FeedSpec, run: int | None = None, dates: set[dt.date] | None = None) -> DataFrame:
    """Landed records of a feed, of one run or of some dates; only their folders are read."""
    fmt = "json" if spec.landed_format == "json" else tables.AVRO
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    rows = spark.read.format(fmt).schema(f"{names}, batch_id long, event_date date").load(f"{root}/bronze/{spec.name}")
    if run is not None:
        rows = rows.where(F.col("batch_id") == run)
    if dates is not None:
        rows = rows.where(F.col("event_date").isin(sorted(dates)))
    return rows.select(*spec.field_names)


def _touched_dates(spark: SparkSession, root: str, run: int) -> set[dt.date]:
    """Dates whose aligned rows may change by the records of a run."""
    found: set[dt.date] = set()
    for feed, seconds in REACH.items():
        spec = FEEDS[feed]
        rows = clean.with_site_and_time(clean.cast_to_spec(_landed(spark, root, spec, run), spec), spec, "lenient")
        rows = clean.filter_ranges(clean.filter_required_keys(rows), spec)
        around = F.array(*(C.event_date(F.col("event_ts") + F.make_dt_interval(secs=F.lit(s))) for s in (-seconds, seconds)))
        found |= {r.day for r in rows.select(F.explode(around).alias("day")).distinct().collect()}
    return found


def _aligned(spark: SparkSession, root: str, dates: set[dt.date]) -> DataFrame:
    """Aligned readings of some dates, from all records landed so far."""
    near = dates | {d + dt.timedelta(days=n) for d in dates for n in (-1, 1)}
    return L.gold_base(clean.clean_weather(_landed(spark, root, FEEDS["weather"], dates=dates)),
                       clean.clean_traffic_rows(_landed(spark, root, FEEDS["traffic"], dates=near)),
                       clean.clean_air(_landed(spark, root, FEEDS["air"], dates=near)))


def _different_dates(before: DataFrame, after: DataFrame) -> list[dt.date]:
    """Dates on which two gold tables differ by more than rounding, by the sums of their rows' hashes."""
    kinds = dict(after.dtypes)
    values = [F.round(c, 9) + F.lit(0.0) if kinds[c] == "double" else F.col(c) for c in L.GOLD_COLUMNS]
    # A hash leaves out nulls, so their places count too.
    row = F.xxhash64(*values, *(F.col(c).isNull() for c in L.GOLD_COLUMNS)).cast("decimal(38,0)")
    both = after.select("event_date", row.alias("row")).unionByName(before.select("event_date", (-row).alias("row")))
    return [r.event_date for r in both.groupBy("event_date").agg(F.sum("row").alias("rest")).where("rest <> 0").collect()]


def update_gold(spark: SparkSession, log: DataFrame, run: int, root: str) -> list[dt.date]:
    """Bring the gold table under ``root`` up to date with the messages that ``log`` has gained; returns the rewritten dates.

    ``run`` numbers the runs.  A finished run is not repeated, and one without
    new messages changes nothing.  Offsets must rise with arrival.

    A late reading changes the features of its site's following rows as well.  So
    these are computed anew from the first touched date on, from the aligned
    values that gold holds, but only dates that differ are written.
    """
    tune(spark)
    if history.batch_committed(spark, f"{root}/finished", run):
        return []
    fresh = _take_messages(spark, log, run, root)
    for spec in FEEDS.values():
        day = C.event_date(C.parse_ts_lenient(spec.time_field))
        records = messages.decode_feed(fresh, spec, keep=[]).withColumn("event_date", day).hint("rebalance", "event_date")
        history.append_batch(spark, records, run, f"{root}/bronze/{spec.name}", "json" if spec.landed_format == "json" else tables.AVRO, ["event_date"])

    changed: list[dt.date] = []
    touched = _touched_dates(spark, root, run)
    if touched:
        house, work = L.Lakehouse(root), work_root(spark, "gold-update")
        held = spark.createDataFrame([], GOLD_SCHEMA)
        if history.path_exists(spark, house.gold()):
            held = tables.read_partitioned(spark, house.gold(), held.schema)
        start = F.lit(min(touched))
        base = _aligned(spark, root, touched).unionByName(
            held.where((F.col("event_date") > start) & ~F.col("event_date").isin(sorted(touched))).select(*L.GOLD_BASE))
        earlier = L.latest_rows_per_site(held.where(F.col("event_date") < start).select(*L.GOLD_BASE), windows.FRAME - 1)
        rows = staged(base.withColumn("_prior", F.lit(False)).unionByName(earlier.withColumn("_prior", F.lit(True))), "aligned", work)
        gold = windows.add_gold_features(rows, materialize=False).where("not _prior")
        gold = staged(gold.withColumn("event_date", C.event_date("event_ts")).select(*L.GOLD_COLUMNS), "gold", work)
        changed = sorted(_different_dates(held.where(F.col("event_date") >= start), gold))
        if changed:
            tables.write_partitioned(gold.where(F.col("event_date").isin(changed)), house.gold(), replace="touched")
        drop_work(work)
    history.append_batch(spark, spark.createDataFrame([(d,) for d in changed], "event_date date"), run, f"{root}/finished")
    return changed


def update_gold_from_log(spark: SparkSession, source_dir: str, first_cut: str = "2026-03-28T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Gold features from the message log: a first run up to ``first_cut``, then one for each further UTC day of arrival."""
    tune(spark)
    log, root = ingest.read_log(spark, source_dir), out_dir or work_root(spark, "gold-from-log")
    cut = F.to_timestamp(F.lit(first_cut))
    days = [r.day for r in log.where(F.col("broker_ts") >= cut).select(C.event_date("broker_ts").alias("day")).distinct().orderBy("day").collect()]
    for run, until in enumerate([cut, *(F.date_add(F.lit(day), 1).cast("timestamp") for day in days)]):
        update_gold(spark, log.where(F.col("broker_ts") < until), run, root)
    gold = L.Lakehouse(root).gold()
    none = spark.createDataFrame([], GOLD_SCHEMA)
    return tables.read_partitioned(spark, gold, none.schema) if history.path_exists(spark, gold) else none
