"""How far the distribution of each measure has moved since a reference period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import staged

# Each measure's values are cut into about so many ranges, whose running counts are taken apart.
RANGES = 200


def _running(amount: Column | str, keys: Sequence[str], order: str, last: int = Window.currentRow) -> Column:
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
    return F.coalesce(F.sum(amount).over(window), F.lit(0))


def measure_drift(df: DataFrame, measures: Sequence[str], day: str) -> DataFrame:
    """Each measure's change per day against the reference rows, those whose ``day`` is null.

    ``training_null_share`` and ``null_share`` are the shares of rows without a
    value; NaN counts as none.  ``distance`` is the largest difference between
    the two cumulative distributions, with values rounded to six decimals.

    Rows are first counted per distinct value.  Running counts are taken within
    ranges of values and added up over the ranges, so no task holds a measure.
    """
    number = lambda m: F.round(F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")), 6)
    each = F.array(*[F.struct(F.lit(m).alias("feature"), number(m).alias("value")) for m in measures])
    counts = staged(df.select(F.col(day).alias("day"), F.inline(each)).groupBy("feature", "day", "value").agg(F.count("*").alias("n")), "value-counts")

    totals = counts.groupBy("feature", "day").agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"))
    before = totals.where("day is null").select("feature", F.col("n_rows").alias("old_rows"), F.col("n_values").alias("old_values"))
    after = totals.where("day is not null").join(F.broadcast(before), "feature", "left")  # one row for each measure

    cuts = counts.where("value is not null").groupBy("feature").agg(
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "feature").where("value is not null").withColumn(
        "range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    old = F.when(F.col("day").isNull(), F.col("n")).otherwise(0)
    values = placed.groupBy("feature", "range", "value").agg(
        F.sum(old).alias("old"), F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "n"))).alias("days"))
    old_ranges = placed.groupBy("feature", "range").agg(F.sum(old).alias("old")).select(
        "feature", "range", _running("old", ["feature"], "range", -1).alias("old_below"))
    new_ranges = placed.where("day is not null").groupBy("feature", "day", "range").agg(F.sum("n").alias("n")).select(
        "feature", "day", "range", _running("n", ["feature", "day"], "range", -1).alias("new_below"))

    upto = values.withColumn("old_upto", _running("old", ["feature", "range"], "value")).select("feature", "range", "value", "old", "old_upto", F.inline("days"))
    both = upto.withColumn("new_upto", _running("n", ["feature", "day", "range"], "value")).join(old_ranges, ["feature", "range"]).join(
        new_ranges, ["feature", "day", "range"]).join(F.broadcast(before), "feature", "left").join(totals.select("feature", "day", "n_values"), ["feature", "day"])
    olds, news = F.col("old_upto") + F.col("old_below"), F.col("new_upto") + F.col("new_below")
    # Between two values of a day its distribution stands still, so the extremes are at and just before its values.
    gap = lambda a, b: F.abs(F.try_divide(a, F.col("old_values")) - F.try_divide(b, F.col("n_values")))
    widest = both.groupBy("feature", "day").agg(F.max(F.greatest(gap(olds, news), gap(olds - F.col("old"), news - F.col("n")))).alias("distance"))
    missing = lambda some, every: 1 - F.try_divide(F.col(some), F.col(every))
    return after.join(widest, ["feature", "day"], "left").select(
        "feature", F.col("day").alias(day), missing("old_values", "old_rows").alias("training_null_share"), missing("n_values", "n_rows").alias("null_share"), "distance")
