"""Newest-row and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str = "event_ts",
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep the newest row per key; ties go to the first by ``tie_break`` ascending, nulls last.

    ``row_number() == 1`` is planned with a partial per-key limit ahead of the
    shuffle, so each task forwards at most one row per key it has seen, however
    many rows a busy key holds.
    """
    order = [F.col(time_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def topk_recent(df: DataFrame, k: int = 5, time_col: str = "event_ts") -> DataFrame:
    """The k newest rows, newest first (a distributed top-k, no global sort)."""
    return df.orderBy(F.col(time_col).desc_nulls_last()).limit(k)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in whatever order the scan yields them."""
    return df.limit(n)


def slot_ends(df: DataFrame, seconds: int, keys: Sequence[str] = ("lat", "lon"), time_col: str = "event_ts") -> DataFrame:
    """Each key's first and last row in every time slot of so many seconds.

    A closed interval of that length which holds any row of a key holds one of these.
    """
    row = F.struct(*df.columns)
    ends = F.array_distinct(F.array(F.min_by(row, time_col), F.max_by(row, time_col)))
    slot = F.floor(F.unix_seconds(time_col) / F.lit(seconds))
    return df.groupBy(*keys, slot.alias("_slot")).agg(ends.alias("_ends")).select(F.inline("_ends"))
