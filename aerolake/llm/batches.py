"""Helpers for Arrow functions that run over the partitions of a DataFrame."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 32 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small where texts are long: a batch ends at a number of bytes, not only of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def tidied(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The Arrow function, returning memory to the system at its end: workers outlive their tasks and would keep it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows that arrive sorted by ``keys`` in pieces that hold whole groups, with the groups' bounds."""
    kept: list[pa.RecordBatch] = []

    def starts(batch: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(batch.num_rows, bool)
        new[:1] = True
        for k in keys:
            values = batch[k].to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        if kept and all(kept[0][k][0] == batch[k][0] == batch[k][-1] for k in keys):
            kept.append(batch)  # the open group goes on through the whole batch
            continue
        joined = pa.concat_batches([*kept, batch])
        at = starts(joined)
        if len(at) > 1:
            yield joined.slice(0, at[-1]), at
        kept = [joined.slice(at[-1])]
    if kept:
        joined = pa.concat_batches(kept)
        yield joined, np.append(starts(joined), joined.num_rows)


def block_pairs(df: DataFrame, parts: Column, key: Column) -> DataFrame:
    """Split large groups into ``parts`` blocks and copy each row to every pair (``i``, ``j``) its block is in.

    Any two rows of a group meet in at least one pair, and no task has to hold
    more than two blocks.
    """
    at = F.pmod(F.xxhash64(key, F.lit(7)), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (df.withColumn("i", at).withColumn("j", other)
            .withColumns({"i": F.least("i", "j"), "j": F.greatest("i", "j")}))
