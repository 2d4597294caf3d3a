"""Streaming sinks and query runner.

Every sink is idempotent per micro-batch id, so a batch replayed after a
failure or restart leaves the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake.sources import history, store
from aerolake.sources.cell_log import CellLog


def start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, fmt: str = "parquet", output_mode: str = "append",
          trigger: dict | None = None, name: str | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start a query with a checkpoint, writing through ``sink`` or to a file folder.

    Stateful operators keep the partition count they start with (it is stored
    in the checkpoint), and unlike batch shuffles it is not coalesced at run
    time.  A new query therefore starts with ``state_partitions`` partitions,
    by default the cluster's default parallelism; the session's own setting is
    restored once the query has started.
    """
    spark = df.sparkSession
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    parts = state_partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        if sink is not None:
            return writer.foreachBatch(sink).start()
        return writer.format(fmt).start(path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def drains(trigger: dict | None) -> bool:
    """Whether a query with this trigger ends by itself once it has read what is there."""
    return not trigger or "availableNow" in trigger or "once" in trigger


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_cells_sink(cells: CellLog, part: str, tie_break: list[str] = ()) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: put each site's newest reading of the batch into its part of the latest-value store."""

    def write(batch: DataFrame, batch_id: int) -> None:
        cells.apply(part, store.LAYOUTS[part].cells(store.newest_rows(batch, tie_break)))

    return write


def history_sink(spark: SparkSession, history_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: append the batch to a history table once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        history.append_batch(spark, batch, batch_id, history_path)

    return write
