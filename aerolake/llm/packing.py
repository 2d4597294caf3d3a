"""Packing documents into training sequences by minimum bin slack.

Only how many pieces have each length matters for the packing, and there are
no more lengths than tokens in a sequence.  So the plan is made from that
histogram: for each sequence a subset-sum over the lengths still available,
held in the bits of an integer, finds the fullest combination with the longest
piece left, and the same combination is taken as often as the pieces last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.batches import bound_batches, tidied
from aerolake.llm.tokens import TextEncoder, encoded
from aerolake.session import staged, work_root

# Pieces of one length that one task numbers.
NUMBERED_ROWS = 100_000


@dataclass
class Slot:
    """``each`` pieces of one length at ``offset`` in each of a run of sequences."""

    first: int  # number of the first of these pieces among those of their length
    each: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``size``, longest piece included."""
    longest = max(counts)
    room = size - longest
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan(counts: dict[int, int], size: int) -> tuple[dict[int, list[Slot]], int]:
    """Slots for the pieces of each length, and the number of sequences."""
    counts = {k: v for k, v in counts.items() if v}
    used: dict[int, int] = dict.fromkeys(counts, 0)
    slots: dict[int, list[Slot]] = {k: [] for k in counts}
    sequences = 0
    while counts:
        chosen = fullest(counts, size)
        times = min(counts[x] // k for x, k in chosen.items())
        offset = 0
        for length, each in chosen.items():
            slots[length].append(Slot(used[length], each, sequences, offset))
            offset += length * each
            used[length] += each * times
            counts[length] -= each * times
            if not counts[length]:
                del counts[length]
        sequences += times
    return slots, sequences


def pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Token ids of every document, ended by ``end_id``; those longer than ``size`` are cut, the first piece the shorter."""
    names = ["row", "doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = TextEncoder.shared(tokenizer), TaskContext.get().partitionId() << 40
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            documents = zip(batch["doc_id"].to_pylist(), encoded(batch["text"], encoder, end_id))
            while some := list(islice(documents, 1024)):
                out: list[list] = [[] for _ in names]
                for doc_id, ids in some:
                    total = len(ids) // 4
                    bounds = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        for column, value in zip(out, (row, doc_id, k, a, b - a, ids[4 * a: 4 * b])):
                            column.append(value)
                        row += 1
                yield pa.record_batch([pa.array(x, t) for x, t in zip(out, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidied(cut), "row long, doc_id long, piece int, start long, length long, ids binary")


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian, 32 bits
    each) with their ``ids_crc32``, and its place: ``sequence_id`` and ``offset``.

    A null or empty text is its end token alone.  Every row is packed, also
    repeated ones and those without ``doc_id``.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    folder = work_root(docs.sparkSession, "packing")
    made = staged(pieces(docs, tokenizer, end_id, size).withColumn("ids_crc32", F.crc32("ids")), "pieces", folder)

    # Number the pieces of each length: within blocks, then by what earlier blocks hold.
    total = made.count()
    block = F.pmod(F.xxhash64("row"), F.lit(total // NUMBERED_ROWS + 1))
    small = made.select("row", "length", block.alias("block"))
    sizes = staged(small.groupBy("length", "block").count(), "sizes", folder)
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("row")) - 1
    numbered = small.withColumn("number", within).join(offsets, ["length", "block"]).select(
        "row", "length", (F.col("number") + F.col("earlier")).alias("number"))

    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, _ = plan(counts, size)
    table = {k: np.array([[s.first, s.each, s.sequence, s.offset] for s in v], np.int64).T for k, v in slots.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for k in np.unique(length):
                own = np.flatnonzero(length == k)
                first, each, start, begin = table[int(k)]
                slot = np.searchsorted(first, number[own], "right") - 1
                run, inside = np.divmod(number[own] - first[slot], each[slot])
                sequence[own], offset[own] = start[slot] + run, begin[slot] + inside * k
            yield pa.record_batch([batch["row"], pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"])

    places = numbered.mapInArrow(placed, "row long, sequence_id long, offset long")
    return made.join(places, "row").select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset")
