"""Benchmark passages in training texts, found with spaced seeds.

A seed is the hash of some words of a short run; the others may differ.  Seeds
of texts and benchmark items are joined, and where they meet the words around
them are compared position by position, so passages with replaced words count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.batches import bound_batches, tidied

# Words compared on either side of a seed.
AROUND = 32

# Seeds whose surroundings are laid out at once; it bounds memory only.
SEEDS_AT_ONCE = 4096

# An overlap: so many words in a row (or the whole item, if shorter), of which this share is equal in place.
OVERLAP = 13
EQUAL_SHARE = 0.75

# Word positions that each seed looks at.  Whichever 3 of 13 words are replaced, one of these fits between them.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 3, 7, 9, 10), (0, 2, 3, 5, 7, 8), (0, 1, 2, 7, 8, 9), (0, 1, 3, 4, 6, 7))


@cache
def masks_of(size: int) -> tuple[tuple[int, ...], ...]:
    """Word positions of the seeds of items with ``size`` words: one has only equal words in every overlap."""
    if size >= OVERLAP:
        return MASKS
    equal = ceil(EQUAL_SHARE * size)
    missed = {frozenset(c) for c in combinations(range(size), size - equal)}
    masks = [frozenset(c) for c in combinations(range(size), min(equal, 6))]
    chosen = []
    while missed:
        best = max(masks, key=lambda mask: sum(mask.isdisjoint(c) for c in missed))
        missed = {c for c in missed if not best.isdisjoint(c)}
        chosen.append(tuple(sorted(best)))
    return tuple(chosen)

# Bits of the filter that tells which seeds any item has; its size never grows, and it only spares work.
FILTER_BITS = 27


def _seeds(column: pa.Array, known: np.ndarray | None, masks: dict[int, tuple[tuple[int, ...], ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, word position, seed and surrounding words of the seeds that ``known`` may hold (all without it).

    ``masks`` has the seeds' word positions by the size of items; 13 stands for all longer ones.
    """
    for first, _, flat, bounds in W.text_blocks(column):
        words, begin = W.hashed_words(flat, bounds, fold=True)
        text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        own_size = np.minimum(np.diff(begin), OVERLAP)[text]
        short = np.concatenate([np.zeros(AROUND, np.uint32), (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(AROUND + OVERLAP, np.uint32)])
        for size, m, mask in ((n, m, mask) for n, own in masks.items() for m, mask in enumerate(own)):
            lead, mask = mask[0], [p - mask[0] for p in mask]
            at = np.arange(len(words))
            at = at[at + mask[-1] < begin[1:][text]]
            if known is None:
                at = at[own_size[at] == size]
                if size < OVERLAP:
                    at = at[at == begin[text[at]] + lead]
            if not len(at):
                continue
            keys = np.full(len(at), size << 32 | m + 1, np.uint64)
            for k, offset in enumerate(mask):
                keys += words[at + offset] * W.PLACES[k]
            keys = W.mix(keys)
            hit = at
            if known is not None:
                bit = keys >> np.uint64(64 - FILTER_BITS)
                found = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                keys, hit = keys[found], at[found]
            for k in range(0, len(hit), SEEDS_AT_ONCE):
                own = hit[k: k + SEEDS_AT_ONCE]
                window = own[:, None] + np.arange(2 * AROUND + OVERLAP)
                real = (window - AROUND >= begin[text[own]][:, None]) & (window - AROUND < begin[text[own] + 1][:, None])
                yield first + text[own], own - begin[text[own]], keys[k: k + SEEDS_AT_ONCE].view(np.int64), np.where(real, short[window], np.uint32(0))


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of surroundings that overlap enough, with the most equal words of any stretch and where it begins."""
    for batch in batches:
        if not batch.num_rows:
            continue
        # Near seeds that lay text and item side by side in the same way see the same overlaps: one of them is enough.
        at, item = batch["at"].to_numpy(), batch["item_id"]
        about = (batch["row"].to_numpy(), item.fill_null(0).to_numpy(), item.is_null().to_numpy(zero_copy_only=False), at - batch["item_at"].to_numpy(), at // AROUND)
        key = np.zeros(batch.num_rows, np.uint64)
        for part in about:
            key = W.mix(key + part.astype(np.int64).view(np.uint64))
        batch = batch.take(pa.array(np.unique(key, return_index=True)[1]))
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("around", "item_around"))
        equal = np.concatenate([np.zeros((len(a), 1), np.int64), np.cumsum((a == b) & (a > 0), axis=1)], axis=1)
        length = np.minimum(OVERLAP, batch["item_words"].to_numpy())
        best, place = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for n in np.unique(length):
            own = np.flatnonzero(length == n)
            stretch = equal[own, n:] - equal[own, :-n]
            place[own] = stretch.argmax(axis=1)
            best[own] = stretch.max(axis=1)
        good = best >= np.ceil(EQUAL_SHARE * length)
        start = np.maximum(batch["at"].to_numpy() - AROUND + place, 0)
        yield pa.record_batch([batch["doc_id"], batch["item_id"], pa.array(best), pa.array(start)],
                              ["doc_id", "item_id", "equal_words", "first_word"]).filter(pa.array(good))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds a passage of a benchmark item: ``doc_id`` and its ``matches``, an array of
    ``item_id``, ``equal_words`` and ``first_word`` (the word of the document where the overlap begins).

    A passage is 13 words in a row, or all words of a shorter item, of which
    three quarters are equal in place.

    Words are runs of non-space characters, with A to Z lower-cased.  Null and
    empty texts match nothing; rows without ``doc_id`` share one row; repeated
    rows and items change nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    masks = {n: masks_of(n) for n in range(1, OVERLAP + 1)}

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(W.hashed_words(flat, bounds)[1]) for _, _, flat, bounds in W.text_blocks(batch["text"]))])
            for row, at, keys, around in _seeds(batch["text"], None, masks):
                yield pa.record_batch([pa.array(keys), batch["item_id"].take(pa.array(row)), pa.array(at), pa.array(sizes[row]), pa.array([x.tobytes() for x in around], pa.binary())],
                                      ["seed", "item_id", "item_at", "item_words", "item_around"])

    items = benchmark.select(F.col("item_id").cast("long"), "text").dropDuplicates().mapInArrow(
        tidied(of_items), "seed long, item_id long, item_at long, item_words long, item_around binary")

    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    held = items.select(F.shiftright(bit, 3).alias("byte"), F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 7 as int))").alias("bit"), F.least("item_words", F.lit(OVERLAP)).alias("size"))
    cells = held.groupBy("byte").agg(F.bit_or("bit").alias("bits"), F.collect_set("size").alias("sizes")).toPandas()
    present = {n: masks[n] for n in sorted({int(n) for sizes in cells["sizes"] for n in sizes})}
    places, values = cells["byte"].to_numpy(np.int64), cells["bits"].to_numpy(np.uint8)

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        known[places] = values
        before = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, at, keys, around in _seeds(batch["text"], known, present):
                yield pa.record_batch([pa.array(keys), batch["doc_id"].take(pa.array(row)), pa.array(before + row), pa.array(at), pa.array([x.tobytes() for x in around], pa.binary())],
                                      ["seed", "doc_id", "row", "at", "around"])
            before += batch.num_rows

    hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidied(of_texts), "seed long, doc_id long, row long, at long, around binary")
    found = hits.join(items, "seed").mapInArrow(tidied(_overlaps), "doc_id long, item_id long, equal_words long, first_word long")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("equal_words", (-F.col("first_word")).alias("back"))).alias("best"))
    return best.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "item_id", F.col("best.equal_words").alias("equal_words"), (-F.col("best.back")).alias("first_word")))).alias("matches"))
