"""Near-duplicate documents by b-bit MinHash.

Documents are sets of five-word shingles.  Banded minima name candidate
buckets; packed low bits of the minima estimate the similarity of documents in
a bucket, corrected for bits that agree by chance; whole shingle sets then
confirm every link.  Exact copies are folded into one document first, and only
a spanning forest of links leaves a task, so large groups of copies cost no
more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.batches import block_pairs, bound_batches, tidied, whole_groups
from aerolake.llm.components import components
from aerolake.session import staged, work_root

SHINGLE = 5
PERCENT = 75

# 32 bands of 4 minima miss a pair of similarity 0.75 with probability 5e-6.
BANDS, ROWS = 32, 4
# Four bits of each of the 128 minima put an estimate 5 deviations below 0.75 at 0.55.
BITS = 4
LEAST_ESTIMATE = 0.55

# What one task holds at once: rows of a bucket, shingles of a family.
BUCKET_ROWS = 50_000
FAMILY_SHINGLES = 2_000_000

_rng = np.random.Generator(np.random.PCG64(7))
_TIMES = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_PLUS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """First row, end row and the sorted shingle set of each text between them."""
    for first, end, flat, bounds in W.text_blocks(column):
        made, begin = W.shingles(*W.hashed_words(flat, bounds, fold=True), SHINGLE)
        yield first, end, [np.unique(made[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each of 128 permutations of each set; sets must not be empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begin = np.cumsum([0, *(len(x) for x in sets[:-1])])
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(flat * _TIMES[k] + _PLUS[k], begin)
    return out


def packed(low: np.ndarray) -> np.ndarray:
    """The low bits of the minima, two to a byte."""
    low = (low ^ (low >> 16)).astype(np.uint8) & 15
    return low[:, ::2] | low[:, 1::2] << 4


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed bits: count fields that differ, then take out the 1 in 16 that agree by chance."""
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    differ = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)
    chance = 0.5**BITS
    return (1 - differ / (BANDS * ROWS) - chance) / (1 - chance)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: set size, a digest of the set, band keys and packed bits; null where there are no shingles."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, sets in shingle_sets(batch["text"]):
                full = [i for i, x in enumerate(sets) if len(x)]
                shape, bands, bits = ([None] * len(sets) for _ in range(3))
                if full:
                    low = minima([sets[i] for i in full])
                    keys = np.zeros((len(full), BANDS), np.uint64)
                    for r in range(ROWS):
                        keys = W.mix(keys + low[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 40))
                    low = packed(low)
                    for i, row, own in zip(full, keys.view(np.int64), low):
                        x = sets[i]
                        shape[i] = np.array([x.sum(), W.mix(x ^ np.uint64(99)).sum(), len(x)], np.uint64).tobytes()
                        bands[i], bits[i] = row, own.tobytes()
                yield pa.record_batch([
                    batch["doc_id"][first:end], pa.array([len(x) for x in sets], pa.int64()), pa.array(shape, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary()),
                ], ["doc_id", "n_shingles", "shape", "bands", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidied(sketched), "doc_id long, n_shingles long, shape binary, bands array<long>, bits binary")


def _bucket_rows(single: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``size`` and ``bits`` for each bucket that a document shares with others."""
    keys = single.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    # Spark takes the exploded keys for as small as the arrays they come from and would broadcast them.
    return keys.join(shared.hint("merge"), "key").join(single.select("doc_id", "bits").hint("merge"), "doc_id")


def _forest(near, n: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the graph whose neighbours of i among given nodes are ``near(i, nodes)``."""
    left = np.arange(n)
    while len(left):
        root, left = left[0], left[1:]
        open_ = [root]
        while open_ and len(left):
            hit = near(open_.pop(), left)
            found, left = left[hit], left[~hit]
            open_ += found.tolist()
            yield from ((x, root) for x in found.tolist())


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets that the packed bits make likely, as a forest for each bucket."""
    for rows, at in whole_groups(batches, ["key", "i", "j"]):
        ids = rows["doc_id"].to_numpy()
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
        sizes = np.diff(at)
        hub = np.repeat(at[:-1], sizes)
        close = estimate(bits, bits[hub]) >= LEAST_ESTIMATE
        a, b = [ids[close]], [ids[hub[close]]]
        apart = np.add.reduceat(~close, at[:-1]) if len(sizes) else []
        for g in np.flatnonzero((apart > 0) & (sizes > 2)):
            own = slice(at[g], at[g + 1])
            near = bits[own]
            links = list(_forest(lambda i, nodes: estimate(near[i], near[nodes]) >= LEAST_ESTIMATE, len(near)))
            if links:
                x, y = np.array(links).T
                a.append(ids[own][x])
                b.append(ids[own][y])
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within families that whole shingle sets confirm, as a forest for each family."""
    for rows, at in whole_groups(batches, ["family", "i", "j"]):
        ids = rows["doc_id"].to_numpy()
        for first, end in zip(at[:-1], at[1:]):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"][first:end]]
            sizes = np.array([len(x) for x in sets])
            _, flat = np.unique(np.concatenate(sets), return_inverse=True)
            begin = np.cumsum(sizes) - sizes
            member = np.zeros(flat.max() + 1, bool)

            def near(i: int, nodes: np.ndarray) -> np.ndarray:
                own = flat[begin[i]: begin[i] + sizes[i]]
                member[own] = True
                if len(nodes) * 2 > len(sizes):
                    both = np.add.reduceat(member[flat], begin, dtype=np.int64)[nodes]
                else:
                    both = np.array([np.count_nonzero(member[flat[begin[k]: begin[k] + sizes[k]]]) for k in nodes], np.int64)
                member[own] = False
                return 100 * both >= PERCENT * (sizes[nodes] + sizes[i] - both)

            links = np.array(list(_forest(near, len(sets))), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(ids[first:end][links[:, 0]]), pa.array(ids[first:end][links[:, 1]])], ["a", "b"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, sets in shingle_sets(batch["text"]):
            yield pa.record_batch([*(batch[c][first:end] for c in ("family", "parts", "doc_id")), pa.array([x.tobytes() for x in sets], pa.binary())],
                                  ["family", "parts", "doc_id", "shingles"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for one document of each component).

    ``component_id`` is the smallest ``doc_id`` reachable over links.  A null or
    empty text is linked with nothing.  A row without ``doc_id`` is kept only if
    no row with one has the same shingles.  Repeated rows share one verdict.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = work_root(spark, "near-duplicates")
    found = staged(sketches(docs), "sketches", folder)

    # Documents with equal shingle sets count as one, under their smallest id.
    first = staged(found.where("shape is not null").groupBy("shape").agg(F.min("doc_id").alias("first_id")), "first", folder)
    single = found.where("shape is not null").join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    met = block_pairs(_bucket_rows(single), F.ceil(F.col("size") / BUCKET_ROWS), F.col("doc_id")).select("key", "i", "j", "doc_id", "bits")
    likely = met.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "doc_id").mapInArrow(tidied(_likely_links), "a long, b long")
    families = components(likely)

    # Every document of a family, the smallest included, with the family's number of blocks.
    members = families.select(F.col("id").alias("doc_id"), F.col("root").alias("family")).unionByName(
        families.select(F.col("root").alias("doc_id"), F.col("root").alias("family")).distinct())
    sizes = members.join(single.select("doc_id", "n_shingles"), "doc_id").groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES).alias("parts"))
    members = staged(members.join(sizes, "family"), "members", folder)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    sets = texts.mapInArrow(tidied(_with_shingles), "family long, parts long, doc_id long, shingles binary")
    sets = block_pairs(sets, F.col("parts"), F.col("doc_id")).drop("parts")
    linked = sets.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(tidied(_true_links), "a long, b long")
    roots = components(linked)

    of_shape = first.join(roots, first["first_id"] == roots["id"], "left").select(
        "shape", F.coalesce("root", "first_id").alias("root"))
    return found.select("doc_id", "n_shingles", "shape").join(of_shape, "shape", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
