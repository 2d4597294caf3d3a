"""Exact repeats across a corpus, by a distributed merge sort of sampled suffixes.

Every string of 400 bytes is assigned to one anchor inside it, the place whose
next 64 bytes have the smallest hash, so equal strings have equal anchors.
Suffixes at anchors whose 64 bytes occur again are sorted in runs, front-coded
and exchanged; loser trees combine the runs and never compare a prefix that is
known to be shared.  The common prefixes of neighbours then bound which strings
can occur twice, and hashes of those strings settle it.

Suffixes at one anchor have to meet in one place.  Where they are very many, the
strings around the anchor are dealt out and counted one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.batches import bound_batches, whole_groups
from aerolake.session import staged, work_root

LENGTH = 400
GRAM = 64

# Suffixes of one run, and suffixes that are merged together.
RUN_SUFFIXES = 20_000
MERGED_SUFFIXES = 20_000

# Anchors with more suffixes than this are not merged; their strings are counted by hash.
COMMON_ANCHOR = 1_000

# Strings that start within so many bytes share all but the ends; what they share is counted first.
STEP = 50

# Longer texts are searched in overlapping parts; anchors leave 24 bits for a place within a part.
PART_BYTES = 4 << 20
_PLACE = np.uint64((1 << 24) - 1)


def _rolled(flat: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, built from runs of powers of two."""
    powers = {1: W._BYTE[flat]}
    width = 1
    while width * 2 <= size:
        x = powers[width]
        powers[width * 2] = x[:-width] * np.uint64(pow(W._BASE, width, 2**64)) + x[width:]
        if not size & width:
            del powers[width]
        width *= 2
    n, at, out = len(flat) - size + 1, 0, np.zeros(len(flat) - size + 1, np.uint64)
    for width in sorted((w for w in powers if size & w), reverse=True):
        out = out * np.uint64(pow(W._BASE, width, 2**64)) + powers[width][at: at + n]
        at += width
    return W.mix(out)


def anchors(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first and last string, anchor (places in ``flat``) and the anchor's hash."""
    if len(flat) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    grams = _rolled(flat, GRAM)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(flat) - LENGTH + 1], least[span - width: span - width + len(flat) - LENGTH + 1])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    real = np.flatnonzero(np.arange(len(least)) + LENGTH <= bounds[1:][text])
    if not len(real):
        return anchors(flat[:0], bounds[:1])
    place = (least[real] & _PLACE).astype(np.int64)
    new = np.concatenate([[True], (np.diff(place) != 0) | (np.diff(text[real]) != 0)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(real)]]) - 1
    return text[real[first]], real[first], real[last], place[first], grams[place[first]]


def _parts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, place of the first byte in its text, bytes and text bounds; long texts come in overlapping parts."""
    for first, _, flat, bounds in W.text_blocks(column, min(W.BLOCK_BYTES, PART_BYTES)):
        for at in range(0, max(len(flat) - LENGTH + 1, 1), PART_BYTES):
            if len(flat) <= PART_BYTES + LENGTH:
                yield first, 0, flat, bounds
                break
            part = flat[at: at + PART_BYTES + LENGTH - 1]  # only a single text is this long
            yield first, at, part, np.array([0, len(part)])


def _shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    step = 16
    while known < end and a[known: known + step] == b[known: known + step]:
        known = min(known + step, end)
        step *= 2
    while step > 1 and known < end:
        step //= 2
        if a[known: known + step] == b[known: known + step]:
            known = min(known + step, end)
    return min(known, end)


def merged(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge sorted front-coded runs with a loser tree: yields run, number in it, common prefix with the last, string.

    Each waiting string has the length of the prefix it shares with the last
    winner.  Of two, that with the longer one is smaller; only if the lengths
    are equal are bytes compared, and only after that prefix.
    """
    k = max(len(runs), 1)
    heads: list[bytes | None] = [r[0][1] if r else None for r in runs] or [None]
    common, number = [0] * k, [0] * k
    tree = [-1] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's common prefix becomes that with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        both = _shared(heads[a], heads[b], common[a])
        win, lose = (a, b) if heads[a][both:both + 1] <= heads[b][both:both + 1] else (b, a)
        common[lose] = both
        return win, lose

    def build(node: int) -> int:
        if node >= k:
            return node - k
        win, tree[node] = play(build(2 * node), build(2 * node + 1))
        return win

    top = build(1) if k > 1 else 0
    while heads[top] is not None:
        string = heads[top]
        yield top, number[top], common[top], string
        number[top] += 1
        if number[top] < len(runs[top]):
            shared, rest = runs[top][number[top]]
            heads[top], common[top] = string[:shared] + rest, shared
        else:
            heads[top] = None
        node = (top + k) // 2
        while node:
            top, tree[node] = play(top, tree[node])
            node //= 2


def _wanted_anchors(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes, int, int, int, int]]:
    """Text key, place of the bytes in their text, bytes, first and last string, anchor and its hash, where ``grams`` has the hash."""
    keys, wanted = batch["key"].to_pylist(), batch["grams"]
    for row, base, flat, bounds in _parts(batch["text"]):
        text, first, last, place, grams = anchors(flat, bounds)
        data, grams = flat.tobytes(), grams.view(np.int64)
        ends = np.searchsorted(text, np.arange(len(bounds)))
        for t in range(len(bounds) - 1):
            own = slice(ends[t], ends[t + 1])
            hit = np.flatnonzero(np.isin(grams[own], wanted[row + t].values.to_numpy())) + own.start
            for i, j, a, g in zip(first[hit].tolist(), last[hit].tolist(), place[hit].tolist(), grams[hit].tolist()):
                yield keys[row + t], base - int(bounds[t]), data, i, j, a, g


def _runs(parts: int):
    """Sorted front-coded runs of the suffixes at wanted anchors.

    Each suffix has the bytes before its anchor that its strings need (``ahead``)
    and its holders: text key and first string.  Equal ones of a run are one row.
    """
    names = ["part", "run", "n", "shared", "rest", "ahead", "strings", "holders"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]

    def close(found: dict, run: int) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in names]
        before, part, n = b"", -1, 0
        for (own, suffix, ahead, strings), holders in sorted(found.items()):
            if own != part:
                before, part, n = b"", own, 0
            shared = _shared(before, suffix)
            for column, value in zip(columns, (own, run, n, shared, suffix[shared:], ahead, strings, np.array(holders, np.int64).tobytes())):
                column.append(value)
            before, n = suffix, n + 1
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, found = TaskContext.get().partitionId() << 20, {}
        for batch in batches:
            for key, base, data, i, j, a, g in _wanted_anchors(batch):
                found.setdefault((g % parts, data[a: j + LENGTH], data[i:a], j - i + 1), []).append((key, base + i))
                if len(found) >= RUN_SUFFIXES:
                    yield close(found, run)
                    run, found = run + 1, {}
        if found:
            yield close(found, run)

    return cut


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part and report the spans of strings that occur more than once."""
    for rows, at in whole_groups(batches, ["part"]):
        for begin, end in zip(at[:-1], at[1:]):
            own = rows.slice(begin, end - begin)
            number = own["run"].to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            coded = list(zip(own["shared"].to_pylist(), own["rest"].to_pylist()))
            ahead, counts = own["ahead"].to_pylist(), own["strings"].to_pylist()
            holders = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 2) for x in own["holders"]]
            order, common, pieces = [], [], []
            for run, n, shared, suffix in merged([coded[a:b] for a, b in zip(starts[:-1], starts[1:])]):
                order.append(starts[run] + n)
                common.append(shared)
                pieces.append(suffix)
            # The longest prefix shared with any other suffix is shared with a neighbour.
            common = np.array([*common, 0])
            longest = np.maximum(common[:-1], common[1:])
            several = np.array([len(holders[i]) > 1 for i in order])
            before = np.array([len(ahead[i]) for i in order])
            # Strings that start k bytes before the anchor need 400 - k bytes after it in common.
            possible = np.clip(before - (LENGTH - longest) + 1, 0, np.array([counts[i] for i in order]))
            data, keys, place, need = [], [], 0, np.flatnonzero((possible > 0) | several)
            entry, string = [], []
            for e in need:
                i = order[e]
                text = ahead[i] + pieces[e]
                n = counts[i] if several[e] else int(possible[e])
                data.append(text)
                entry.append(np.full(n, e))
                string.append(np.arange(n))
                keys.append(np.arange(place, place + n))
                place += len(text)
            if not len(need):
                continue
            entry, string = np.concatenate(entry), np.concatenate(string)
            hashes = _rolled(np.frombuffer(b"".join(data), np.uint8), LENGTH)[np.concatenate(keys)]
            _, where, times = np.unique(hashes, return_inverse=True, return_counts=True)
            hit = (times[where] > 1) | several[entry]
            entry, string = entry[hit], string[hit]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(entry) != 0) | (np.diff(string) != 1)])) if len(entry) else []
            out: list[tuple[int, int, int]] = []
            for a, b in zip(new, [*new[1:], len(entry)]):
                for key, start in holders[order[entry[a]]].tolist():
                    out.append((key, start + int(string[a]), start + int(string[b - 1]) + LENGTH))
            if out:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], ["key", "start", "end"])


_CONTEXT = "gram long, context long, ahead long, strings long, data binary, keys array<long>, starts array<long>"


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that strings with one anchor cover, by their hash, and where they are; equal ones of a run are one row."""
    names = [c.split()[0] for c in _CONTEXT.split(", ")]
    types = [*[pa.int64()] * 4, pa.binary(), *[pa.list_(pa.int64())] * 2]

    def close(found: dict) -> pa.RecordBatch:
        rows = [(*about, keys, starts) for about, (keys, starts) in found.items()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found, n = {}, 0
    for batch in batches:
        for key, base, data, i, j, a, g in _wanted_anchors(batch):
            covered = data[i: j + LENGTH]
            context = int.from_bytes(hashlib.blake2b(covered, digest_size=8).digest(), "little", signed=True)
            keys, starts = found.setdefault((g, context, a - i, j - i + 1, covered), ([], []))
            keys.append(key)
            starts.append(base + i)
            n += 1
            if len(found) >= RUN_SUFFIXES or n >= 10 * RUN_SUFFIXES:
                yield close(found)
                found, n = {}, 0
    if found:
        yield close(found)


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of what all strings have in common that start within one step, counted from the anchor; ``steps`` has the step's bit."""
    for batch in batches:
        for first, end, flat, bounds in W.text_blocks(batch["data"]):
            own = batch.slice(first, end - first)
            ahead, strings = own["ahead"].to_numpy(), own["strings"].to_numpy()
            low = (ahead - strings + 1) // STEP
            n = ahead // STEP - low + 1
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[row]
            hashes = _rolled(flat, LENGTH - STEP + 1)[bounds[row] + ahead[row] - step * STEP]
            yield pa.record_batch([own["gram"].take(pa.array(row)), own["context"].take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(1 << step)],
                                  ["gram", "context", "hash", "steps"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings that start within the given steps."""
    for batch in batches:
        for first, end, flat, bounds in W.text_blocks(batch["data"]):
            own = batch.slice(first, end - first)
            n = own["strings"].to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            step = (own["ahead"].to_numpy()[row] - at) // STEP
            some = own["steps"].to_numpy()[row] >> step & 1 > 0
            row, at = row[some], at[some]
            hashes = _rolled(flat, LENGTH)[bounds[row] + at]
            yield pa.record_batch([own["gram"].take(pa.array(row)), own["context"].take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(at)],
                                  ["gram", "context", "hash", "at"])


def _recurring(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """The rows whose ``hash`` occurs again at the same anchor.  Both sides of the join are tables, so a frequent hash can be split."""
    return rows.join(staged(rows.groupBy("gram", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n"), name, folder), ["gram", "hash"])


def _common_spans(texts: DataFrame, folder: str) -> DataFrame:
    """Spans of strings that occur more than once at anchors with very many suffixes: ``key``, ``start``, ``end``.

    No step gathers what one anchor has: bytes, shared parts and strings are each dealt out by their own hash.
    """
    own = ["gram", "context"]
    held = staged(texts.mapInArrow(_contexts, _CONTEXT), "contexts", folder)
    different = held.groupBy(own).agg(*[F.first(c).alias(c) for c in ("ahead", "strings", "data")])
    different = staged(different, "different-contexts", folder)
    shared = staged(different.mapInArrow(_shared_parts, "gram long, context long, hash long, steps long"), "shared-parts", folder)
    steps = _recurring(shared, "recurring-parts", folder).groupBy(own).agg(F.bit_or("steps").alias("steps"))
    strings = staged(different.join(steps, own).mapInArrow(_strings, "gram long, context long, hash long, at long"), "strings", folder)
    island = F.col("at") - F.row_number().over(Window.partitionBy(own).orderBy("at"))
    again = _recurring(strings, "recurring-strings", folder).select(*own, "at", island.alias("island")).groupBy(*own, "island").agg(
        F.min("at").alias("first"), F.max("at").alias("last")).drop("island")
    copies = held.groupBy(own).agg(F.sum(F.size("keys")).alias("n"), F.first("strings").alias("strings")).where("n > 1").select(
        *own, F.lit(0).cast("long").alias("first"), (F.col("strings") - 1).alias("last"))
    every = staged(again.unionByName(copies), "recurring", folder)
    return held.select(*own, F.arrays_zip("keys", "starts").alias("held")).join(every, own).select("first", "last", F.inline("held")).select(
        F.col("keys").alias("key"), (F.col("starts") + F.col("first")).alias("start"), (F.col("starts") + F.col("last") + LENGTH).alias("end"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist(), batch["spans"].to_pylist()
        kept, removed, runs = [], [], []
        for text, own in zip(texts, spans):
            left, at, n = [], 0, 0
            for s in sorted(own or (), key=lambda s: s["start"]):
                if s["start"] > at or not n:
                    left.append(text[at: s["start"]])
                    n += 1
                at = max(at, s["end"])
            left.append(text[at:])
            kept.append(b"".join(left))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        yield pa.record_batch([batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain.

    A byte is removed if a string of 400 bytes that covers it also starts
    anywhere else, in the same document too.  A null text is empty.  Repeated
    rows are repeats of each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = work_root(spark, "repeats")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, flat, bounds in _parts(batch["text"]):
                text, _, _, _, grams = anchors(flat, bounds)
                # A text that repeats itself has few different anchors: one row for each, with its count.
                order = np.lexsort((grams, text))
                text, grams = text[order], grams[order]
                first = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (grams[1:] != grams[:-1])])[: len(text)])
                times = np.diff(np.append(first, len(text)))
                yield pa.record_batch([batch["key"].take(pa.array(row + text[first])), pa.array(grams[first].view(np.int64)), pa.array(times)], ["key", "gram", "times"])

    every = staged(texts.mapInArrow(found, "key long, gram long, times long"), "anchors", folder)
    again = every.groupBy("gram").agg(F.sum("times").alias("n")).where("n > 1").select("gram", (F.col("n") > COMMON_ANCHOR).alias("common"))
    wanted = staged(every.join(again, "gram").groupBy("key", "common").agg(F.collect_set("gram").alias("grams"), F.sum("times").alias("n")), "wanted", folder)
    number = {r.common: r.n for r in wanted.groupBy("common").agg(F.sum("n").alias("n")).collect()}
    parts = number.get(False, 0) // MERGED_SUFFIXES + 1

    def having(common: bool) -> DataFrame:
        return texts.join(wanted.where(F.col("common") == common).select("key", "grams"), "key")

    runs = having(False).mapInArrow(
        _runs(parts), "part long, run long, n long, shared long, rest binary, ahead binary, strings long, holders binary")
    spans = runs.repartition("part").sortWithinPartitions("part", "run", "n").mapInArrow(_repeated, "key long, start long, end long")
    if True in number:
        spans = spans.unionByName(_common_spans(having(True), folder))
    spans = spans.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(staged(spans, "spans", folder), "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
