"""Spelling variants: words one edit apart, led to the most frequent of them.

Letters are hashed to a few symbols.  All one-edit neighbours of a reduced word
are few enough to be made, and words whose reduced forms meet among them are
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import mix, powers
from aerolake.session import staged, work_root

WORD = "[A-Za-zÀ-ÿ]+"
SYMBOLS = 8

# Bits of the filter that tells which reduced words exist; its size never grows, and it only spares a shuffle.
FILTER_BITS = 27

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of at least ``shortest`` letters and ``fewest`` occurrences."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= shortest).groupBy("word").count()
    lower = counted.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return lower.where(F.col("n") >= fewest)


def reduced_hashes(words: list[str], neighbours: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and hashes of their reduced forms; with ``neighbours`` also of every reduced form one edit away.

    The hash is a sum of symbols times powers, so edits in the middle cost no more than a few additions.
    """
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join(words[i] for i in own).encode("utf-32-le"), np.uint32).reshape(len(own), size)
        symbols = letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
        power = powers(size + 2)
        none = np.zeros((len(own), 1), np.uint64)
        before = np.concatenate([none, np.cumsum(symbols * power[:size], axis=1)], axis=1)
        after = before[:, -1:] - before  # still multiplied as if nothing had moved
        made = [before[:, -1:]]
        if neighbours:
            shorter = np.uint64(pow(int(power[1]), -1, 1 << 64))
            made.append(before[:, :-1] + after[:, 1:] * shorter)
            for symbol in range(1, SYMBOLS + 1):
                put = power[: size + 1] * np.uint64(symbol)
                made.append(before[:, :-1] + put[:-1] + after[:, 1:])
                made.append(before + put + after * power[1])
        hashes = np.sort(mix(np.concatenate(made, axis=1)), axis=1)
        new = np.ones(hashes.shape, bool)
        new[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
        yield own[np.nonzero(new)[0]], hashes[new]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` one inserted, deleted or replaced letter apart, both ways round, with ``near_n``."""
    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, hashes in reduced_hashes(batch["word"].to_pylist(), False):
                taken = batch.take(pa.array(number))
                yield pa.record_batch([pa.array(hashes.view(np.int64)), taken["word"], taken["n"]], ["reduced", "near", "near_n"])

    held = vocabulary.select("word", "n").mapInArrow(reduced, "reduced long, near string, near_n long")
    bit = F.shiftrightunsigned("reduced", 64 - FILTER_BITS)
    cells = held.select(F.shiftright(bit, 3).alias("byte"), F.expr(f"shiftleft(1, cast(shiftrightunsigned(reduced, {64 - FILTER_BITS}) & 7 as int))").alias("bit"))
    cells = cells.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    known[cells["byte"].to_numpy()] = cells["bits"].to_numpy()
    packed = pa.compress(known.tobytes(), "zstd", asbytes=True)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(pa.decompress(packed, 1 << (FILTER_BITS - 3), "zstd"), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                words = batch["word"][at: at + 2048]
                for number, hashes in reduced_hashes(words.to_pylist(), True):
                    place = hashes >> np.uint64(64 - FILTER_BITS)
                    found = (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    yield pa.record_batch([pa.array(hashes[found].view(np.int64)), words.take(pa.array(number[found]))], ["reduced", "word"])

    # Words have many neighbours: by the size of its files the vocabulary may look small enough to broadcast, but they aren't.
    pairs = vocabulary.select("word").mapInArrow(neighbours, "reduced long, word string").join(held.hint("merge"), "reduced")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and the last word of its chain of ``form``, for words that have one.

    A form is at least twice as frequent, so a chain has fewer than 64 steps, which six doublings cover.
    """
    chains = forms.select("word", F.col("form").alias("root"))
    for step in range(6):
        chains = staged(chains, f"chains-{step}", folder)
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if chains.join(ahead.hint("merge"), "root", "left_semi").isEmpty():
            break
        chains = chains.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return chains


def spelling_variants(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """One row per word of at least ``shortest`` letters that occurs ``fewest`` times or more in all texts together.

    Columns: ``word``; ``n``, its occurrences; ``n_near``, how many other words
    are one edit away; ``form``, the most frequent of them (then the first by
    code points) if it is at least twice as frequent, with ``form_n``, else
    null; ``root``, the end of the chain of forms, or the word itself.

    Words are runs of Latin letters, with A to Z lower-cased.  Null and empty
    texts have none.  Repeated rows count again.  Columns other than ``text``
    are ignored.
    """
    folder = work_root(docs.sparkSession, "spelling")
    vocabulary = staged(count_words(docs, shortest, fewest), "vocabulary", folder)
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("back"), F.col("near").alias("form"))).alias("best"))
    judged = vocabulary.join(near.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.back"))
    leads = F.col("form_n") >= 2 * F.col("n")
    judged = staged(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(leads, F.col("best.form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")), "judged", folder)
    return judged.join(_roots(judged.where("form is not null"), folder).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
