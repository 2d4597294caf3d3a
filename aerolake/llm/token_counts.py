"""Token counts of whole texts, however long.

A long text is cut into chunks that overlap, and executors encode the chunks
apart from each other.  An encoding that starts or ends inside a text may be
wrong near that edge, so two neighbours are spliced where both have a token
boundary that no surrounding text can move.  Where an overlap has no such
place, the text is encoded again with wider overlaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import bound_batches
from aerolake.llm.tokens import TextEncoder
from aerolake.session import staged, work_root

# Code points in a chunk, and how many of the next chunk it sees at first.
CHUNK = 1 << 15
OVERLAP = 256
WIDER = 8

# No token of the supported tokenizers holds a character and white space after it, or a CJK letter and
# punctuation after it, and what follows such a place is split without regard to what stands before it.
STABLE = re.compile("(?<=\\S)(?=[ \\t\\r\\n])|(?<=[ぁ-ゖァ-ヺ一-龥])(?=[、。！，：；？])")


def _whole(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of texts that are encoded in one piece."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(tokenizer)
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encoder.stream(batch["text"])]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(sizes, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "n_bytes", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")


def _seams(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """For each ``row`` the number of ``seams`` where neighbouring chunks agree, the text's end included, and ``n_tokens``.

    Tokens of a text are those of each chunk up to its last seam, less those up to its first one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                text = text.as_py()
                for piece, at in enumerate(range(0, len(text), chunk)):
                    end = at + chunk + overlap
                    yield pa.record_batch([pa.array([x]) for x in (row, piece, text[at:end], at + chunk >= len(text), end >= len(text))],
                                          ["row", "piece", "text", "last", "ends"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(tokenizer).tokenizer
        for batch in batches:
            for row, piece, text, last, ends in zip(*(batch[c].to_pylist() for c in ("row", "piece", "text", "last", "ends"))):
                spans = np.array(encoder.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
                out: list[tuple[int, int, int, int]] = []  # seam, place, sides that agree on it, tokens
                for seam, sign, first in ((piece, -1, 0), (piece + 1, 1, chunk)):
                    if not seam or (last and sign > 0):
                        continue
                    # The pattern has to see the character after the last place.
                    stable = [m.start() for m in STABLE.finditer(text, first, first + overlap + 1) if m.start() > first]
                    if ends and first + overlap >= len(text):
                        stable.append(len(text))
                    before = np.searchsorted(spans[:, 0], stable)
                    out += [(seam, piece * chunk + p, 1, sign * int(n)) for p, n in zip(stable, before) if not n or spans[n - 1, 1] <= p]
                if last:
                    out.append((piece + 1, piece * chunk + len(text), 2, len(spans)))
                yield pa.record_batch([pa.array([row] * len(out), pa.int64()), *(pa.array(x, pa.int64()) for x in zip(*out))] if out else
                                      [pa.array([], pa.int64())] * 5, ["row", "seam", "place", "sides", "tokens"])

    pieces = texts.select("row", "text").mapInArrow(cut, "row long, piece long, text string, last boolean, ends boolean")
    found = pieces.repartition("row", "piece").mapInArrow(places, "row long, seam long, place long, sides long, tokens long")
    agreed = found.groupBy("row", "seam", "place").agg(F.sum("sides").alias("sides"), F.sum("tokens").alias("tokens")).where("sides = 2")
    first = agreed.groupBy("row", "seam").agg(F.min_by("tokens", "place").alias("tokens"))
    return first.groupBy("row").agg(F.count("*").alias("seams"), F.sum("tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    The counts are those of the whole texts, as the tokenizer's library gives
    them without tokens of its own; strings of special tokens in a text count
    as such.  A null text is empty and has no tokens.  Repeated rows and rows
    without ``doc_id`` are counted like others.  Other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    if TextEncoder.shared(tokenizer).kind == "whole":  # nothing is known of where its tokens end
        return _whole(texts, tokenizer)
    size = F.coalesce(F.length("text"), F.lit(0))
    folder = work_root(spark, "token-counts")
    long = staged(texts.where(size > chunk).withColumns({
        "row": F.monotonically_increasing_id(), "chunks": F.ceil(size / chunk)}), "long", folder)
    found, left = _whole(texts.where(size <= chunk), tokenizer), long
    while not left.isEmpty():
        seams = _seams(left, tokenizer, chunk, overlap)
        tried = staged(left.drop("text").join(seams, "row", "left"), f"overlap-{overlap}", folder)
        good = F.col("seams").eqNullSafe(F.col("chunks"))
        found = found.unionByName(tried.where(good).select("doc_id", "n_bytes", "n_tokens"))
        left = long.join(tried.where(~good).select("row"), "row", "left_semi")
        overlap *= WIDER
    return found
