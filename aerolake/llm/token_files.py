"""Token files with directly addressable codes.

An id is split into chunks of eight bits.  The first chunks of all tokens form
level 0; a bitmap marks tokens that go on in level 1, and so on.  A directory
of bit counts gives the rank of a set bit, and with it the place of the next
chunk, so any token can be read with a few short reads and no decoding of its
neighbours.

Layout, little-endian: ``DAC1``, number of levels (u32), documents, tokens
(u64 each); for each document an id (i64), a byte that says whether it has one,
and for documents and the end the number of tokens before (u64); for each level
its number of chunks (u64), the chunks, the bitmap, and the set bits before
each 64 bytes of it (u64).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.batches import bound_batches
from aerolake.llm.files import located, new_file
from aerolake.llm.tokens import TextEncoder, encoded
from aerolake.session import staged, work_root

MAGIC = b"DAC1"
STEP = 64

# A file ends with the document that brings it to this many tokens.
FILE_TOKENS = 8_000_000


def write_tokens(out, doc_ids: list[int | None], documents: list[bytes]) -> None:
    """Write documents, given as little-endian 32-bit ids, to an open binary file."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    levels = []
    while True:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % STEP, np.uint8)])
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits.reshape(-1, STEP)).sum(axis=1, dtype=np.int64))])
        levels += [np.array([len(ids)], "<u8"), (ids & 255).astype(np.uint8), bits, ranks.astype("<u8")]
        if not more.any():
            break
        ids = ids[more] >> 8
    starts = np.cumsum([0, *(len(d) // 4 for d in documents)])
    out.write(MAGIC + np.array([len(levels) // 4], "<u4").tobytes() + np.array([len(documents), starts[-1]], "<u8").tobytes())
    out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
    out.write(np.array([d is not None for d in doc_ids], np.uint8).tobytes())
    out.write(starts.astype("<u8").tobytes())
    for part in levels:
        out.write(part.tobytes())


class TokenFile:
    """Reads a token file: the document directory at once, ids on demand."""

    def __init__(self, file):
        self.file = file
        head = self._read(0, 24)
        if head[:4] != MAGIC:
            raise ValueError("not a token file")
        n_levels, (n, self.n_tokens) = int(np.frombuffer(head, "<u4", 1, 4)[0]), map(int, np.frombuffer(head, "<u8", 2, 8))
        table = self._read(24, 17 * n + 8)
        known = np.frombuffer(table, np.uint8, n, 8 * n)
        self.doc_ids = [int(d) if k else None for d, k in zip(np.frombuffer(table, "<i8", n), known)]
        self.starts = np.frombuffer(table, "<u8", n + 1, 9 * n).astype(np.int64)
        at, self.levels = 24 + len(table), []
        for _ in range(n_levels):
            size = int(np.frombuffer(self._read(at, 8), "<u8")[0])
            bitmap = -(-((size + 7) // 8) // STEP) * STEP
            chunks = at + 8
            self.levels.append((size, chunks, chunks + size, chunks + size + bitmap))
            at = chunks + size + bitmap + 8 * (bitmap // STEP + 1)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def token(self, i: int) -> int:
        """The id at position ``i`` of the file."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value, shift = 0, 0
        for _, chunks, bitmap, ranks in self.levels:
            value |= self._read(chunks + i, 1)[0] << shift
            group = i // 8 // STEP
            bits = np.frombuffer(self._read(bitmap + group * STEP, i // 8 - group * STEP + 1), np.uint8)
            if not bits[-1] >> i % 8 & 1:
                break
            before = int(np.bitwise_count(bits[:-1]).sum()) + (int(bits[-1]) & (1 << i % 8) - 1).bit_count()
            i = int(np.frombuffer(self._read(ranks + 8 * group, 8), "<u8")[0]) + before
            shift += 8
        return value

    def ids(self) -> np.ndarray:
        """All ids of the file."""
        out, at = np.zeros(self.n_tokens, "<u4"), None
        for level, (size, chunks, bitmap, ranks) in enumerate(self.levels):
            part = np.frombuffer(self._read(chunks, size), np.uint8).astype("<u4") << (8 * level)
            if at is None:
                out, at = part, np.arange(size)
            else:
                out[at] |= part
            if level + 1 < len(self.levels):
                bits = np.frombuffer(self._read(bitmap, ranks - bitmap), np.uint8)
                at = at[np.unpackbits(bits, count=size, bitorder="little").view(bool)]
        return out


def write_corpus(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order to token files; return the files in order.

    Each row has ``file``, ``n_docs``, ``n_tokens`` and ``start``, the tokens in
    earlier files.  A null or empty text is its end token alone.  Rows without
    ``doc_id`` come first; repeated rows are each written.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    root = work_root(docs.sparkSession, "token-files")
    target = folder or f"{root}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = TextEncoder.shared(tokenizer), TaskContext.get().partitionId(), 0
        ids: list = []
        documents: list[bytes] = []
        tokens = 0

        def close() -> pa.RecordBatch:
            uri = new_file(target, ".dac")
            store, path = located(uri)
            with store.open_output_stream(path, compression=None) as out:
                write_tokens(out, ids, documents)
            return pa.record_batch([[part], [number], [uri], [len(ids)], [tokens]], ["part", "number", "file", "n_docs", "n_tokens"])

        for batch in batches:
            for doc_id, document in zip(batch["doc_id"].to_pylist(), encoded(batch["text"], encoder, end_id)):
                ids.append(doc_id)
                documents.append(document)
                tokens += len(document) // 4
                if tokens >= FILE_TOKENS:
                    yield close()
                    ids, documents, tokens, number = [], [], 0, number + 1
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = staged(ordered.mapInArrow(write, "part long, number long, file string, n_docs long, n_tokens long"), "written", root)
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).drop("part", "number")


def read_documents(files: DataFrame) -> DataFrame:
    """Read token files back: for each document ``doc_id``, ``start``, ``n_tokens`` and the ``ids_crc32`` of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                store, path = located(uri)
                with store.open_input_file(path) as source:
                    held = TokenFile(source)
                    data = memoryview(held.ids().tobytes())
                bounds = held.starts
                sums = [zlib.crc32(data[4 * a: 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.record_batch([pa.array(held.doc_ids, pa.int64()), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                                       pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(files.sparkSession.sparkContext.defaultParallelism, "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
