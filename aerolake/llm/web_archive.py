"""Web archives with a two-level capture index.

Pages become WARC records, each compressed by itself.  The index sorts captures
by a URL key with the host's labels reversed, in compressed blocks; a sparse
directory at the end of each index file has the first key of every block.  A
lookup searches the directory, reads one block, and then only the record.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import bound_batches
from aerolake.llm.files import located, new_file
from aerolake.llm.url_filter import host_and_path
from aerolake.session import staged, work_root

# Payloads of this many bytes are stored once; equal ones refer to them.
LEAST_SHARED = 100
BLOCK_LINES = 1000
FILE_BYTES = 1 << 30

# Bytes of records that one task reads back.
TASK_BYTES = 16 << 20
DATE = "2026-03-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: Column, page_id: Column) -> Column:
    """``com,example,www)/path?query`` and the page id; text order groups the pages of a domain."""
    host, path = host_and_path(F.coalesce(url, F.lit("")))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*(\?[^#]*)", 1)
    key = F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), path, query)
    return F.concat(F.regexp_replace(key, r"[\x00-\x20]", "%20"), F.lit("\t"), F.lpad(F.coalesce(page_id.cast("string"), F.lit("")), 20, "0"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A compressed WARC record: the payload, or a revisit that names the page which has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {DATE}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> dict:
    """Page, payload size and digest, type and reference of a compressed record; a payload is digested anew."""
    raw = zlib.decompress(data, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1] or -1) if name in fields and fields[name] != "<urn:page:>" else None
    out = {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if out["record_type"] == "response":
        return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    size = int(http.decode().rpartition("Content-Length: ")[2])
    return out | {"payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives under ``folder``; return captures: ``key``, ``file``, ``offset``, ``length``.

    Of pages with equal payloads of 100 bytes or more, that with the smallest
    ``page_id`` keeps the payload.  Null HTML is an empty payload.
    """
    bound_batches(pages.sparkSession)
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= LEAST_SHARED
    first = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    joined = rows.join(first.select("digest", "first"), "digest", "left").select(
        capture_key(F.col("url"), F.col("page_id")).alias("key"), "page_id", "url", "payload", "digest",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, at = None, "", 0
        for batch in batches:
            places = []
            for _, page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    uri, at = new_file(folder, ".warc.gz"), 0
                    store, path = located(uri)
                    out = store.open_output_stream(path, compression=None)
                data = record(page_id, url, payload, digest, refers_to)
                out.write(data)
                places.append((uri, at, len(data)))
                at += len(data)
            if places:
                yield pa.record_batch([batch["key"], *map(pa.array, zip(*places))], ["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    return staged(joined.mapInArrow(write, "key string, file string, offset long, length long"), "captures", work_root(pages.sparkSession, "captures"))


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted index; return each index file with its first key, in order."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory, out, uri = [], None, ""

        def block(size: int) -> None:
            some = lines[:size]
            del lines[:size]
            data = zlib.compress("\n".join(some).encode(), 3)
            directory.append([some[0].rsplit("\t", 3)[0], out.tell(), len(data)])
            out.write(data)

        for batch in batches:
            if out is None and batch.num_rows:
                uri = new_file(folder, ".index")
                store, path = located(uri)
                out = store.open_output_stream(path, compression=None)
            lines += ["\t".join(map(str, row)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            while len(lines) > BLOCK_LINES:
                block(BLOCK_LINES)
        if out is not None:
            block(len(lines))
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + len(tail).to_bytes(8, "little"))
            out.close()
            yield pa.record_batch([[uri], [directory[0][0]]], ["file", "first_key"])

    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key")
    files = staged(ordered.mapInArrow(write, "file string, first_key string"), "index", work_root(captures.sparkSession, "index"))
    return [(r.first_key, r.file) for r in files.orderBy("first_key").collect()]


def _search(source, keys: list[str]) -> Iterator[list[str]]:
    """Index lines (key, file, offset, length) of sorted keys, from an open index file."""
    end = source.size()
    size = int.from_bytes(source.read_at(8, end - 8), "little")
    directory = json.loads(zlib.decompress(source.read_at(size, end - 8 - size)))
    firsts = [d[0] for d in directory]
    held, lines, own = -1, [], []
    for key in keys:
        at = max(bisect_left(firsts, key) - 1, 0)
        while at < len(firsts) and firsts[at] <= key:
            if at != held:
                held = at
                lines = [x.rsplit("\t", 3) for x in zlib.decompress(source.read_at(directory[at][2], directory[at][1])).decode().split("\n")]
                own = [x[0] for x in lines]
            yield from lines[bisect_left(own, key): bisect_right(own, key)]
            at += 1


def read_pages(keys: DataFrame, index: list[tuple[str, str]]) -> DataFrame:
    """Look up distinct ``key`` values and read their records: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``.  Keys that the index lacks give no row."""
    firsts, files = [k for k, _ in index], [f for _, f in index]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["key"], pa.array([files[max(bisect_right(firsts, k) - 1, 0)] for k in batch["key"].to_pylist()], pa.string())], ["key", "file"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted: dict[str, list[str]] = {}
            for key, file in zip(batch["key"].to_pylist(), batch["file"].to_pylist()):
                wanted.setdefault(file, []).append(key)
            for file, own in wanted.items():
                store, path = located(file)
                with store.open_input_file(path) as source:
                    found = list(_search(source, own))
                if found:
                    _, archives, offsets, lengths = zip(*found)
                    yield pa.record_batch([pa.array(archives), pa.array(map(int, offsets)), pa.array(map(int, lengths))], ["file", "offset", "length"])

    names = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != opened:
                    if source is not None:
                        source.close()
                    store, path = located(file)
                    opened, source = file, store.open_input_file(path)
                rows.append(parse(source.read_at(length, offset)))
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in names.items()], list(names))
        if source is not None:
            source.close()

    if not index:
        return keys.sparkSession.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    routed = keys.select("key").distinct().mapInArrow(assign, "key string, file string").repartition("file").sortWithinPartitions("file", "key")
    found = staged(routed.mapInArrow(places, "file string, offset long, length long"), "places", work_root(keys.sparkSession, "archive-places"))
    # Runs of neighbouring records are read together, in as many tasks as their bytes need; the rows here tell little of those.
    tasks = (found.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    near = found.repartition(tasks, "file", F.shiftright("offset", 22)).sortWithinPartitions("file", "offset")
    return near.mapInArrow(fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive all pages, index them, and read each back through the index; the columns are those of ``read_pages``.

    Every row gives one record, also repeated ones and those without ``page_id``
    or URL.  Other columns are ignored.
    """
    folder = folder or work_root(pages.sparkSession, "web-archive")
    index = write_index(write_archives(pages, folder), folder)
    return read_pages(pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key")), index)
