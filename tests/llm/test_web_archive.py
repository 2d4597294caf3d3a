"""Web archives: every page read back through the index; the pages are made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from aerolake.llm import web_archive as A


def test_round_trip(spark, monkeypatch, scratch):
    monkeypatch.setattr(A, "BLOCK_LINES", 7)
    monkeypatch.setattr(A, "FILE_BYTES", 3000)
    monkeypatch.setattr(A, "TASK_BYTES", 2000)
    rng = random.Random(3)
    bodies = ["é" * 50, "x" * 99, "long " * 4000, *("".join(rng.choices("ab <p>\r\n", k=rng.randint(0, 400))) for _ in range(60))]
    rows = [(i, f"http://h{i % 9}.example.com/{i % 5}?q={i}\n#f" if i % 11 else None, rng.choice(bodies) if i % 13 else None) for i in rng.sample(range(1000), 300)]
    rows += [(2000, "http://a.b/\t", "x" * 300), (2000, "http://a.b/\t", "x" * 300), (2001, "http://a.b/\t", "x" * 300), (None, None, "")]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, key string").repartition(4)
    least: dict = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 100:
            least[html] = min(i, least.get(html, i))
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = least.get(html)
        own = first is None or first == i
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if own else "revisit", None if own else first))
    found = A.archive_round_trip(pages, scratch)
    assert found.select(F.spark_partition_id()).distinct().count() > 5  # many tasks read them back
    got = [tuple(r) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert A.archive_round_trip(pages.limit(0)).count() == 0
