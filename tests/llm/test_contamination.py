"""Benchmark passages against a comparison of every alignment; the texts are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations
from math import ceil

from aerolake.llm import contamination as C


def plain_overlap(text: str, item: str) -> bool:
    a, b = text.lower().split(), item.lower().split()
    n = min(13, len(b))
    for shift in range(-len(b), len(a) + 1):
        same = [0 <= i + shift < len(a) and a[i + shift] == b[i] for i in range(len(b))]
        if any(sum(same[i: i + n]) >= 0.75 * n for i in range(len(b) - n + 1)):
            return True
    return False


def test_finds_replaced_words_and_leaves_clean_texts(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=3))
    items = [" ".join(word() for _ in range(n)) for n in (10, 13, 25, 60, 60, 4)]
    texts = []
    for k in range(120):
        body = [word() for _ in range(rng.randint(0, 200))]
        if k % 2:
            part = items[k % 5].upper().split()
            for _ in range(len(part) // 12):
                part[rng.randrange(len(part))] = "other"
            at = rng.randint(0, len(body))
            body[at:at] = part
        texts.append(" ".join(body))
    texts += ["", None, items[3], items[3]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, items[4], 1), (5, texts[5], 1)], "doc_id long, text string, seed int")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(7, None), (8, ""), (0, items[0])], "item_id long, text string")
    got = {r.doc_id: {m.item_id for m in r.matches} for r in C.benchmark_overlaps(docs, benchmark).collect()}
    want = {i for i, t in enumerate(texts) if any(plain_overlap(t or "", x) for x in items)}
    assert set(got) == want | {None} and len(want) >= 60
    assert got[None] == {4} and got[122] == {3} and len(want) < len(texts)
    assert C.benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert C.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_some_seed_fits_between_any_replaced_words():
    for size in range(1, 14):
        for replaced in combinations(range(size), size - ceil(0.75 * size)):
            places = [{p + at for p in mask} for mask in C.masks_of(size) for at in range(size - mask[-1] if size == 13 else 1)]
            assert any(not p & set(replaced) for p in places), (size, replaced)


def test_short_items_and_three_replaced_words_in_thirteen(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 16, 20)]
    texts = []
    for k in range(600):
        part = items[k % len(items)].split()
        part = part[:13]
        for i in rng.sample(range(len(part)), len(part) - ceil(0.75 * len(part))):
            part[i] = "other"
        texts.append(" ".join([*(word() for _ in range(rng.randint(0, 30))), *part, *(word() for _ in range(rng.randint(0, 30)))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {m.item_id for m in r.matches} for r in C.benchmark_overlaps(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert [k for k in range(600) if k % len(items) not in got.get(k, ())] == []


def test_items_inside_a_longer_item_are_all_found(spark):
    words = random.Random(5).sample(range(100_000), 212)
    items = [" ".join(map(str, words[i: i + 13])) for i in range(200)] + [" ".join(map(str, words))]
    docs = spark.createDataFrame([(1, "before " + items[-1] + " after")], "doc_id long, text string")
    (got,) = C.benchmark_overlaps(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {m.item_id for m in got.matches if m.equal_words == 13} == set(range(201))
