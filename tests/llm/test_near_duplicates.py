"""Near-duplicate components against a comparison of all pairs; the texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from aerolake.llm import near_duplicates as N
from aerolake.llm.components import components


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i: i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_components(texts: dict) -> dict:
    root, sets = {d: d for d in texts}, {d: plain_set(t) for d, t in texts.items()}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def corpus(seed: int = 3) -> dict:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts, n = {}, 0
    for _ in range(25):
        base = [word() for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts[n] = " ".join(copy)
            n += 1
    return texts | {n: "", n + 1: None, n + 2: "One  two\nTHREE", n + 3: "one two three", n + 4: " \t", n + 5: texts[0].upper(),
                    n + 6: " ".join(rng.choices("ab", k=90)), n + 7: "a a a a b b b a a"}


@pytest.mark.parametrize("small", [False, True])
def test_equals_all_pairs(spark, monkeypatch, small):
    if small:  # groups split into many blocks give the same components
        monkeypatch.setattr(N, "BUCKET_ROWS", 3)
        monkeypatch.setattr(N, "FAMILY_SHINGLES", 200)
    texts = corpus()
    docs = spark.createDataFrame([(d, t, -1) for d, t in texts.items()], "doc_id long, text string, shape int")
    got = {r.doc_id: r for r in N.near_duplicates(docs).collect()}
    assert {d: r.component_id for d, r in got.items()} == plain_components(texts)
    assert {d: r.n_shingles for d, r in got.items()} == {d: len(plain_set(t)) for d, t in texts.items()}
    assert all(r.kept == (d == r.component_id) for d, r in got.items())


def test_odd_rows(spark):
    long = " ".join(map(str, range(40000)))
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (None, "x"), (2, None), (4, long), (3, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in N.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 1, False), (1, 1, True), (1, 1, True), (None, None, True), (2, 2, True), (4, 3, False), (3, 3, True)], key=str)
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (5, 5), (None, 1)], "a long, b long")
    assert {(r.id, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_bucket_keys_are_never_broadcast(spark):
    found = N.sketches(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string"))
    assert "Broadcast" not in N._bucket_rows(found)._jdf.queryExecution().executedPlan().toString()
