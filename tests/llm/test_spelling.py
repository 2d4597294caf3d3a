"""Spelling variants against a comparison of all words; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from aerolake.llm.spelling import near_words, spelling_variants


def one_edit(word: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    letters = "abcéÿ"
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def expected(texts: list) -> set[tuple]:
    low = {c: c + 32 for c in range(65, 91)}
    n = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k >= 3 and len(w) >= 5}
    near = {w: [v for v in one_edit(w) if v in n] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcé", [5, 3, 1, 1], k=rng.randint(3, 8))) for _ in range(1500)]
    # A chain of forms, each twice as frequent as the one before.
    chain = [w for k, w in enumerate("ÿ" * size for size in range(5, 10)) for _ in range(3 * 2**k)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(200)] + [", ".join(chain), None, "", "ABCÉÉ ÀBcab abcÉÉ" * 2, "a" * 70_000]
    texts += ["b" * 40 + " " + "b" * 41] * 3
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    want = expected(texts)
    assert len(got) == len(set(got)) and set(got) == want
    assert {r for r in want if r[1] and r[1] != r[2]} and ("ÿ" * 5, "ÿ" * 6, "ÿ" * 9, 3, 1, 6) in want


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "ab 12345")], "doc_id long, text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbours_are_never_broadcast(spark):
    vocabulary = spark.createDataFrame([("abcde", 5), ("abcdf", 3)], "word string, n long")
    near = near_words(vocabulary)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in near.collect()} == {("abcde", "abcdf", 3), ("abcdf", "abcde", 5)}
