"""Runs of repeated words against a direct search; the texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from aerolake.llm.jobs import repetition_report
from aerolake.llm.periodic import periodic_runs, runs_of


def direct(words: list) -> list[tuple[int, int, int]]:
    """Every stretch with a period, extended both ways, unless a smaller period explains it."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def circling(rng: random.Random, size: int) -> list[str]:
    """Random words with stretches that go round in circles."""
    words: list[str] = []
    while len(words) < size:
        some = rng.choices("ab" if rng.random() < 0.5 else "abcdefghij", k=rng.randint(1, 9))
        words += (some * 9)[: rng.randint(1, 9 * len(some))] if rng.random() < 0.5 else some
    return words


def test_runs_equal_a_direct_search():
    rng = random.Random(3)
    for _ in range(1500):
        words = circling(rng, rng.randint(0, 60))
        assert runs_of(words) == direct(words)


def test_documents(spark):
    rng = random.Random(4)
    texts = [" \t".join(circling(rng, rng.choice([0, 5, 80, 300]))) for _ in range(300)]
    texts += [None, "", " \n", "x " * 30_000 + "é", "a b c " * 5 + "a", "one two " * 3]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "so " * 6, "x"), (7, texts[7], "x")]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = ("so " * 6 if r.doc_id is None else texts[r.doc_id] or "").split()
        runs = direct(words) if len(words) < 10_000 else [(0, 30_000, 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_picks_the_run_that_repeats_most_often(spark):
    rows = [(1, "a b " * 5 + "c d " * 5 + "e f g " * 4), (2, "no run here"), (3, None)]
    report = {r.doc_id: r for r in repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(report[1])[1:6] == (3, 0, 10, 2, 5000)
    assert tuple(report[2])[1:6] == tuple(report[3])[1:6] == (0, None, None, None, None)
    assert report[2].runs_sha256 == report[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_nothing_to_find(spark, rows):
    assert periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).where("size(runs) > 0").count() == 0
