"""Line labelling and text quality; all texts here are made up for the test."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm import quality as Q
from aerolake.llm import words as W

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines, dup = [], 0
    for line in (text or "").split("\n"):
        dup += bool(WORD.search(line)) and line in lines
        lines.append(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é€\n\t#|", max_size=60)), max_size=6))
def test_counts_equal_plain_python(texts):
    got = []
    for _, _, flat, bounds in W.text_blocks(pa.array(texts, pa.string()), limit=40):
        counts, _ = Q.measure(flat, bounds)
        got += list(zip(*(x.tolist() for x in counts.values())))
    assert got == [plain_counts(t) for t in texts]


def test_decoding_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for sizes in ([5, 0, 3], [1], [7, 7]):
        begin = np.concatenate([[0], np.cumsum(sizes)])
        x = rng.normal(size=(begin[-1], 1))
        field = Q.LineField(np.zeros(1), np.ones(1), np.ones(1), rng.normal(size=(2, 2)))
        got = Q.decode(field, Q.Lines(begin, np.ones(len(x)), x))

        def score(labels, a):
            return sum(x[a + i, 0] * y for i, y in enumerate(labels)) + sum(field.turns[p, q] for p, q in itertools.pairwise(labels))

        for a, n in zip(begin, sizes):
            best = max(itertools.product((0, 1), repeat=n), key=lambda y: score(y, a))
            assert tuple(got[a: a + n].astype(int)) == best


def prose(seed: int, words: int = 120) -> str:
    rng = np.random.default_rng(seed)
    made = ["".join(rng.choice(list("abcdefghilmnorstu"), rng.integers(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i: i + 12]).capitalize() + "." for i in range(0, words, 12))


def junk(seed: int) -> str:
    return "\n".join(" | ".join(line.split()).upper() + " $$$" for line in prose(seed).split("\n"))


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, prose(i) if i % 2 else junk(i), "x") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    field = Q.train(docs, labels)
    got = {r.doc_id: r.kept for r in Q.score_texts(docs, field).collect()}
    assert np.mean([got[i] == bool(i % 2) for i in range(60, 120)]) >= 0.95
    assert {r.doc_id for r in Q.keep_content(docs, field).collect()} == {i for i, k in got.items() if k}

    odd = spark.createDataFrame([(None, prose(1), "a"), (1, None, "b"), (2, "", None), (3, prose(3, 60000), "c"), (3, prose(3, 60000), "c")],
                                docs.schema)
    kept = [(r.doc_id, r.kept) for r in Q.score_texts(odd, field).collect()]
    assert sorted(kept, key=str) == sorted([(None, True), (1, False), (2, False), (3, True), (3, True)], key=str)
    assert Q.score_texts(odd.limit(0), field).count() == 0
    assert Q.train(odd.limit(0), labels) is None
