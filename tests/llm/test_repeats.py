"""Removed repeats against a count of every string; the texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from aerolake.llm import repeats as R


def plain(texts: list[bytes], size: int) -> list[tuple[int, int, bytes]]:
    seen = Counter(t[i: i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i: i + size]] > 1:
                gone[i: i + size] = b"\1" * size
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_merge_gives_sorted_strings_and_their_common_prefixes():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 7, 12):
        runs, every = [], []
        for _ in range(k):
            own, before, coded = sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 60))) for _ in range(rng.randint(0, 30))), b"", []
            for s in own:
                shared = R._shared(before, s)
                coded.append((shared, s[shared:]))
                before = s
            runs.append(coded)
            every += own
        got = list(R.merged(runs))
        assert [s for *_, s in got] == sorted(every)
        assert [c for _, _, c, _ in got[1:]] == [R._shared(a[3], b[3]) for a, b in zip(got, got[1:])]


@pytest.mark.parametrize("small, common", [(False, 1000), (True, 1000), (False, 1), (True, 4)])
def test_equals_plain_count(spark, monkeypatch, small, common):
    monkeypatch.setattr(R, "COMMON_ANCHOR", common)
    if small:
        monkeypatch.setattr(R, "RUN_SUFFIXES", 5)
        monkeypatch.setattr(R, "MERGED_SUFFIXES", 9)
        monkeypatch.setattr(R, "PART_BYTES", 900)
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=5)) for _ in range(n))
    passages = [words(n) for n in (66, 67, 80, 150, 400)]
    texts = []
    for _ in range(50):
        parts = [words(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            cut = rng.randint(0, 90)
            parts += [p[cut:] if rng.random() < 0.5 else p[: len(p) - cut], words(rng.randint(0, 40))]
        texts.append("".join(parts))
    base = words(300).split()
    for _ in range(12):
        copy = list(base)
        copy[rng.randrange(300)] = "other"
        texts.append(" ".join(copy))
    texts += [texts[-1], "", "x" * 2000, "ab " * 500, words(200) * 2, "short", "z" * 400, "z" * 399]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(900, None, 0), (7, texts[7], 0), (None, texts[8], 0)], "doc_id long, text string, key int").repartition(3)
    data = [t.encode() for t in texts] + [b"", texts[7].encode(), texts[8].encode()]
    want = sorted(((i, *x) for i, x in zip([*range(len(texts)), 900, 7, None], plain(data, 400))), key=str)
    got = sorted(((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeats(docs).collect()), key=str)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert got == want
    assert R.remove_repeats(docs.limit(0)).count() == 0


def test_no_task_gathers_all_surroundings_of_a_passage(spark, monkeypatch):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(410)
    texts = [letters(150) + passage + letters(150) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    merged, repeated = spark.sparkContext.accumulator(0), R._repeated

    def counted(batches):
        def seen():
            for batch in batches:
                merged.add(batch.num_rows)
                yield batch
        return repeated(seen())

    monkeypatch.setattr(R, "_repeated", counted)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeats(docs).collect()}
    assert [got[i] for i in range(1500)] == plain([t.encode() for t in texts], 400)
    assert merged.value < 1000
