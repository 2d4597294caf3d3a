"""Personal data rules against Python's regular expressions; all names, numbers and keys are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from aerolake.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> str:
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for *_, x in sorted(out))


@pytest.fixture(scope="module")
def model(spark):
    return P.train(spark)


def test_rules_equal_plain_patterns(spark, model):
    rng = random.Random(1)
    bits = ["a", "@", ".", "b.c", " ", "+", "4111 1111 1111 1111", "5", "12", "999", "-", "(", "é😀", "10.0.0.255", "+1 (212) 555-0100", "x@y.zz", "\n", "_"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(700)] + [None, "", "1" * 60000, "a" * 60000 + "@", "x@" + "a." * 30000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    got = {r.doc_id: r for r in P.report(docs, model).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i].base_spans == plain_spans(t), t[:200]
        assert set(filter(None, got[i].base_spans.split(","))) <= set(got[i].spans.split(","))
        assert got[i].n_email == got[i].base_spans.count("email")


def test_held_out_candidates(spark, model):
    held = P.made_up_candidates(spark, 3 * P.TRAINING_ROWS).where(f"id >= {P.TRAINING_ROWS}")
    rows = P.features(held)
    picked = {r.id for r in model.selected(rows.drop(*P.FEATURES)).select("id").collect()}
    truth = {r.id for r in held.where("label = 1").select("id").collect()}
    assert len(picked & truth) >= 0.95 * len(picked) and len(picked & truth) >= 0.9 * len(truth)


def test_redaction(spark, model):
    rows = [
        (1, "write to jo@ex.org or +1 (212) 555-0100 now", 5), (2, 'x token = "908038b7daaf91e730d2f64001c52934d43d9336" y', 5), (3, "plain words only", 16),
        (4, "on 4929348385146306 the", 5), (5, None, 0), (None, "a@b.cc", 1), (6, "jo@ex.org", 1), (6, "jo@ex.org", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = sorted(((r.doc_id, r.text, r.n_chars) for r in P.redact(docs, model, "n_chars").collect()), key=str)
    want = [(1, "write to [EMAIL] or [PHONE] now"), (2, 'x token = "[SECRET]" y'), (3, "plain words only"), (4, "on [CARD] the"), (5, None),
            (None, "[EMAIL]"), (6, "[EMAIL]"), (6, "[EMAIL]")]
    assert got == sorted(((d, t, t and len(t)) for d, t in want), key=str)
    assert P.redact(docs.limit(0), model).count() == 0


def test_cards_beside_other_digits(spark, model):
    texts = ["on 4929 3483 8514 6306 4111 1111 1111 1111 the", "on 4929348385146306 4111111111111111 the", "on 4111-1111-1111-1111 2026 the",
             "on 2026 4111-1111-1111-1111 the", "on 12 3782 822463 10005 12 the"]
    cards = [["4929 3483 8514 6306", "4111 1111 1111 1111"], ["4929348385146306", "4111111111111111"], ["4111-1111-1111-1111"], ["4111-1111-1111-1111"], ["3782 822463 10005"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in P.report(docs, model).collect():
        want = {f"card:{texts[r.doc_id].index(c)}:{texts[r.doc_id].index(c) + len(c)}" for c in cards[r.doc_id]}
        assert want <= set(r.spans.split(",")), (texts[r.doc_id], r.spans)


def test_national_phones_and_secrets_of_letters(spark, model):
    cases = [
        ("write or call 020 7946 0958 today", "phone", "020 7946 0958"), ("the office, 06 12 34 56 78, is open", "phone", "06 12 34 56 78"),
        ("Büro 030/1234567 in Berlin", "phone", "030/1234567"), ("phone: 2125550100 now", "phone", "2125550100"), ("call 912 345 678 now", "phone", "912 345 678"),
        ("use password: hunterpasswordlong here", "secret", "hunterpasswordlong"),
        ("a total of 912 345 678 people", None, None), ("from 01/02/2020 to 2021-03-04 in 1234567890 steps", None, None),
        ("the secret understanding of multidimensional considerations", None, None), ("note: internationalisation matters", None, None),
    ]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in P.report(docs, model).collect()}
    want = {i: f"{kind}:{t.index(what)}:{t.index(what) + len(what)}" if kind else "" for i, (t, kind, what) in enumerate(cases)}
    assert got == want
