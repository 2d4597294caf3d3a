"""Token ids, packing and token files; the texts are made up for the test."""

from __future__ import annotations

import io
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aerolake.llm import packing, token_files
from aerolake.llm.tokens import TextEncoder, tokenizer_source

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_remembered_words_give_the_ids_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr("aerolake.llm.tokens.REMEMBERED", 50)
    encoder, rng = TextEncoder(tokenizer_source(name)), random.Random(5)
    whole = Tokenizer.from_str(tokenizer_source(name))
    texts = ["".join(rng.choices(["ab", "The", "Zürich", ",", "_(", "<|", " ", " ", "\n", "'s", "é", "9", ".", "\t", "\xa0", "\x01", "<|endoftext|>", "<|EndOfText|>"], k=rng.randint(0, 40)))
             for _ in range(2000)]
    assert encoder.encode(texts) == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_memory_of_words_stays_bounded_and_common_ones_are_learned_once(monkeypatch):
    monkeypatch.setattr("aerolake.llm.tokens.REMEMBERED", 300)
    monkeypatch.setattr("aerolake.llm.tokens.CHUNK", 1000)
    encoder, whole, rng = TextEncoder(tokenizer_source(FILES[0])), Tokenizer.from_str(tokenizer_source(FILES[0])), random.Random(6)
    learned: list[str] = []
    keep = encoder._plain_ids
    monkeypatch.setattr(encoder, "_plain_ids", lambda words: learned.extend(words.to_pylist()) or keep(words))
    texts = [" ".join(["the", "Straße,", *("".join(rng.choices("abcdeé", k=9)) for _ in range(8)), "end\nof"]) for _ in range(400)] + [None]
    got = list(encoder.stream(pa.array(texts)))
    assert got == [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert len(encoder.words) < 600 and learned.count("Straße,") == 1


def test_fullest_combination_equals_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        items = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        counts = {x: items.count(x) for x in items}
        chosen = packing.fullest(counts, 20)
        rest = list(items)
        rest.remove(max(items))
        sums = {sum(x for i, x in enumerate(rest) if k >> i & 1) for k in range(1 << len(rest))}
        assert sum(x * n for x, n in chosen.items()) == max(items) + max(s for s in sums if s <= 20 - max(items))
        assert all(n <= counts[x] for x, n in chosen.items())


def rows(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["of", "ndre", "thing,", "onan\nThe"], k=rng.choice([3, 40, 200, 700, 3000]))) for _ in range(300)]
    data = [(i * 3 % 1009, t) for i, t in enumerate(texts)] + [(5000, None), (5001, ""), (None, "a b"), (5002, texts[0]), (5002, texts[0])]
    return spark.createDataFrame([(d, t, "x") for d, t in data], "doc_id long, text string, ids string").repartition(5), data


def test_packing_is_gapless_and_near_the_least_number_of_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_ROWS", 50)
    docs, data = rows(spark)
    source = tokenizer_source(FILES[0])
    encoder = TextEncoder(source)
    got = packing.pack(docs, source, end_id=2).collect()
    by_sequence: dict = {}
    for r in got:
        assert r.length <= 1024 and len(r.ids) == 4 * r.length and r.ids_crc32 == zlib.crc32(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    want = {d: encoder.encode([t or ""])[0] + b"\x02\0\0\0" for d, t in data}
    for d, ids in want.items():
        own = sorted((r.piece, r.start, bytes(r.ids)) for r in got if r.doc_id == d)
        copies = [x for *_, x in own][:: 2 if d == 5002 else 1]
        assert b"".join(copies) == ids and all(len(x) == 4096 for x in copies[1:])
    assert len(by_sequence) <= 1.01 * math.ceil(sum(r.length for r in got) / 1024)
    assert packing.pack(docs.limit(0), source, end_id=2).count() == 0


def test_token_files_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, high, n).astype("<u4") for high, n in ((200, 700), (50000, 1300), (2**32, 90), (9, 0))]
    out = io.BytesIO()
    token_files.write_tokens(out, [4, None, 9, 10], [d.tobytes() for d in documents])
    held, flat = token_files.TokenFile(out), np.concatenate(documents)
    assert held.doc_ids == [4, None, 9, 10] and held.starts.tolist() == [0, 700, 2000, 2090, 2090]
    assert (held.ids() == flat).all()
    assert [held.token(i) for i in range(len(flat))] == flat.tolist()


def test_corpus_is_written_in_order(spark, monkeypatch):
    docs, data = rows(spark)
    source = tokenizer_source(FILES[1])
    encoder = TextEncoder(source)
    got = token_files.read_documents(token_files.write_corpus(docs, source, end_id=1)).collect()
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        ids = encoder.encode([next(t for d, t in data if d == r.doc_id) or ""])[0] + b"\x01\0\0\0"
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == [None, *sorted(d for d, _ in data if d is not None)]
    assert token_files.write_corpus(docs.limit(0), source, end_id=1).count() == 0
