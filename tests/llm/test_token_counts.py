"""Token counts of chunked texts against those of whole texts; the texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from aerolake.llm.token_counts import count_tokens
from aerolake.llm.tokens import tokenizer_source


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_counts_equal_whole_counts(spark, name):
    source, rng = tokenizer_source(name), random.Random(8)
    parts = ["The", "ab", "don't ", " ", "  ", "\n", "\t", "é", "é", "́", "123", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "文字", "。", " ", "ΑΣ"]
    texts: list = ["".join(rng.choices(parts, k=rng.choice([3, 40, 300]))) for _ in range(400)]
    # Without white space no overlap is wide enough before it reaches the end.
    texts += [None, "", "x" * 3000, "word " * 2000, "y" * 900 + " z", "文字。" * 500]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    got = count_tokens(docs, source, chunk=64, overlap=8).collect()
    assert len(got) == len(rows)
    whole = Tokenizer.from_str(source)
    for r in got:
        text = "a b" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids)), repr(text[:200])
    assert count_tokens(docs.limit(0), source).count() == 0
