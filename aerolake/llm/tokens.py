"""Token ids of whole texts, from tokenizer files of the ``tokenizers`` library.

Byte-pair tokenizers treat words apart from each other, so a worker encodes
each distinct word once and joins remembered ids, both for many texts at a time.  Texts where white space
could tie words together or that hold a special token's string, and other
kinds of tokenizer, are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Distinct words a worker remembers before it forgets those that it met only once since it last did so.
REMEMBERED = 500_000

# Characters of text whose words are looked up together.
CHUNK = 2_000_000

# Latin letters and marks after them, other than apostrophes: both tokenizers split such a word before its marks.
_MARKS = r"[!-&(-/:-@\[-`{-~]"
_PLAIN = rf"\A\n?[A-Za-zÀ-ÖØ-öø-ÿ]+{_MARKS}*\z"

# How byte-level vocabularies write the byte 0, which no plain word holds.
END = "\u0100"

# White space within what stands between two spaces or line feeds.
_INNER = re.compile(r"[^\S\n]")


def tokenizer_source(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _word_model(model: dict) -> tuple[Tokenizer, np.ndarray]:
    """A byte-pair model for many words in one text, each followed by ``END``, and whether each id ends a word.

    No merge joins ``END`` with what follows it, so words don't touch each
    other.  Where the last character of a word has a suffix, ``END`` takes the
    suffix's place and joins that character before all other merges.
    """
    suffix = model.get("end_of_word_suffix") or ""

    def swapped(token: str) -> str:
        return token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token

    vocab = {swapped(t): i for t, i in model["vocab"].items()}
    merges = [[swapped(t) for t in (m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if suffix:
        merges = [[t[0], END] for t in vocab if len(t) == 2 and t[1] == END and t[0] in vocab] + merges
    words = Tokenizer.from_str(json.dumps({"version": "1.0", "added_tokens": [], "model": {
        **model, "vocab": vocab, "merges": merges, "end_of_word_suffix": None}}))
    words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    ends = np.zeros(max(vocab.values()) + 1, bool)
    ends[[i for t, i in vocab.items() if t.endswith(END)]] = True
    return words, ends


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, the same that the tokenizer gives for whole texts."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        parts = json.loads(source)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)", re.IGNORECASE)
        steps = parts["normalizer"]["normalizers"] if (parts["normalizer"] or {}).get("type") == "Sequence" else [parts["normalizer"]]
        before = parts["pre_tokenizer"] or {}
        first = before["pretokenizers"][0] if before.get("type") == "Sequence" else before
        plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        drops = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
        self.kind = "whole"
        if parts["model"]["type"] == "BPE" and steps == [None] and plain:
            self.kind, self.mark = "spaced", "\n"
        elif parts["model"]["type"] == "BPE" and drops and all(s["type"] in ("NFC", "Replace", "Lowercase") for s in steps if s):
            self.kind, self.mark = "bare", "\x01"
        if self.kind != "whole" and len(self._ids(self.mark)) != 1:
            self.kind = "whole"
        if self.kind != "whole":
            self.mark_id = int(self._ids(self.mark)[0])
            self.plain, self.ends = _word_model(parts["model"])
            self.keeps_end = bool(parts["model"].get("end_of_word_suffix"))
            # Remembered words, in how many chunks each occurred, and its ids: those from one bound to the next.
            self.words, self.uses = pa.array([], pa.string()), np.zeros(0, np.int32)
            self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, "<u4")

    @classmethod
    def shared(cls, source: str) -> TextEncoder:
        """The encoder of this process: a worker keeps what it has learned from one task to the next."""
        held = sys.modules.setdefault("aerolake_encoders", types.ModuleType("aerolake_encoders"))
        name = "of_" + hashlib.md5(source.encode()).hexdigest()
        if not hasattr(held, name):
            setattr(held, name, cls(source))
        return getattr(held, name)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words and how many each has: line feed, letters and marks are encoded apart, those of many words at once."""
        marked = pc.match_substring_regex(words, _MARKS + r"\z")
        pieces = 1 + marked.to_numpy(zero_copy_only=False).astype(np.int64)
        parts = pc.replace_substring_regex(words, rf"({_MARKS}+)\z", "\0\\1")
        if self.kind == "spaced":
            pieces += pc.starts_with(words, "\n").to_numpy(zero_copy_only=False)
        found = [np.zeros(0, "<u4")]
        for at in range(0, len(parts), 512):
            text = "\0 ".join(parts[at: at + 512].to_pylist()) + "\0"
            text = (" " + text).replace(" \n", "\n\0") if self.kind == "spaced" else text.replace("\0 ", "\0").lower()
            found.append(np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate(found)
        ends = self.ends[ids]
        kept = np.ones(len(ids), bool) if self.keeps_end else ~ends
        last = np.cumsum(kept)[ends][np.cumsum(pieces) - 1]
        return ids[kept], np.diff(last, prepend=0)

    def _other_ids(self, words: list[str]) -> list[bytes]:
        """Ids of other words: they are encoded in runs with a mark between them, cutting the ids at the mark."""
        known: dict[str, bytes] = {}
        if self.kind == "spaced":
            groups = [("", [w for w in words if w[:1] == "\n"], ""), (" ", [w for w in words if w[:1] != "\n"], "\n")]
        else:
            groups = [("", words, " \x01 ")]
        for lead, members, between in groups:
            for at in range(0, len(members), 512):
                some = members[at: at + 512]
                if self.kind == "spaced" and _INNER.search("".join(some)):
                    known.update((w, self._ids(lead + w).tobytes()) for w in some)
                    continue
                ids = self._ids(lead + (between + lead).join(some))
                cuts = np.flatnonzero(ids == self.mark_id)
                if between and len(cuts) == len(some) - 1:
                    starts, ends = [0, *(cuts + 1)], [*cuts, len(ids)]
                elif not between and len(cuts) == len(some):
                    starts, ends = cuts, [*cuts[1:], len(ids)]
                else:
                    known.update((w, self._ids(lead + w).tobytes()) for w in some)
                    continue
                data = ids.tobytes()
                known.update((w, data[4 * a: 4 * b]) for w, a, b in zip(some, starts, ends))
        return [known[w] for w in words]

    def _forget(self) -> None:
        kept = np.flatnonzero(self.uses > 1)
        sizes = np.diff(self.bounds)
        self.ids = self.ids[np.repeat(self.uses > 1, sizes)]
        self.words, self.uses = self.words.take(pa.array(kept)), np.ones(len(kept), np.int32)
        self.bounds = np.concatenate([[0], np.cumsum(sizes[kept])])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of these distinct words is among the remembered ones; new ones are learned."""
        if len(self.words) > REMEMBERED:
            self._forget()
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(places < 0)
        plain = pc.match_substring_regex(words.take(pa.array(new)), _PLAIN).to_numpy(zero_copy_only=False).astype(bool)
        new = np.concatenate([new[plain], new[~plain]])
        learned = words.take(pa.array(new))
        ids, sizes = self._plain_ids(learned[: plain.sum()])
        others = self._other_ids(learned[plain.sum():].to_pylist())
        places[new] = len(self.words) + np.arange(len(new))
        self.ids = np.concatenate([self.ids, ids, np.frombuffer(b"".join(others), "<u4")])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([*sizes, *(len(x) // 4 for x in others)], dtype=np.int64)])
        self.words = pa.concat_arrays([self.words, learned])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[places] += 1
        return places

    def _joined(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that fall into words at their spaces."""
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = words.values.dictionary_encode()
        at = self._places(coded.dictionary)[coded.indices.to_numpy()]
        sizes = np.diff(self.bounds)[at]
        after = np.cumsum(sizes)
        data = self.ids[np.repeat(self.bounds[at] - after + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        bounds = (4 * np.concatenate([[0], after])[words.offsets.to_numpy()]).tolist()
        first = 4 if self.kind == "spaced" else 0  # the first word got a line feed before it
        return [data[a + first: b] for a, b in zip(bounds, bounds[1:])]

    def _spread(self, text: str) -> str | None:
        """The text with a space between all its words; none if it has to be encoded whole."""
        if self.special.search(text):
            return None
        if self.kind == "bare":
            return None if "\x01" in text else text.replace("\n", " ")
        spread = "\n" + text.replace("\n", " \n")
        # An empty word or a lone line feed means a run of white space, which may be one token.
        return None if text[:1].isspace() or spread[-1] in " \n" or "  " in spread or "\n " in spread else spread

    def stream(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode texts one after another, holding the ids of one chunk at a time; a null text is empty."""
        some: list[str] = []
        size = 0
        for text in texts:
            some.append(text.as_py() or "")
            size += len(some[-1])
            if size >= CHUNK:
                yield from self.encode(some)
                some, size = [], 0
        yield from self.encode(some)

    def encode(self, texts: list[str]) -> list[bytes]:
        spread = [None if self.kind == "whole" else self._spread(t) for t in texts]
        joined = iter(self._joined([s for s in spread if s is not None]) if any(s is not None for s in spread) else [])
        return [self._ids(t).tobytes() if s is None else next(joined) for t, s in zip(texts, spread)]


def encoded(column: pa.Array, encoder: TextEncoder, end_id: int) -> Iterator[bytes]:
    """Ids of each text with ``end_id`` after them; a null text is empty."""
    end = np.array([end_id], "<u4").tobytes()
    for ids in encoder.stream(column):
        yield ids + end
