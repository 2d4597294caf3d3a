"""Words of many texts at once, as NumPy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  UTF-8 never uses those bytes inside a
longer character, so words can be found and hashed without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_rng = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1

# Factors for the words of a run, by place.  They have nothing in common, so that runs of the same words in another order differ.
PLACES = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row bounds within them); null texts are empty.

    A block holds about ``limit`` bytes of whole texts, or one longer text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, flat[at[first]: at[end]], at[first: end + 1] - at[first]
        first = end


def word_spans(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words end where their text ends."""
    inside = IS_WORD[flat]
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(flat) + 1, bool)
    cut[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends


def hash_spans(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``fold`` ignores the case of A to Z."""
    table = _BYTE_FOLDED if fold else _BYTE
    out = np.zeros(len(starts), np.uint64)
    size = np.cumsum(ends - starts)
    first = 0
    while first < len(starts):
        base = size[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(size, base + BLOCK_BYTES, "right")))
        lengths = (ends - starts)[first:end]
        offsets = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        taken = flat[np.repeat(starts[first:end], lengths) + within]
        out[first:end] = np.add.reduceat(table[taken] * powers(int(lengths.max()))[within], offsets)
        first = end
    return mix(out)


def hashed_words(flat: np.ndarray, bounds: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block and, for each text, where its words begin (one more entry than texts)."""
    starts, ends = word_spans(flat, bounds)
    return hash_spans(flat, starts, ends, fold), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and where each text's runs begin.

    A text with fewer words gives one hash of all its words, one without words none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    first = np.arange(begin[-1]) - begin[text] + bounds[text]
    left = np.minimum(counts, size)[text]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = left.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(size):
        total += np.where(k < left, padded[first + k], np.uint64(0)) * PLACES[k]
    return mix(total), begin
