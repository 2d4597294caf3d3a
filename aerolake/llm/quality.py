"""Text quality from line labels: a linear-chain conditional random field marks each line as content or boilerplate.

The field is fitted on a bounded sample of labelled texts, whose lines take the
label of their text.  Viterbi decoding then labels the lines of every text, and
the share of words that stand in content lines decides whether it is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.batches import bound_batches, tidied

# The training sample: texts of each label, and lines used from each text.
SAMPLE_TEXTS = 800
SAMPLE_LINES = 64
# Weight of good texts in the fit: losing one costs more than keeping a poor one.
GOOD_WEIGHT = 0.75

SCORES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


SYMBOLS = _table(b"#*$%&|<>")
UPPER = _table(bytes(range(65, 91)))
LOWER = _table(bytes(range(97, 123)))
DIGITS = _table(b"0123456789")
MARKS = _table(b"!?;:=_/\\~^+{}[]()@\"")
N_FEATURES = 14


@dataclass
class LineField:
    """Weights of the field; the unary score is that of content over boilerplate."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    turns: np.ndarray  # turns[i, j]: score of label j after label i; 1 is content


@dataclass
class Lines:
    """Lines that hold a word, for a block of texts."""

    begin: np.ndarray  # first line of each text, one more entry than texts
    words: np.ndarray
    features: np.ndarray


def _within(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def measure(flat: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts for each text of a block, and features of its lines."""
    starts, ends = W.word_spans(flat, bounds)
    hashes = W.hash_spans(flat, starts, ends)
    begin = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(begin))

    covered = np.zeros(len(hashes) + 2, bool)
    if len(hashes) > 2:
        whole = text[:-2] == text[2:]
        keys = W.mix(hashes[:-2] + hashes[1:-1] * np.uint64(3) + hashes[2:] * np.uint64(5) + text[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        window = np.flatnonzero(whole)
        window = window[_repeated(keys[window])]
        for k in range(3):
            covered[window + k] = True
    covered = covered[: len(hashes)]

    # Lines end at line feeds and at the end of their text; only those with a word count.
    breaks = np.flatnonzero(flat == 10)
    line_start = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_start = line_start[line_start < len(flat)]
    line_end = np.concatenate([line_start[1:], [len(flat)]])[: len(line_start)]
    line_end = line_end - (flat[line_end - 1] == 10)
    first_word, last_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    full = last_word > first_word
    line_start, line_end, first_word, last_word = (x[full] for x in (line_start, line_end, first_word, last_word))
    line_begin = np.searchsorted(line_start, bounds)
    line_text = np.repeat(np.arange(len(bounds) - 1), np.diff(line_begin))
    later = np.zeros(len(line_start), bool)
    if len(line_start):
        keys = W.mix(W.hash_spans(flat, line_start, line_end) + (line_end - line_start).astype(np.uint64)) ^ W.mix(line_text.astype(np.uint64))
        later[:] = True
        later[np.unique(keys, return_index=True)[1]] = False

    chars = (flat & 0xC0) != 0x80
    counts = {
        "n_words": np.diff(begin),
        "word_chars": _within(chars & W.IS_WORD[flat], bounds[:-1], bounds[1:]),
        "n_symbols": _within(SYMBOLS[flat], bounds[:-1], bounds[1:]),
        "n_dup_lines": _within(later, line_begin[:-1], line_begin[1:]),
        "n_repeat_words": _within(covered, begin[:-1], begin[1:]),
    }

    n = (last_word - first_word).astype(float)
    size = np.maximum(_within(chars, line_start, line_end), 1)
    upper, lower = _within(UPPER[flat], line_start, line_end), _within(LOWER[flat], line_start, line_end)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    shares = [
        _within(SYMBOLS[flat], line_start, line_end) / np.maximum(n, 1),
        _within(MARKS[flat], line_start, line_end) / np.maximum(n, 1),
        upper / np.maximum(upper + lower, 1),
        _within(again, first_word, last_word) / np.maximum(n, 1),
    ]
    features = np.stack([
        np.ones(len(n)), np.log1p(n), size / np.maximum(n, 1),
        *shares, *(x > 0.4 for x in shares),
        _within(DIGITS[flat], line_start, line_end) / size,
        _within(covered, first_word, last_word) / np.maximum(n, 1),
        later,
    ], axis=1).astype(float)
    return counts, Lines(line_begin, n, features)


def decode(field: LineField, lines: Lines) -> np.ndarray:
    """The most likely labels (true for content) of all lines, by Viterbi decoding of each text."""
    unary = ((lines.features - field.mean) / field.scale) @ field.weights
    counts = np.diff(lines.begin)
    order = np.argsort(-counts, kind="stable")
    first, counts = lines.begin[:-1][order], counts[order]
    back = np.zeros((len(unary), 2), bool)
    score = np.zeros((len(order), 2))
    steps = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(1, steps + 1), "right")
    for t in range(steps):
        k = active[t]
        at = first[:k] + t
        if t:
            before = score[:k, :, None] + field.turns
            back[at] = before[:, 1] > before[:, 0]
            score[:k] = before.max(axis=1)
        score[:k, 1] += unary[at]
    label = score[:, 1] >= score[:, 0]
    out = np.zeros(len(unary), bool)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        at = first[:k] + t
        out[at] = label[:k]
        label[:k] = back[at, label[:k].astype(int)]
    return out


def fit_field(sequences: list[tuple[np.ndarray, int]], rounds: int = 100, rate: float = 0.1) -> LineField:
    """Fit the field to line features with one label for all lines of a sequence, by likelihood ascent."""
    stacked = np.concatenate([x for x, _ in sequences])
    mean, scale = stacked.mean(axis=0), stacked.std(axis=0)
    mean[0], scale[scale < 1e-9] = 0, 1
    longest = max(len(x) for x, _ in sequences)
    data = np.zeros((len(sequences), longest, stacked.shape[1]))
    real = np.zeros((len(sequences), longest), bool)
    gold = np.array([y for _, y in sequences], float)
    for i, (x, _) in enumerate(sequences):
        data[i, : len(x)], real[i, : len(x)] = (x - mean) / scale, True
    # A long text weighs no more than a short one.
    weight = np.where(gold == 1, GOOD_WEIGHT / max(gold.sum(), 1), (1 - GOOD_WEIGHT) / max((1 - gold).sum(), 1)) / real.sum(axis=1)
    # Lines first, so that each step of the recursions reads one row; a chance is kept for each of two labels.
    data, real = np.ascontiguousarray(data.transpose(1, 0, 2)), np.ascontiguousarray(real.T)
    flat = data.reshape(-1, data.shape[2])
    theta = np.zeros(stacked.shape[1] + 4)
    momentum, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = np.exp(np.clip(np.einsum("ij,j->i", flat, theta[:-4]), -30, 30)).reshape(real.shape)
        (e00, e01), (e10, e11) = np.exp(theta[-4:].reshape(2, 2))
        ahead, behind = np.full(real.shape, 0.5), np.full(real.shape, 0.5)  # chance of label 1, from each side
        ahead[0] = odds[0] / (1 + odds[0])
        for t in range(1, longest):
            p = ahead[t - 1]
            zero, one = (1 - p) * e00 + p * e10, ((1 - p) * e01 + p * e11) * odds[t]
            ahead[t] = one / (zero + one)
        for t in range(longest - 2, -1, -1):
            p, x = behind[t + 1], odds[t + 1]
            zero, one = e00 * (1 - p) + e01 * x * p, e10 * (1 - p) + e11 * x * p
            behind[t] = np.where(real[t + 1], one / (zero + one), 0.5)
        one = ahead * behind
        content = one / (one + (1 - ahead) * (1 - behind))
        share = weight * real
        slope = np.einsum("ij,i->j", flat, (share * (gold - content)).ravel())
        p, q, x = ahead[:-1], behind[1:], odds[1:]
        pairs = [(1 - p) * e00 * (1 - q), (1 - p) * e01 * x * q, p * e10 * (1 - q), p * e11 * x * q]
        scaled = share[1:] / sum(pairs)
        seen = [(share[1:] * (1 - gold)).sum(), 0, 0, (share[1:] * gold).sum()]
        slope = np.concatenate([slope, [y - (scaled * z).sum() for y, z in zip(seen, pairs)]]) - 1e-3 * theta
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta = theta + rate * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(mean, scale, theta[:-4], theta[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS, lines: int = SAMPLE_LINES) -> LineField | None:
    """Fit the field on up to ``texts`` labelled texts of each quality (0 or 1) and ``lines`` lines of each.

    Without texts of both qualities there is nothing to learn, and the result is None.
    """
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, flat, bounds in W.text_blocks(batch["text"]):
                _, found = measure(flat, bounds)
                rows = [found.features[a: min(b, a + lines)].astype("<f4").tobytes()
                        for a, b in zip(found.begin[:-1], found.begin[1:])]
                yield pa.record_batch([batch["quality"][first:end].cast(pa.int32()), pa.array(rows, pa.binary())], ["quality", "features"])

    rows = sample.mapInArrow(features, "quality int, features binary").collect()
    rows = sorted((int(r.quality), bytes(r.features)) for r in rows if r.features)
    if len({q for q, _ in rows}) < 2:
        return None
    return fit_field([(np.frombuffer(x, "<f4").reshape(-1, N_FEATURES).astype(float), q) for q, x in rows])


def _judge(flat: np.ndarray, bounds: np.ndarray, field: LineField | None, least_share: float) -> dict[str, np.ndarray]:
    out, lines = measure(flat, bounds)
    content = decode(field, lines) if field else np.ones(len(lines.words), bool)
    share = _within(lines.words * content, lines.begin[:-1], lines.begin[1:]) / np.maximum(out["n_words"], 1)
    failed = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    return out | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= least_share)}


def score_texts(docs: DataFrame, field: LineField | None, least_share: float = 0.5) -> DataFrame:
    """One row per document with its counts, the share of words in content lines, and whether it is kept.

    A null or empty text has no words and is not kept; repeated rows are each
    judged on their own; a null ``doc_id`` stays null; other columns are ignored.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, flat, bounds in W.text_blocks(batch["text"]):
                found = _judge(flat, bounds, field, least_share)
                yield pa.record_batch([batch["doc_id"][first:end], *map(pa.array, found.values())], ["doc_id", *found])

    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judged, f"doc_id {kind}, {SCORES}")


def keep_content(docs: DataFrame, field: LineField | None, least_share: float = 0.5) -> DataFrame:
    """The documents that ``score_texts`` would keep, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, flat, bounds in W.text_blocks(batch["text"]):
                yield batch.slice(first, end - first).filter(pa.array(_judge(flat, bounds, field, least_share)["kept"]))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(tidied(kept), docs.schema)
