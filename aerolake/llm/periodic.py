"""Stretches of text that repeat the same words over and over.

A suffix automaton holds all word sequences of a stretch.  For every appended
word, the access operation of a link-cut tree over its suffix links visits the
suffixes that end there, in segments that last occurred at the same earlier
word, and recolours them.  A segment as long as the distance between the two
occurrences shows a repetition; the last word where it holds ends the run.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W
from aerolake.llm.batches import bound_batches

# A run repeats its period so often and has so many words.
TIMES = 4
SHORTEST = 6

# Runs are looked for where so many words in a row occurred shortly before.
GRAM = 4


def suffix_automaton(symbols: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state (0 is the empty sequence), and the state of each prefix."""
    link, longest, moves = [-1], [0], [{}]
    prefixes, state = [], 0
    for symbol in symbols:
        new, at = len(link), state
        link.append(0)
        longest.append(longest[state] + 1)
        moves.append({})
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            after = moves[at][symbol]
            if longest[after] > longest[at] + 1:
                # Sequences up to this length now end in more places than the longer ones of their state.
                short = len(link)
                link.append(link[after])
                longest.append(longest[at] + 1)
                moves.append(dict(moves[after]))
                link[after] = short
                while at >= 0 and moves[at].get(symbol) == after:
                    moves[at][symbol] = short
                    at = link[at]
                after = short
            link[new] = after
        prefixes.append(new)
        state = new
    return link, longest, prefixes


class LastOccurrences:
    """A link-cut tree over suffix links whose preferred paths are the segments with one last occurrence.

    Each path is a splay tree ordered by depth; its root holds the occurrence.
    """

    def __init__(self, link: list[int]):
        self.up = [max(x, 0) for x in link]  # state 0 stands for no node
        self.left, self.right = [0] * len(link), [0] * len(link)
        self.last = [-1] * len(link)

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, left, right = self.up, self.left, self.right

        def rotate(x: int, p: int) -> None:
            g = up[p]
            if left[p] == x:
                inner = left[p] = right[x]
                right[x] = p
            else:
                inner = right[p] = left[x]
                left[x] = p
            if inner:
                up[inner] = p
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
            up[p], up[x] = x, g

        top = x
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                top = g
                rotate(*((p, g) if (left[g] == p) == (left[p] == x) else (x, p)))
                rotate(x, up[x])
            else:
                top = p
                rotate(x, p)
        self.last[x] = self.last[top]

    def access(self, node: int, now: int) -> Iterator[tuple[int, int]]:
        """Yield (last occurrence, its deepest node) for each segment from ``node`` to the root; all of them occur ``now``."""
        below, at = 0, node
        while at:
            self._splay(at)
            yield self.last[at], at
            self.last[self.right[at]] = self.last[at]  # what lies deeper keeps its occurrence
            self.right[at] = below
            below, at = at, self.up[at]
        self._splay(node)
        self.last[node] = now


def runs_of(symbols: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period."""
    link, longest, prefixes = suffix_automaton(symbols)
    tree, ends = LastOccurrences(link), {}
    for now, node in enumerate(prefixes):
        for last, deepest in tree.access(node, now):
            period, length = now - last, longest[deepest]
            if last >= 0 and length >= (TIMES - 1) * period and length + period >= SHORTEST:
                ends[now + 1 - length - period, period] = now
    return [(start, end + 1 - start, period) for (start, period), end in sorted(ends.items())]


def stretches(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first and end word of stretches that together hold every run whole; most texts have none.

    Past its first period, all words of a run occurred at most a period before,
    also as runs of ``GRAM`` words.  So many of them in a row are rare elsewhere.
    """
    if len(words) < SHORTEST:
        return
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    grams = W.mix(text.astype(np.uint64))
    for k in range(GRAM):
        grams[: len(words) - k] = W.mix(grams[: len(words) - k] + words[k:])
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order][1:] == grams[order][:-1])
    back = np.full(len(words), len(words), np.int64)
    back[order[same + 1]] = order[same + 1] - order[same]
    back[np.arange(len(words)) + GRAM > bounds[text + 1]] = len(words)  # these would reach into the next text

    found, reach = [], 1
    while reach < len(words):
        # Runs with a period above half of ``reach``, up to it.
        least = reach // 2 + 1 if reach > 1 else 1
        close = np.concatenate([[False], back <= reach, [False]])
        edges = np.flatnonzero(close[1:] != close[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] > max(SHORTEST, TIMES * least) - least - GRAM]
        found += [(max(int(a) - reach, int(bounds[text[a]])), int(b) + GRAM - 1) for a, b in edges]
        reach *= 2
    merged: list[list[int]] = []
    for first, end in sorted(found):
        if merged and first < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    for first, end in merged:
        begin = int(bounds[text[first]])
        yield int(text[first]), first - begin, end - begin


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, its ``runs`` (array of ``start``, ``length``, ``period`` in
    words, by start and period) and ``collapsed``, the words without repetitions, joined by spaces.

    A run is a stretch of at least six words that repeats its smallest period at
    least four times and that no neighbouring word extends.  Of each run,
    ``collapsed`` keeps the first period, unless another run drops it.

    Words are runs of characters other than white space of ASCII.  A null or
    empty text has no words.  Repeated rows and rows without ``doc_id`` are
    treated like others.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, flat, bounds in W.text_blocks(batch["text"]):
                texts = [flat[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = [len(t) for t in texts]
                runs: list[list[dict]] = [[] for _ in texts]
                for text, a, b in stretches(*W.hashed_words(flat, bounds)):
                    runs[text] += [{"start": a + s, "length": n, "period": p} for s, n, p in runs_of(texts[text][a:b])]
                for text, own in enumerate(runs):
                    if own:
                        keep = np.ones(sizes[text], bool)
                        for r in own:
                            keep[r["start"] + r["period"]: r["start"] + r["length"]] = False
                        texts[text] = [texts[text][i] for i in np.flatnonzero(keep)]
                yield pa.record_batch([
                    batch["doc_id"][first:end], pa.array(sizes, pa.int64()),
                    pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                    pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
