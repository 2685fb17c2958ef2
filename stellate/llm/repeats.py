"""Periodic runs: stretches of a text in which the same words come again and again.

A run is found from two equal words, one period apart, by extending them in both
directions as far as the words one period apart stay equal. Those pairs are taken
from a grid that gets wider with the period, so there are about n log n of them,
and every long enough run holds one.

How far two places agree is answered by a grammar that recompression builds over
the words: equal neighbours become one symbol with a count, then pairs of
different neighbours become one symbol, and so on by turns. Equal stretches get
equal symbols except near their ends, so the answer climbs the grammar while the
symbols agree and descends where they differ, in logarithmic time. Many texts share
one grammar; a symbol of its own between them keeps them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lexer import mix

# Words whose texts share a grammar; a longer text has one to itself.
WORDS_AT_ONCE = 200_000
# Pairs of places extended at once.
PAIRS_AT_ONCE = 1 << 20


@dataclass
class Level:
    """One string of the grammar and how the next one groups its symbols."""

    symbols: np.ndarray
    starts: np.ndarray  # where each group begins; empty at the top
    runs: bool  # whether groups are runs of an equal symbol

    def __post_init__(self):
        first = np.zeros(len(self.symbols), bool)
        first[self.starts] = True
        self.first, self.up = first, np.cumsum(first) - 1
        self.ends = np.append(self.starts[1:], len(self.symbols)) if len(self.starts) else self.starts

    def reversed(self) -> Level:
        return Level(self.symbols[::-1], (len(self.symbols) - self.ends)[::-1], self.runs)

    def step(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from a and b on are known to agree, given that the first ones do."""
        return np.minimum(self.ends[self.up[a]] - a, self.ends[self.up[b]] - b) if self.runs else np.ones_like(a)


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Small numbers for pairs of small numbers, equal for equal pairs."""
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def recompress(words: np.ndarray) -> list[Level]:
    """The grammar over ``words`` (numbers from 0), from the words upwards until no symbol repeats."""
    levels, symbols, salt = [], words.astype(np.int64), 0
    while True:
        changes = np.flatnonzero(np.diff(symbols, prepend=-1))
        if len(changes) < len(symbols):
            levels.append(Level(symbols, changes, True))
            symbols = _named(symbols[changes], np.diff(changes, append=len(symbols)))
        if symbols.max() + 1 == len(symbols):
            return [*levels, Level(symbols, np.zeros(0, np.int64), False)]
        # Each symbol takes a side; a left one followed by a right one becomes a pair.
        best = np.zeros(0, np.int64)
        while not len(best):
            for _ in range(2):
                salt += 1
                left = mix(symbols.astype(np.uint64) + np.uint64(salt << 40)) & np.uint64(1) == 0
                for side in (left, ~left):
                    pairs = np.flatnonzero(side[:-1] & ~side[1:])
                    best = pairs if len(pairs) > len(best) else best
        alone = np.ones(len(symbols), bool)
        alone[best + 1] = False
        starts = np.flatnonzero(alone)
        second = np.zeros(len(symbols), np.int64)
        second[best] = symbols[best + 1] + 1
        levels.append(Level(symbols, starts, False))
        symbols = _named(symbols[starts], second[starts])


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from each a on equal those from b on. The last word must be unlike all others, and a != b."""
    a, b, begin = a.copy(), b.copy(), a
    reached, climbing = np.zeros(len(a), np.int64), np.arange(len(a))
    for height, level in enumerate(levels):
        moving, climbed = climbing, []
        while len(moving):
            x, y = a[moving], b[moving]
            same = level.symbols[x] == level.symbols[y]
            reached[moving[~same]] = height
            moving, x, y = moving[same], x[same], y[same]
            up = level.first[x] & level.first[y]
            climbed.append(moving[up])
            moving, x, y = moving[~up], x[~up], y[~up]
            step = level.step(x, y)
            a[moving], b[moving] = x + step, y + step
        climbing = np.concatenate(climbed) if climbed else climbing[:0]
        if not len(climbing):
            break
        a[climbing], b[climbing] = level.up[a[climbing]], level.up[b[climbing]]
    for height in range(reached.max(initial=0), 0, -1):
        below = levels[height - 1]
        moving = np.flatnonzero(reached >= height)
        a[moving], b[moving] = below.starts[a[moving]], below.starts[b[moving]]
        while len(moving):
            x, y = a[moving], b[moving]
            same = below.symbols[x] == below.symbols[y]
            moving, x, y = moving[same], x[same], y[same]
            step = below.step(x, y)
            a[moving], b[moving] = x + step, y + step
    return a - begin


def find_runs(words: np.ndarray, first: np.ndarray, count: np.ndarray, times: int, least: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    Text k owns words[first[k]:first[k] + count[k]]; before, between and after the texts stands
    one word that occurs nowhere else. A run has at least ``times`` periods and ``least`` words.
    """
    text = np.repeat(np.arange(len(count)), count // times)
    if not len(text):
        return np.zeros((0, 4), np.int64)
    period = np.arange(len(text)) - np.repeat(np.cumsum(count // times) - count // times, count // times) + 1
    # A run covers ``times - 1`` periods of places whose partner lies in it too, so a grid that wide meets it.
    grid = (times - 1) * period
    points = (count[text] - period - 1) // grid + 1
    ahead, behind, found = None, None, []
    cuts = np.searchsorted(np.cumsum(points), np.arange(0, points.sum(), PAIRS_AT_ONCE), side="left")
    for low, high in zip(cuts, [*cuts[1:], len(text)]):
        n = points[low:high]
        of = np.repeat(np.arange(low, high), n)
        place = (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)) * grid[of] + first[text[of]]
        equal = words[place] == words[place + period[of]]
        of, place = of[equal], place[equal]
        if not len(of):
            continue
        if ahead is None:
            ahead = recompress(words)
            behind = [level.reversed() for level in ahead]
        p, last = period[of], len(words) - 1
        after = agreement(ahead, place, place + p)
        before = agreement(behind, last - (place - 1), last - (place + p - 1))
        length = before + after + p
        enough = (length >= times * p) & (length >= least)
        rows = np.column_stack([text[of], place - before - first[text[of]], length, p])[enough]
        found.append(np.unique(rows, axis=0))
    rows = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 4), np.int64)
    # A run with period p also has the period 2p; only the smallest counts.
    smallest = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[: len(rows)]
    rows = rows[smallest]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _with_runs(texts: list[list[bytes]], times: int, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the texts without what repeats."""
    count = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(count + 1) - count
    every = [w for t in texts for w in t]
    known = pa.array(every, pa.binary()).dictionary_encode()
    words = np.full(len(every) + len(texts) + 1, -1, np.int64)
    own = np.ones(len(words), bool)
    own[np.append(0, first + count)] = False
    words[own] = known.indices.to_numpy()
    words[~own] = len(known.dictionary) + np.arange(len(texts) + 1)
    runs = find_runs(words, first, count, times, least)
    covered = np.zeros(len(words) + 1, np.int64)
    begin = first[runs[:, 0]] + runs[:, 1]
    np.add.at(covered, begin + runs[:, 3], 1)
    np.add.at(covered, begin + runs[:, 2], -1)
    kept = np.cumsum(covered) == 0
    short = set(runs[:, 0].tolist())
    left = [b" ".join(compress(t, kept[first[k] : first[k] + count[k]]) if k in short else t).decode() for k, t in enumerate(texts)]
    fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs[:, 1:].T], names=["start", "length", "period"])
    offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), pa.array(left, pa.string())


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """doc_id, runs and text for every row of ``docs`` (doc_id, text).

    Words are split at ASCII white space and compared exactly. A run is a stretch of words with
    smallest period p, at least ``times`` * p and ``least`` words long, that no neighbouring word
    continues. ``runs`` lists start (a word's number, from 0), length and period, by start and
    period. ``text`` keeps the words outside runs and the first p of each run, joined by single
    spaces. NULL and empty texts have no runs and an empty text. ``times`` is 2 or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, sent = [], 0, 0
            for k in range(batch.num_rows):
                # Bytes are split at ASCII white space only.
                held.append((batch.column(1)[k].as_py() or "").encode().split())
                size += len(held[-1])
                if size >= WORDS_AT_ONCE or k == batch.num_rows - 1:
                    columns = _with_runs(held, times, least)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(sent, len(held)), *columns], names=["doc_id", "runs", "text"])
                    held, size, sent = [], 0, k + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
