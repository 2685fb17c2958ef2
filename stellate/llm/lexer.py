"""Word scanning and hashing over whole Arrow text columns with numpy.

A word is a longest run of *word bytes* of the UTF-8 text. Both alphabets here
treat every byte of a non-ASCII character as a word byte, so scanning bytes
finds the same words as scanning characters. Hashes ignore the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
# All but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# ASCII digits and letters, and everything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

# Bytes of text scanned at once; a longer text is scanned alone.
CHUNK_BYTES = 2 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_BYTE_VALUE = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of consecutive texts. Text ``i`` owns words ``first[i]:first[i + 1]``."""

    row: int  # position of the first text in its batch
    first: np.ndarray
    start: np.ndarray  # byte positions in data
    end: np.ndarray
    data: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, with A-Z taken as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        lengths = self.end - self.start
        begin = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
        powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(int(lengths.max()), _STEP))), dtype=np.uint64)
        values = _BYTE_VALUE[self.data[place + np.repeat(self.start, lengths)]] * powers[place]
        return mix(np.add.reduceat(values, begin) + lengths.astype(np.uint64))


def scan(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Find the words of a string column, some megabytes at a time. NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, side="right")) - 1)
        part = data[ends[row] : ends[stop]]
        bounds = ends[row : stop + 1] - ends[row]
        inside = word_bytes[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        # A text's end also ends its last word.
        edge = bounds[1:-1]
        edge = edge[(edge > 0) & (edge < len(part))]
        opens[edge] = inside[edge]
        closes[edge - 1] = inside[edge - 1]
        start = np.flatnonzero(opens)
        yield Words(row, np.searchsorted(start, bounds), start, np.flatnonzero(closes) + 1, part)
        row = stop


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of ``width``-word shingles of each text, as sorted distinct hashes.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none. Text ``i`` owns hashes ``first[i]:first[i + 1]``.
    """
    counts = np.diff(words.first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    h = words.hashes()
    of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(h)) - words.first[:-1][of]
    at = np.flatnonzero(place < made[of])
    mixed = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = place[at] + k < counts[of[at]]
        word = np.where(there, h[np.minimum(at + k, len(h) - 1)], np.uint64(k + 1)) if len(at) else h
        mixed = mix(mixed * _STEP + word)
    first = np.concatenate(([0], np.cumsum(made)))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        mixed[a:b].sort()
    keep = np.ones(len(mixed), bool)
    keep[1:] = mixed[1:] != mixed[:-1]
    begins = first[:-1][made > 0]
    keep[begins] = True
    return mixed[keep], np.concatenate(([0], np.cumsum(keep)))[first]
