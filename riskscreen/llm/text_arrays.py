"""Texts of an Arrow batch as one byte array, and rolling hashes of any stretch of it.

The operators of this package work on whole batches: the texts lie one after another in one numpy array, and words,
lines and windows are index ranges into it. A stretch's hash depends only on its bytes, so it compares across batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in pieces of about this many bytes, so that a worker's arrays stay small: they take up to 50 times as much,
#: and what a worker has once used it mostly keeps, also between tasks. A text is never split.
SLICE_BYTES = 1 << 19
#: Pieces for steps that make a row for each piece and bucket: smaller ones would make more rows.
WIDE_SLICE_BYTES = 2 << 20
#: A piece holds at most this many texts; a text's place in its piece fits 16 bits.
SLICE_TEXTS = 1 << 15

_random = np.random.default_rng(20260101)
_BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

_is_space = np.zeros(256, bool)
_is_space[[0x20, *range(0x09, 0x0E)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32
_plain = _lower.copy()
_plain[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 0x20
_plain[ord("0") : ord("9") + 1] = ord("0")


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of the base, modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n * 9 // 8, SLICE_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about `size` bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes, dtype=np.int64) - 1).clip(0) // size + np.arange(len(sizes)) // SLICE_TEXTS
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


class Rolling:
    """Karp-Rabin hashes of any stretch of a sequence of 64-bit values, from its running sum of value x base^place."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])


class Texts:
    """The texts of one piece: `data` holds their UTF-8 bytes, text i is data[bounds[i]:bounds[i + 1]]. Null is empty."""

    def __init__(self, column: pa.Array, lower: bool = False, plain: bool = False):
        """lower: ASCII letters in lower case. plain: that, and ASCII punctuation as spaces and digits as 0."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        self.bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        first, last = self.bounds[0], self.bounds[-1]
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.bounds = self.bounds - first
        if lower or plain:
            self.data = (_plain if plain else _lower)[self.data]
        self._rolling: Rolling | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each stretch [start, end)."""
        if self._rolling is None:
            self._rolling = Rolling(_BYTE_VALUES[self.data])
        return self._rolling(starts, ends)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each word, a run of bytes other than space, tab, line feed, VT, FF and CR."""
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = ~_is_space[self.data]
        begins, stops = inside[1:].copy(), inside[:-1].copy()
        # a text's end also ends a word
        edges = self.bounds
        starts = (begins == 1) & (stops == 0)
        ends = (begins == 0) & (stops == 1)
        inner = edges[(edges > 0) & (edges < len(self.data))]
        starts[inner] |= inside[inner + 1] == 1
        ends[inner] |= inside[inner] == 1
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, self.owner(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each line; every text has one line more than it has line feeds."""
        feeds = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.bounds[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], feeds]), kind="stable")
        owners = np.repeat(np.arange(len(self)), np.bincount(self.owner(feeds), minlength=len(self)) + 1)
        return starts, ends, owners


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of `size` words as 48-bit values: all values, text by text and ascending, and the
    bounds of each text's part. A text with fewer words, but at least one, has its whole word sequence as one shingle."""
    starts, ends, owners = texts.words()
    words = texts.hashes(starts, ends)
    counts = np.bincount(owners, minlength=len(texts))
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - first[owners]
    short = counts[owners] < size
    begins = np.flatnonzero(np.where(short, place == 0, place <= counts[owners] - size))
    values = Rolling(words)(begins, begins + np.minimum(counts[owners[begins]], size))
    keys = np.unique((owners[begins].astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16)))
    bounds = np.searchsorted(keys >> np.uint64(48), np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & np.uint64(2**48 - 1), bounds
