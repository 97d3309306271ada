"""Many texts as one byte array, so that NumPy can work on all of them at once.

An Arrow string column already stores its texts end to end. :class:`FlatText` wraps a run
of its rows, finds their words and gives 64-bit fingerprints of any byte range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; only a single longer text makes a larger chunk.
CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


class Fingerprints:
    """Fingerprints of any range of a value sequence, from one running polynomial sum."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, n), out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = powers(_INVERSE, len(self._sums))[start]
        return mix((self._sums[end] - self._sums[start]) * shift)

    def all_of(self, size: int) -> np.ndarray:
        """Fingerprints of every ``size`` successive values."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * powers(_INVERSE, n))


class FlatText:
    """Rows ``first`` to ``last`` of an Arrow column, as one array of UTF-8 bytes.

    ``bounds[i]`` and ``bounds[i + 1]`` enclose the bytes of row ``i``; a null row is empty.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self.rows = len(bounds) - 1

    def lowered(self) -> FlatText:
        """The same texts with A-Z in lower case; other letters stay."""
        return FlatText(_LOWER[self.data], self.bounds, self.first)

    def fingerprints(self) -> Fingerprints:
        return Fingerprints(_BYTE_VALUES[self.data])

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and each row's first word.

        Words are runs without the bytes that ``between`` marks, by default ASCII white
        space. The third array has one entry more than there are rows.
        """
        n = len(self.data)
        if n == 0:
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(self.rows + 1, dtype=np.int64)
        space = between[self.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.bounds] = True
        opens, closes = ~space, ~space
        opens[1:] &= space[:-1] | edge[1:n]
        closes[:-1] &= space[1:] | edge[1:n]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return starts, ends, np.searchsorted(starts, self.bounds, side="left")


def flat_texts(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[FlatText]:
    """Cuts a string column into runs of whole rows of about ``limit`` bytes each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + n + 1]
    body = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        own = bounds[first:last + 1]
        yield FlatText(body[own[0]:own[-1]], own - own[0], first)
        first = last


def repeats_in_rows(row: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one in their row, and which have an equal one before them."""
    keys = prints ^ mix(row)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order] = np.r_[same, False] | np.r_[False, same] if len(keys) else False
    later[order] = np.r_[False, same] if len(keys) else False
    return twice, later


def word_shingles(text: FlatText, size: int, whole_if_short: bool) -> tuple[np.ndarray, ...]:
    """Fingerprints of every ``size`` successive words, and the row each belongs to.

    With ``whole_if_short``, a row of fewer words gives one fingerprint of them all.
    Also returns the index of each shingle's first word.
    """
    starts, ends, first = text.words()
    n_words = np.diff(first)
    row = np.repeat(np.arange(text.rows), n_words)
    words = text.fingerprints().of(starts, ends)
    at = np.arange(len(words))
    left = first[1:][row] - at
    begins = left >= size
    length = np.full(len(words), size)
    if whole_if_short:
        short = (n_words[row] < size) & (at == first[:-1][row])
        length[short] = n_words[row][short]
        begins |= short
    at = at[begins]
    return Fingerprints(words).of(at, at + length[begins]), row[begins], at
