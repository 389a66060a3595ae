"""Word positions and rolling hashes of Arrow text columns, computed with numpy.

A word is a longest run of bytes other than space and U+0009 to U+000D. Texts are handled
in pieces of about a megabyte, so the arrays stay small whatever the batch holds; a text is
never split, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
_STEPS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


class Texts:
    """Some texts of a column: UTF-8 ``data`` and the ``bounds`` of each text in it."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """The sum of a per-byte array over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of marked bytes; runs end where texts end."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        padded = np.concatenate(([False], inside, [False]))
        starts = np.flatnonzero(inside & (~padded[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside & (~padded[2:] | edge[1:])) + 1
        return starts, ends

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """For each run, the position of its text."""
        return np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
        n = len(self.data)
        up, down = _powers(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.data] * up[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n + 1:
        for i, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    out = _POWERS[0], _POWERS[1]
    if n > 4 * PIECE_BYTES:  # one very long text: do not keep its tables
        _POWERS[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    return out


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, in groups of about ``size`` bytes; NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        to = min(to, len(column))
        yield Texts(data[bounds[at]: bounds[to]], bounds[at: to + 1] - bounds[at], at)
        at = to


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of ``size`` words that lies within one text.

    ``counts`` has the number of words of each text; windows come in text order.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k: k + n] * _STEPS[k]
    return mix(total[at]), at


def shingles(texts: Texts, size: int, codes: np.ndarray = LOWER_CODES) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    starts, ends = texts.runs(~SPACE[texts.data])
    words = texts.hashes(starts, ends, codes)
    counts = np.bincount(texts.owners(starts), minlength=len(texts))
    found, _ = windows(words, counts, size)
    first = np.concatenate(([0], np.cumsum(counts)))
    cut = np.concatenate(([0], np.cumsum(np.maximum(counts - size + 1, 0))))
    out = []
    for i, n in enumerate(counts):
        if n >= size:
            out.append(np.unique(found[cut[i]: cut[i + 1]]))
        elif n:
            whole = (words[first[i]: first[i + 1]] * _STEPS[:n]).sum(dtype=np.uint64)
            out.append(mix(np.array([whole + np.uint64(n)])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sha256_of(parts: Column) -> Column:
    """Lowercase hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(parts, ","), 256)
