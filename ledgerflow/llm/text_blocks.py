"""Vectorised scanning of text columns inside Arrow tasks.

Texts are handled as UTF-8 bytes.  A column is cut into blocks of about a
megabyte of neighbouring texts (one longer text makes its own block), and
every step below works on a whole block with numpy, so cost per word does
not depend on how the words are spread over documents.

Strings are compared by hashes.  Short ones use a 64-bit polynomial over
prefix sums: the hash of any byte range follows from two prefix values in
constant time.  Regular patterns of a thousand bytes and more can cancel out
in such sums, so longer strings are hashed as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SECOND_BASE = 0xD1342543DE82EF95


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and products of them stay well spread."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACES = byte_set((0x09, 0x0D), (0x20, 0x20))
NOT_SPACES = ~SPACES
#: Letters, digits and everything outside ASCII.
WORD_CHARACTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[0x41:0x5B] += 0x20
#: Bytes of the longest string hashed by the polynomial alone.
SHORT = 64

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2^64, kept between blocks."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        known = np.multiply.accumulate(table)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:size]


@dataclass
class TextBlock:
    """Neighbouring texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    caseless: bool = False

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def folded(self) -> np.ndarray:
        """The bytes as they are compared."""
        return _SMALL[self.data] if self.caseless else self.data.copy()

    @cached_property
    def values(self) -> np.ndarray:
        return _VALUES[self.folded]

    def fold_accents(self) -> None:
        """Also treat the accented Latin capitals À to Þ as their small letters."""
        second = np.flatnonzero(self.data[:-1] == 0xC3) + 1
        letter = self.data[second]
        capital = (letter >= 0x80) & (letter <= 0x9E) & (letter != 0x97)
        self.folded[second[capital]] = letter[capital] + 0x20

    def fold_sharp_s(self) -> None:
        """Also treat ß as ss, which stands for it in capitals."""
        second = np.flatnonzero((self.data[:-1] == 0xC3) & (self.data[1:] == 0x9F)) + 1
        self.folded[second - 1] = self.folded[second] = ord("s")

    def rolling_hashes(self, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair in constant time, for strings of a few hundred bytes at most."""
        prefix = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(self.values * _power_table(base, len(self.data)), out=prefix[1:])
        return mix((prefix[ends] - prefix[starts]) * _power_table(pow(base, -1, 1 << 64), len(self.data) + 1)[starts])

    def _long(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[memoryview]]:
        long = np.flatnonzero(ends - starts > SHORT)
        whole = memoryview(np.ascontiguousarray(self.folded))
        return long, [whole[s:e] for s, e in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair; equal strings get equal hashes wherever they stand."""
        hashes = self.rolling_hashes(starts, ends)
        long, strings = self._long(starts, ends)
        hashes[long] = np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(long))
        return hashes

    def range_digests(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128 bits per range, for comparing strings over a whole corpus."""
        high, low = self.rolling_hashes(starts, ends), self.rolling_hashes(starts, ends, _SECOND_BASE)
        long, strings = self._long(starts, ends)
        digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(string) for string in strings), dtype=np.uint64)
        high[long], low[long] = digests[::2], digests[1::2]
        return high, low

    @cached_property
    def code_points(self) -> np.ndarray:
        """Number of code points before each byte position."""
        out = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out

    def stripped(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges without white space at their ends; a range of white space alone becomes empty."""
        solid = np.flatnonzero(NOT_SPACES[self.data])
        first = np.searchsorted(solid, starts)
        last = np.searchsorted(solid, ends) - 1
        empty = first > last
        if not len(solid):
            return starts, starts
        new_starts = np.where(empty, starts, solid[np.minimum(first, len(solid) - 1)])
        return new_starts, np.where(empty, new_starts, solid[last] + 1)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes for which the table ``inside`` is true, never crossing texts.

        Returns ``(starts, ends, bounds)``: the runs of text ``i`` are those
        numbered ``bounds[i]`` to ``bounds[i + 1] - 1``.
        """
        hit = inside[self.data]
        before = np.empty_like(hit)
        after = np.empty_like(hit)
        if len(hit):
            before[0] = after[-1] = False
            before[1:] = hit[:-1]
            after[:-1] = hit[1:]
            edges = self.offsets[1:-1]
            before[edges[edges < len(hit)]] = False
            after[edges[edges > 0] - 1] = False
        starts = np.flatnonzero(hit & ~before)
        ends = np.flatnonzero(hit & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines split at newlines, as ``(starts, ends, bounds)``; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        n_lines = 1 + np.diff(np.searchsorted(breaks, self.offsets))
        return starts, ends, np.concatenate([[0], np.cumsum(n_lines)])

    def per_row(self, flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum of ``flags`` over each text's items."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The text number of every item, from the items' ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(items: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive items of one text, and the number of the first item of each window."""
    n = len(items) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    value = items[:n].copy()
    for k in range(1, size):
        value *= np.uint64(_BASE)
        value += items[k : k + n]
    last = np.repeat(bounds[1:], np.diff(bounds))[:n]
    first = np.flatnonzero(np.arange(n) + size <= last)
    return mix(value[first]), first


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(values), dtype=bool)
    place = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[place] == values


def text_blocks(column: pa.Array, caseless: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks; null texts are empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], caseless)
        row = end
