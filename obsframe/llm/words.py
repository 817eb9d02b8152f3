"""Words of whole texts and 64-bit hashes of word runs, a block of texts at a time.

All separators are ASCII, so words are found on the UTF-8 bytes themselves and
a block of texts needs no Python loop over its words. Hashes are polynomials
over random byte values modulo 2^64, read off running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _all_but(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Bytes of a word: anything but ASCII white space.
NOT_SPACE = _all_but((0x20, 0x20), (0x09, 0x0D))
#: Bytes of a word: ASCII digits and lower-case letters, and everything beyond ASCII.
LETTERS_DIGITS = _all_but((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random value for every byte, to hash runs of bytes by."""
    return _BYTE_VALUES[data]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, step, np.uint64)])) for step in (_BASE, _INVERSE))


_usual_powers = lru_cache(maxsize=1)(lambda: _powers(2 * BLOCK_BYTES))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for ``n`` places; only those that usual blocks need are kept."""
    return _usual_powers() if n <= 2 * BLOCK_BYTES else _powers(n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair, equal for equal runs wherever they stand."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class TextBlock:
    """The bytes of some texts, one after the other, and where their words lie."""

    data: np.ndarray  # uint8, lower-cased if asked for
    offsets: np.ndarray  # first byte of each text, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    word_offsets: np.ndarray  # first word of each text, and the end

    @cached_property
    def hashes(self) -> np.ndarray:
        return run_hashes(byte_values(self.data), self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of n words that stay within one text."""
        last = np.repeat(self.word_offsets[1:], self.counts) - n
        first = np.flatnonzero(np.arange(len(self.starts)) <= last)
        return first, run_hashes(self.hashes, first, first + n)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, or parts of texts as binary, and their offsets; a null text has none."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool) -> TextBlock:
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    starts = np.flatnonzero(inside & (before | cut[:-1]))
    ends = np.flatnonzero(inside & (after | cut[1:])) + 1
    return TextBlock(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if i > first and held + size > limit:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield batch.slice(first)


def word_block(batch: pa.RecordBatch, word_bytes: np.ndarray, lower: bool, column: str = "text") -> TextBlock:
    return split(*text_bytes(batch.column(column)), word_bytes, lower)
