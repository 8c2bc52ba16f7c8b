"""Vectorised work on text columns inside tasks.

A column of texts arrives as one buffer of UTF-8 bytes with offsets.  The
functions here find and hash the words of all its texts with numpy in one go,
block by block, so memory follows the block and not the longest text.  Hashes
have 64 bits: a polynomial in the bytes, read off prefix sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from procura.sources.sinks import ensure_checkpoint_dir

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (32, 9, 10, 11, 12, 13)
#: Bytes of text handled at a time.
BLOCK = 1 << 21
#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def saved(df: DataFrame) -> DataFrame:
    """The frame's rows written to the shared checkpoint folder, computed once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values(lower: bool = False) -> np.ndarray:
    """A 64-bit value for each byte; with ``lower``, A-Z count as a-z."""
    of = np.arange(256)
    if lower:
        of[65:91] += 32
    return mix((of.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more at the end); null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, block: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``block`` bytes of ``column``, or one longer text."""
    for batch in batches:
        _, offsets = text_arrays(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; spans come in order and don't overlap."""
    values, out, block = byte_values(lower), np.empty(len(starts), np.uint64), 1 << 16
    up, down = powers(BASE, block), powers(BASE_INVERSE, block)
    i = 0
    while i < len(out):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, lo + block, "right")))
        size = int(ends[j - 1]) - lo
        if size > len(up):
            up, down = powers(BASE, size), powers(BASE_INVERSE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[lo:lo + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


class Words:
    """The words of all texts in a column: runs of bytes that are no blank, or of letters only, or of letters and digits.

    Letters are A-Z, a-z and everything beyond ASCII.

    ``starts`` and ``ends`` are byte positions in ``data``, ``first`` is the
    number of each text's first word (one more at the end).
    """

    def __init__(self, column: pa.Array, letters: bool = False, digits: bool = False):
        self.data, self.offsets = text_arrays(column)
        inside = np.ones(256, bool)
        inside[list(SPACE_BYTES)] = False
        if letters or digits:
            inside[:128] = [chr(i).isalpha() or digits and chr(i).isdigit() for i in range(128)]
        inside = inside[self.data]
        n, bounds = len(self.data), self.offsets
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[bounds < n]
        begins[heads] = inside[heads]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        tails = bounds[bounds > 0] - 1
        stops[tails] = inside[tails]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word."""
        return span_hashes(self.data, self.starts, self.ends, lower)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin (one more at the end).

    A text with fewer words has its whole sequence as its only run, one
    without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    stop = np.repeat(first[1:], runs)
    total, padded = np.zeros(len(at), np.uint64), np.append(words, np.uint64(0))
    for k in range(size):
        here = at + k
        word = padded[np.minimum(here, len(words))]
        if k and (counts < size).any():
            word = np.where(here < stop, word, np.uint64(k))
        total = mix(total + word)
    return total, begin
