"""Words, word hashes and word n-gram hashes of whole Arrow batches of text, without a Python loop over words.

A word is a maximal run of bytes other than space and the five ASCII white-space controls.
All separators are ASCII, so words can be cut in UTF-8 bytes. Hashes are equal on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = bytes([32, 9, 10, 11, 12, 13])
SLICE_BYTES = 1 << 19
KEPT_POWERS = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_IS_TOKEN = np.zeros(256, bool)
_IS_TOKEN[48:58] = _IS_TOKEN[97:123] = _IS_TOKEN[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_BASE, _WORD_BASES = 0x9E3779B97F4A7C15, (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as longer texts arrive."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            up, down = np.full(size, self.base, np.uint64), np.full(size, self.inverse, np.uint64)
            up[0] = down[0] = 1
            up, down = np.cumprod(up), np.cumprod(down)
            if size > KEPT_POWERS:  # a single very long text: do not keep tables of its size
                return up[:n], down[:n]
            self.up, self.down = up, down
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), tuple(_Powers(b) for b in _WORD_BASES)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one running sum."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of data[start:end] for each pair."""
    return _run_hashes(_BYTE_VALUES[data], starts, ends, _BYTES)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """data[start:end] of all ranges in a row; the ranges follow each other without overlap."""
    some = ends > starts
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[some]] += 1
    edge[ends[some]] -= 1
    return data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)]


@dataclass
class Words:
    """The words of some texts. Text t has words bounds[t] to bounds[t + 1]; word w is data[starts[w]:ends[w]]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every window of ``size`` words that lies in one text, and the window's text."""
        fits = np.maximum(self.counts - size + 1, 0)
        owner = np.repeat(np.arange(len(fits)), fits)
        before = np.cumsum(fits) - fits
        return np.arange(fits.sum()) - before[owner] + self.bounds[:-1][owner], owner

    def window_hashes(self, first: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
        """64-bit hash of the words first to first + size - 1; the two lanes are independent."""
        return _run_hashes(self.hashes, first, first + size, _WORDS[lane])


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int = SLICE_BYTES, rows: int = 4096) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of at most ``rows`` rows and ``most`` bytes of text (a longer text comes alone)."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = min(at + rows, max(at + 1, int(np.searchsorted(ends, base + most, "right"))))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last ends. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the letters A to Z folded."""
    return _LOWER[data]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Cut texts into words. ``lower`` folds the letters A to Z first."""
    data, at = text_bytes(texts)
    return _cut(lowered(data) if lower else data, at, _IS_WORD)


def word_tokens(texts: pa.Array) -> Words:
    """Cut texts into folded runs of letters and digits, without punctuation; bytes beyond ASCII count as letters."""
    data, at = text_bytes(texts)
    return _cut(lowered(data), at, _IS_TOKEN)


def _cut(data: np.ndarray, at: np.ndarray, kind: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, at), byte_hashes(data, starts, ends))
