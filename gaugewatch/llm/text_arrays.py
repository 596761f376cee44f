"""Texts of an Arrow batch as flat NumPy arrays: bytes, words, and hashes of both.

All hashes are 64-bit and depend only on the text, so equal words and equal
word sequences hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text turned into arrays at once; bounds a task's memory, not its result.
SLICE_BYTES = 2 << 20

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20260302).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
# Powers of the base and of its inverse, grown to the longest text met so far.
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, size = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if i > start and size + n > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if len(sizes) > start:
            yield batch.slice(start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after another, and where each text starts (and the last ends)."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An order-dependent hash of two 64-bit arrays."""
    h = (a * _BASE) ^ (b + np.uint64(0x7F4A7C15F39CC060))
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def window_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` neighbouring units, by doubling the run length."""
    if len(units) < width:
        return np.zeros(0, np.uint64)
    h, size = units, 1
    while size * 2 <= width:
        h, size = mix(h[:-size], h[size:]), size * 2
    rest = width - size
    return mix(h[: len(h) - rest], h[rest:]) if rest else h


class RangeHasher:
    """Hashes of any byte ranges of ``raw``, each in constant time, from running sums."""

    def __init__(self, raw: np.ndarray):
        n = len(raw)
        while len(_POWERS[0]) <= n:
            _POWERS[:] = [np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * n, x)])) for x in (_BASE, _UNBASE)]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[raw] * _POWERS[0][:n], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _POWERS[1][starts], (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: their byte spans in ``raw``, hashes, and per text the first word's index."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(column: pa.Array, lower: bool = False) -> Words:
    """Words are maximal runs of bytes other than ASCII white space; ``lower`` folds A-Z."""
    raw, offsets = text_bytes(column)
    if lower:
        raw = LOWER[raw]
    n = len(raw)
    inside = ~_IS_SPACE[raw]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = RangeHasher(raw)(starts, ends)
    return Words(raw, starts, ends, hashes, np.searchsorted(starts, offsets))
