"""Vectorised word hashing of text batches: the shared first step of the corpus operators.

Texts stay UTF-8 bytes in Arrow buffers. Every byte of a non-ASCII character is at least 0x80,
so a rule over ASCII separators can be applied to bytes. A word's hash is the sum of a random
64-bit value per byte times a power of an odd base, taken from one running sum over the buffer,
then mixed; no Python string is built per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_BLOCK = 1 << 20


def _byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Random value per byte; 0 marks a separator. Upper case shares the lower-case value."""
    table = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(separators)] = 0
    return table


WHITE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALNUM = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SPACED = _byte_table(WHITE, lower=False)
SPACED_LOWER = _byte_table(WHITE, lower=True)
ALNUM_LOWER = _byte_table(NOT_ALNUM, lower=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def _block_words(data: np.ndarray, cuts: np.ndarray, table: np.ndarray, at: int):
    values = table[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    ends_at = inside.copy()
    ends_at[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends_at[before] = inside[before]
    ends = np.flatnonzero(ends_at) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * _UP[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _DOWN[starts])
    return hashes, starts + at, ends + at


def _long_word(data: np.ndarray, at: int, end: int, table: np.ndarray):
    """The word that starts at ``at`` and may be longer than a block, hashed a block at a time."""
    total, scale, to = np.zeros(1, dtype=np.uint64), 1, at
    while to < end:
        values = table[data[to:min(to + _BLOCK, end)]]
        gaps = np.flatnonzero(values == 0)
        n = int(gaps[0]) if len(gaps) else len(values)
        total += np.sum(values[:n] * _UP[:n], keepdims=True) * np.uint64(scale)
        scale = scale * pow(_BASE, n, 1 << 64) % (1 << 64)
        to += n
        if len(gaps):
            break
    return mix(total), np.array([at]), np.array([to])


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    The bytes are handled a block at a time, each cut at a word's end, so the working memory of
    a very long text stays a small multiple of its size.
    """
    parts, at, size = [], int(offsets[0]), int(offsets[-1])
    while at < size:
        to = min(at + _BLOCK, size)
        if to < size:
            i = np.searchsorted(offsets, to, side="right") - 1
            if offsets[i] > at:
                to = int(offsets[i])
            else:
                gaps = np.flatnonzero(table[data[at:to]] == 0)
                if not len(gaps):
                    parts.append(_long_word(data, at, int(offsets[i + 1]), table))
                    at = int(parts[-1][2][0])
                    continue
                to = at + int(gaps[-1]) + 1
        lo, hi = np.searchsorted(offsets, [at, to])
        cuts = np.unique(offsets[lo:hi] - at)
        parts.append(_block_words(data[at:to], cuts, table, at))
        at = to
    if not parts:
        empty = np.zeros(0, dtype=np.int64)
        return Words(empty.astype(np.uint64), empty, empty, np.zeros(len(offsets), dtype=np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-dependent hash of every run of ``length`` consecutive word hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, done, have = None, 0, {1: hashes}
    size = 1
    while size * 2 <= length:
        half = have[size]
        have[size * 2] = mix(half[:len(half) - size] * np.uint64(3) + np.roll(half, -size)[:len(half) - size])
        size *= 2
    for size in sorted(have, reverse=True):
        if done + size <= length:
            part = have[size][done:done + n]
            out = part if out is None else mix(out * np.uint64(5) + part)
            done += size
    return out


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data, offsets


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``most_bytes`` of text, or one longer text."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
