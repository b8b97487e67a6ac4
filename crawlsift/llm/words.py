"""Vectorised words and word hashes over Arrow text columns.

A word is a run of bytes other than space and the controls 0x09-0x0D. All functions work on
chunks of a few megabytes, so the memory they take is bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table asked for is kept per base."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        have = np.ones(size, np.uint64)
        filled = 1
        while filled < size:
            step = min(filled, size - filled)
            have[filled : filled + step] = have[:step] * np.uint64(pow(base, filled, 1 << 64))
            filled += step
        _POWERS[base] = have
    return have[:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; another seed gives an independent one.

    Every eight bytes are mixed together with their position before they are added up, so no pattern in
    a word's letters can cancel out, as it can in a sum of powers.
    """
    eights = (ends - starts + 7) >> 3
    first = np.cumsum(eights) - eights
    place = np.arange(eights.sum()) - np.repeat(first, eights)
    at = np.repeat(starts, eights) + 8 * place
    padded = np.append(data, np.zeros(8, np.uint8))
    values = np.ndarray((len(data) + 1,), "<u8", padded.data, 0, (1,))[at]
    spare = np.maximum(at + 8 - np.repeat(ends, eights), 0).astype(np.uint64) * np.uint64(8)
    values = values << spare >> spare
    values = mix(values + (place + (seed << 40)).astype(np.uint64) * np.uint64(_STEP))
    return mix(np.add.reduceat(values, first) + (ends - starts).astype(np.uint64) * np.uint64(_STEP))


@dataclass
class Texts:
    """Some whole texts in one byte array. ``bounds`` has each text's first byte, and the end."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


@dataclass
class Words:
    """Words of some texts: byte ranges, hashes, and ``first`` with each text's first word, and the end."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts, whole, in groups of about ``chunk_bytes`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def words_of(texts: Texts, lower: bool = False, seed: int = 0) -> Words:
    """Words of the texts in order; with ``lower``, A-Z count as a-z."""
    data, bounds = texts.data, texts.bounds
    n = len(data)
    space = _SPACE[data]
    if space.all():
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = bounds[(bounds > 0) & (bounds < n)]
    before[inner] = True
    after[inner - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Words(starts, ends, word_hashes(_LOWER[data] if lower else data, starts, ends, seed), np.searchsorted(starts, bounds))
