"""Words of whole Arrow text columns as NumPy arrays.

A word is a run of ASCII letters and digits and of any bytes beyond ASCII;
ASCII letters count as lower case.  A slice of documents is handled at once, so
no work is done per word in Python, and slices bound the memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19         # about fifty times as much is in memory while a slice is handled
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


class Slice(NamedTuple):
    """Documents ``first`` to ``first + len(offsets) - 2`` of a column: their bytes and where each begins."""
    first: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Spans of bytes with their hashes; those of document ``d`` are ``per_doc[d]`` to ``per_doc[d + 1]``."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    per_doc: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column in slices of about ``limit`` bytes; a longer text is a slice of its own.  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def spans(inside: np.ndarray, text: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Spans:
    """The runs of bytes marked ``inside``, cut at document starts and at ``cuts``, with hashes of ``text``."""
    size = len(text)
    if size == 0:
        empty = np.zeros(0, dtype=np.int64)
        return Spans(empty, empty, empty.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    new = np.zeros(size + 1, dtype=bool)
    new[offsets] = True
    if cuts is not None:
        new[:-1] |= cuts
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | new[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Spans(starts, ends, span_hashes(text, starts, ends), np.searchsorted(starts, offsets))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of values, the same wherever the span stands."""
    up, down = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(piece: Slice) -> Spans:
    return spans(WORD[piece.data], LOWER[piece.data], piece.offsets)


def shingles(found: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and where each document's begin.

    A document with fewer words, but at least one, has one shingle of them all."""
    counts = np.diff(found.per_doc)
    padded = np.concatenate([found.hashes, np.zeros(size, dtype=np.uint64)])
    total = len(found.hashes)
    hashes = np.zeros(total, dtype=np.uint64)
    doc = np.repeat(np.arange(len(counts)), counts)
    left = found.per_doc[1:][doc] - np.arange(total) if total else np.zeros(0, dtype=np.int64)
    for k in range(size):
        term = padded[k:k + total] * np.uint64(2 * k + 3)
        hashes = hashes * _BASE + (term if k == 0 else np.where(left > k, term, np.uint64(0)))
    keep = (left >= size) | ((counts < size)[doc] & (left == counts[doc]) if total else False)
    per_doc = np.concatenate([[0], np.cumsum(np.where(counts == 0, 0, np.maximum(counts - size + 1, 1)))])
    return mix(hashes[keep]), per_doc


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]
