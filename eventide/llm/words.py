"""Word hashes and word-window hashes of whole Arrow batches, computed with numpy.

A word is a run of bytes other than the ASCII white space (0x20, 0x09-0x0D).
Hashes are 64 bits wide; two different word sequences share one with a chance
of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, so that the arrays beside them stay small.
SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20250331).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the table grows to the longest slice seen."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, SLICE_BYTES * 2), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order looks random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts: ``first[d]:first[d + 1]`` are those of text ``d``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte offsets into ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # the texts' own byte offsets into ``data``

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each position; positions near a text's end run into the next text."""
        return window_hashes(self.hashes, length)

    def fits(self, length: int, count: int) -> np.ndarray:
        """For the first ``count`` positions, whether ``length`` words follow in the same text."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        return room[:count] >= length


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A window's hash joins those of its two halves, which overlap by one word if ``length`` is odd."""
    if length == 1:
        return hashes
    if len(hashes) < length:
        return hashes[:0]
    half = -(-length // 2)
    halves = window_hashes(hashes, half)
    count = len(hashes) - length + 1
    return mix(halves[:count] * np.uint64(BASE) + halves[length - half:length - half + count])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes of text; a longer text stands alone."""
    offsets = text_buffers(texts)[0]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string array; null texts count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of all texts; ``lower`` folds A-Z to a-z first."""
    offsets, data = text_buffers(texts)
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    size = len(data)
    if lower:
        data = LOWER[data]
    inside = ~IS_SPACE[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before[:-1]))
    after = np.zeros(size + 1, dtype=bool)
    after[:-1] = inside
    ends = np.flatnonzero(inside & (edge[1:] | ~after[1:])) + 1
    totals = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power(BASE, size + 1)[:size], out=totals[1:])
    hashes = (totals[ends] - totals[starts]) * _power(INVERSE, size + 1)[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes that ``data`` is cut into at ``starts``, found in slices of whole runs."""
    found, first = [np.zeros(0, np.uint64)], 0
    while first < len(starts):
        begin = int(starts[first])
        last = max(int(np.searchsorted(starts, begin + SLICE_BYTES)), first + 1)
        end = int(starts[last]) if last < len(starts) else len(data)
        totals = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data[begin:end]] * _power(BASE, end - begin)[:end - begin], out=totals[1:])
        own = starts[first:last] - begin
        found.append(mix(np.diff(totals[own], append=totals[-1]) * _power(INVERSE, end - begin)[own]))
        first = last
    return np.concatenate(found)


def same_runs(data: np.ndarray, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> bool:
    """Whether each run of ``data``, which is cut at ``starts``, has the same bytes as the run at its place in ``others``."""
    if (sizes != other_sizes).any():
        return False
    for k in range(0, len(starts), SLICE_BYTES // 8):
        some = slice(k, k + SLICE_BYTES // 8)
        begin, size = int(starts[k]), int(sizes[some].sum())
        if (data[np.repeat(others[some] - starts[some], sizes[some]) + np.arange(begin, begin + size)] != data[begin:begin + size]).any():
            return False
    return True


def contains(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each value is among ``members``."""
    if not len(members):
        return np.zeros(len(values), dtype=bool)
    members = np.sort(members)
    at = np.searchsorted(members, values)
    at[at == len(members)] = 0
    return members[at] == values
