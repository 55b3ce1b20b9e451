"""Whole texts as numpy arrays of words and word hashes.

A word is a longest run of bytes other than space and the controls 9 to 13,
that is the pattern ``[^\\x20\\x09-\\x0D]+`` over UTF-8. All functions work on
one Arrow batch at a time and cost a fixed number of bytes per input byte;
`text_slices` cuts a batch so that this stays small whatever the batch holds.

Hashes are 64-bit polynomials in an odd base over random byte values, so any
run of bytes or words is hashed from two prefix sums without a loop. They are
the same in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are handled this many bytes at a time (a longer text alone)."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES + 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least `n` of each."""
    return _usual_powers() if n <= SLICE_BYTES + 1 else _powers(n)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for ascending runs of bytes.

    The prefix sums are made piece by piece and kept only where a run starts
    or ends, so a text of any length costs a bounded amount of memory.
    """
    up, down = powers(SLICE_BYTES + 1)
    low, high = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    total = np.uint64(0)
    for begin in range(0, len(data) + 1, SLICE_BYTES):
        part = data[begin : begin + SLICE_BYTES]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        scale = np.uint64(pow(int(_BASE), begin, 1 << 64))
        sums = sums * scale + total
        back = np.uint64(pow(int(_INVERSE), begin, 1 << 64))
        i, j = np.searchsorted(starts, [begin, begin + SLICE_BYTES])
        low[i:j] = sums[starts[i:j] - begin]
        high[i:j] = down[starts[i:j] - begin] * back
        i2, j2 = np.searchsorted(ends, [begin, begin + SLICE_BYTES])
        ends_here = sums[ends[i2:j2] - begin]
        total = sums[-1]
        out_ends = ends_here if begin == 0 else np.concatenate([out_ends, ends_here])
    return mix((out_ends - low) * high + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, bytes, row offsets).

    Null texts are empty. A slice holds about `SLICE_BYTES`, or one longer text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of some texts: byte ranges, hashes and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        solid = np.zeros(len(data) + 2, np.int8)
        solid[1:-1] = ~_SPACE[data]
        change = np.diff(solid)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        # A word that runs over the border between two texts is two words.
        cuts = np.unique(offsets[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        cuts = cuts[(solid[cuts] == 1) & (solid[cuts + 1] == 1)]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, offsets)
        """Index of each text's first word; one more entry ends the last text."""

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return byte_run_hashes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of each window of `size` words inside one text, and its text."""
        counts = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        return np.arange(len(text)) - before[text] + self.first[:-1][text], text

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without the words marked in `gone`; each goes with the white space behind it."""
        after = np.append(self.starts[1:], len(self.data))
        after = np.minimum(after, np.repeat(self.offsets[1:], self.counts))
        cuts = np.flatnonzero(gone)
        spans = np.zeros(len(self.data) + 1, np.int8)
        spans[self.starts[cuts]] += 1
        np.subtract.at(spans, after[cuts], 1)
        keep = np.cumsum(spans, dtype=np.int8)[:-1] == 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[self.offsets].astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(self.data[keep])]).cast(pa.string())
