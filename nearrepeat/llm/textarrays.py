"""Word, line and window codes of Arrow string columns, computed with numpy.

Inside a task, texts stay in their UTF-8 buffer. Words are runs of bytes; each
gets a 64-bit code from a polynomial over its bytes, and a window of words gets
one from a polynomial over its words' codes, so equal sequences have equal
codes on every machine and in every run. Two different sequences share a code
with a chance of about 1 in 2^60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
LINE_FEED = b"\n"
SLICE_BYTES = 2 << 20
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit code of each values[start:end]; starts ascend, and a span's length counts too."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(base, -1, 1 << 64)
    i = 0
    while i < len(starts):
        # A block of spans over about a million values bounds the temporary arrays.
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + (1 << 20))))
        lo, hi = int(starts[i]), int(ends[i:j].max())
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((values[lo:hi].astype(np.uint64) + np.uint64(1)) * powers(base, hi - lo), out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * powers(inverse, hi - lo + 1)[s] + (e - s).astype(np.uint64)
        i = j
    return mixed(out)


@dataclass
class Runs:
    """The words (or lines) of some texts: byte spans in ``data``, codes, and per row the first one."""

    data: np.ndarray
    bounds: np.ndarray  # of rows, in bytes
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray  # rows + 1 entries: row r has runs first[r] to first[r + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First run and code of every window of n consecutive runs of one row."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.codes))
        at = np.flatnonzero(left >= n)
        return at, span_codes(self.codes, at, at + n, WORD_BASE)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row bounds; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Runs:
    """The maximal runs of bytes outside ``separators`` in each text, A-Z lower-cased if asked."""
    data, bounds = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[heads] = word[heads]
    closes = np.zeros(len(data) + 1, bool)
    closes[1:-1] = word[:-1] & ~word[1:] if len(data) else False
    inner = heads[heads > 0]
    closes[inner] = word[inner - 1]
    if len(data):
        closes[-1] = word[-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Runs(data, bounds, starts, ends, span_codes(data, starts, ends, BYTE_BASE), np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.diff(utf8(texts)[1])
        ends = np.cumsum(sizes)
        i = 0
        while i < batch.num_rows:
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(i, j - i)
            i = j


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the flags are set between each two bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def repeated(rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code: whether its row has it twice or more, and whether this is a later one of them."""
    keys = mixed(codes + rows.astype(np.uint64) * np.uint64(BYTE_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def covered(at: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in a span that starts in ``at`` and has ``width`` positions."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + width, -1)
    return np.cumsum(steps[:-1]) > 0
