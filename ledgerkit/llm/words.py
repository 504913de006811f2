"""Vectorised word handling over Arrow string columns.

Texts of a batch are joined into one byte buffer, a separator byte after
each text, and cut into words with array operations. Words get 64-bit
hashes, so that windows of consecutive words can be compared as numbers. Two
different words or windows share a hash with odds of one in 2^64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that end a word of lower-cased item text: all ASCII but digits and a-z.
PUNCTUATION = np.array([b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A) for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = x * _M1
    x ^= x >> np.uint64(32)
    x *= _M2
    x ^= x >> np.uint64(29)
    return x


def slices(texts: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of up to ``rows`` consecutive texts of about ``limit`` bytes; a longer text is a range of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, done + limit, side="right"))))
        yield start, stop
        start = stop


def joined(texts: pa.Array, separator: str = " ") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, ``separator`` after each, and where each starts (one entry more)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if separator:
        texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(separator, pa.large_string()))
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of some texts: where each starts and ends in ``data``, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def whole(self, size: int) -> np.ndarray:
        """For each word, whether the window of ``size`` words from it stays within its text."""
        return np.arange(len(self.starts)) + size <= np.repeat(self.first[1:], self.counts)


def find_words(texts: pa.Array, breaks: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words of every text: runs of bytes that aren't ``breaks``. ``lower`` turns A-Z into a-z first."""
    data, at = joined(pc.ascii_lower(texts) if lower else texts, "\n")
    inside = np.concatenate([[False], ~breaks[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, at))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    left = ends - starts
    out = mix(eight[starts] & _KEEP[np.minimum(left, 8)] ^ (left.astype(np.uint64) << np.uint64(56)))
    rows = np.flatnonzero(left > 8)
    at = 8
    while len(rows):
        rest = left[rows] - at
        out[rows] = mix(out[rows] + (eight[starts[rows] + at] & _KEEP[np.minimum(rest, 8)]))
        at += 8
        rows = rows[rest > 8]
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position; the last ``size - 1`` positions are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = power[done : done + n]
            out = mix(part) if out is None else mix(out + part)
            done += width
        if done == size:
            return out
        power = mix(power[:-width] * np.uint64(3) + power[width:])
        width *= 2


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes of seven bits each, so that small ones take one byte."""
    values = values.astype(np.uint64)
    size = np.ones(len(values), np.int64)
    for k in range(1, 10):
        more = values >= np.uint64(1 << (7 * k))
        if not more.any():
            break
        size += more
    at = np.cumsum(size) - size
    out = np.empty(int(size.sum()), np.uint8)
    for k in range(int(size.max(initial=0))):
        rows = slice(None) if k == 0 else size > k
        out[at[rows] + k] = (values[rows] >> np.uint64(7 * k) & np.uint64(127)) | ((size[rows] > k + 1).astype(np.uint64) << np.uint64(7))
    return out.tobytes()


def unpack(data: bytes | memoryview | np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` turned into ``data``."""
    raw = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(raw < 128) + 1
    at = np.concatenate([[0], ends])[:-1]
    size = ends - at
    out = np.zeros(len(at), np.uint64)
    for k in range(int(size.max(initial=0))):
        rows = slice(None) if k == 0 else size > k
        out[rows] |= (raw[at[rows] + k].astype(np.uint64) & np.uint64(127)) << np.uint64(7 * k)
    return out


def binaries(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def segments_for(docs: DataFrame, text_col: str, segment_bytes: int) -> int:
    """A power of two: how many segments of ``segment_bytes`` the texts fill."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return 1 << max(0, int(total // segment_bytes)).bit_length()


def segment_slices(hashes: np.ndarray, segments: int) -> np.ndarray:
    """Bounds of each segment in sorted hashes: segments split the hash range evenly."""
    bits = segments.bit_length() - 1
    firsts = np.arange(segments, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(hashes, firsts), len(hashes))
