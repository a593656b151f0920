"""Words of whole texts as 64-bit hashes, computed column-wise inside Arrow tasks.

A word is a run of bytes other than the ASCII blanks (space and 0x09-0x0D),
which is the same as the pattern ``[^\\x20\\x09-\\x0D]+`` on the decoded text:
no byte of a longer UTF-8 sequence is an ASCII blank. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are handled in groups of about this many bytes (one text at least).
GROUP_BYTES = 1 << 21
#: Longer words are hashed one by one, so memory does not follow their length.
LONG_WORD = 48

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words of a group of texts; text ``i`` has words ``first[i]:first[i + 1]``."""

    rows: range
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values, by its first value."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out, done, power, width = np.zeros(n, dtype=np.uint64), 0, hashes, 1
    while True:
        if length & width:
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + power[done : done + n])
            done += width
        if done == length:
            return out
        power = mix(power[:-width] * np.uint64(0xD6E8FEB86659FD93) + power[width:])
        width *= 2


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8), bounds


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes, eight at a time for all runs at once; a long run by itself."""
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    alive, at = np.flatnonzero(lengths <= LONG_WORD), 0
    while len(alive):
        piece = eights[starts[alive] + at].view(np.uint64).ravel() & _FIRST_BYTES[np.minimum(lengths[alive] - at, 8)]
        hashes[alive] = mix(hashes[alive] * np.uint64(0x9E3779B97F4A7C15) + piece)
        at += 8
        alive = alive[lengths[alive] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashes


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES, most: int = 1 << 20) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Whole texts a bounded group at a time: their rows, bytes, and offsets in these."""
    data, bounds = text_bytes(column)
    at, n = 0, len(column)
    while at < n:
        end = int(np.searchsorted(bounds, bounds[at] + group_bytes, side="right")) - 1
        end = min(max(at + 1, end), at + most)
        yield range(at, end), data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash the words of every text, a bounded group of whole texts at a time.

    ``lower`` folds the letters A-Z only.
    """
    for rows, data, offsets in text_groups(column):
        own = (_LOWER if lower else _SAME)[data]
        solid = ~_BLANK[own]
        edge = np.ones(len(own) + 1, dtype=bool)
        edge[1:-1] = solid[1:] != solid[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        inside = solid[edges[:-1]] if len(own) else np.empty(0, dtype=bool)
        starts, ends = edges[:-1][inside], edges[1:][inside]
        yield Words(rows, own, starts, ends, hash_runs(own, starts, ends), np.searchsorted(starts, offsets))
