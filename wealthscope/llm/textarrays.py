"""Vectorised words and rolling hashes over the text buffers of Arrow batches.

A batch's texts lie back to back in one UTF-8 buffer.  A polynomial prefix hash
over that buffer gives the 64-bit hash of any byte range in constant time, so
words and fixed-length windows are hashed with a few numpy passes and no
per-word Python.  Hashes depend only on the bytes, never on the batch, the
process or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.ones(1 << bits, dtype=np.uint64), np.ones(1 << bits, dtype=np.uint64)
    for k in range(bits):
        half = 1 << k
        up[half : 2 * half] = up[:half] * np.uint64(pow(_BASE, half, 1 << 64))
        down[half : 2 * half] = down[:half] * np.uint64(pow(_INVERSE, half, 1 << 64))
    return up, down


class Texts:
    """The texts of some consecutive rows: ``data`` bytes and ``bounds`` offsets (one more than rows)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def prefix_hash(self, fold_case: bool = False) -> PrefixHash:
        return PrefixHash(self.data, fold_case)

    def lines(self) -> tuple[Texts, np.ndarray]:
        """The ``\\n``-split lines of all texts, in order, and how many each text has."""
        breaks = np.flatnonzero(self.data == 0x0A)
        bounds = np.sort(np.concatenate([self.bounds, breaks + 1]))
        return Texts(self.data, bounds), 1 + np.diff(np.searchsorted(breaks, self.bounds))

    def words(self, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words (runs of bytes not in ``gaps``: ASCII white space)
        and, per text, the index of its first word (one more than texts)."""
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~gaps[self.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends, np.searchsorted(starts, self.bounds)


class PrefixHash:
    """Hashes of byte ranges of one buffer; equal bytes give equal hashes anywhere."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        bits = max(16, int(len(data)).bit_length())
        up, self._down = _powers(bits)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every range of ``length`` bytes, by start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows holding about ``most_bytes`` of text each (a
    longer text stands alone), with their texts.  A null text counts as empty."""
    texts = batch.column(column).fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
        to = min(to, len(texts))
        yield batch.slice(at, to - at), Texts(whole[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to
