"""A compressed FM-index over symbols: backward search in a wavelet matrix, many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of symbols as packed bit planes, with counts of the ones before each 64-bit word."""

    def __init__(self, symbols: np.ndarray):
        self.planes: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.zeros(len(ones) // 64 + 1, dtype=np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int32) - np.bitwise_count(words)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            self.planes.append((bit, words, before, len(ones) - int(ones.sum())))
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._starts = np.zeros(int(symbols.max(initial=0)) + 1, dtype=np.int64)
        self._starts[symbols[starts]] = starts

    def ranks(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How many of the symbols before each place equal the one asked for."""
        at = places
        for bit, words, before, zeros in self.planes:
            word = at >> 6
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, ones + zeros, at - ones)
        return at - self._starts[symbols]


def _ranked(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys."""
    order = np.argsort(keys)
    found = np.empty(len(keys), dtype=np.int64)
    found[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return found


def _numbered(starts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` positions the number of the stretch it lies in."""
    return np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=n))


class FMIndex:
    """Finds the first place of every string of ``depth`` symbols (two or more) in a text.

    ``text`` has symbols from 1 up, and a 0 after each piece that strings must not cross.
    Suffixes are sorted by their first ``depth`` symbols, which is as deep as backward search
    needs.  Of the suffix array only the first place of each string is kept.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        padded = np.concatenate([text, np.zeros(depth, dtype=text.dtype)]).astype(np.int64)
        n, ranks, done = len(padded), padded, 1

        def with_ahead(by: int) -> np.ndarray:
            """A key for each suffix from its rank and that of the one ``by`` symbols on."""
            return ranks * (n + 1) + np.concatenate([ranks[by:], np.full(by, ranks[-1])])

        while 2 * done < depth:
            ranks, done = _ranked(with_ahead(done)), 2 * done
        keys = with_ahead(depth - done)
        order = np.argsort(keys)
        self.wavelet = WaveletMatrix(padded[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(padded))])
        # suffixes that start with one string, and the first place of each string
        strings = np.flatnonzero(np.diff(keys[order], prepend=-1))
        self.first = np.minimum.reduceat(order, strings).astype(np.int32)
        self.string = _numbered(strings, n)
        # where the suffixes that share all but the last symbol of a string begin and end
        self.edges = np.append(np.flatnonzero(np.diff(with_ahead(depth - 1 - done)[order], prepend=-1)), n)
        self.block = _numbered(self.edges[:-1], n)

    def _extended(self, symbols: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with each symbol and go on like those from ``lo`` to ``hi``."""
        both = self.wavelet.ranks(np.concatenate([symbols, symbols]), np.concatenate([lo, hi]))
        return self.smaller[symbols] + both[: len(lo)], self.smaller[symbols] + both[len(lo) :]

    def first_places(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each start of a string within the given pieces of the text, the first place of that string.

        Pieces are read from right to left, all at once.  Each symbol extends the match; at
        ``depth`` symbols the match is reported and its last symbol dropped.  Other places give -1.
        """
        found = np.full(len(self.text), -1, dtype=np.int64)
        order = np.argsort(starts - ends)  # longest first, so that the pieces still read stay in front
        starts, ends = starts[order], ends[order]
        lo, hi = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(self.text) + self.depth)
        for read in range(1, int((ends - starts).max(initial=0)) + 1):
            still = int(np.searchsorted(starts - ends, -read, side="right"))
            at = ends[:still] - read
            lo, hi = self._extended(self.text[at], lo[:still], hi[:still])
            if read >= self.depth:
                found[at] = self.first[self.string[lo]]
                block = self.block[lo]
                lo, hi = self.edges[block], self.edges[block + 1]
        return found
