"""A compressed full-text index over integer symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts a symbol's occurrences in any prefix, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(kinds - 1).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((bit, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.base = self._walk(np.arange(kinds), np.zeros(kinds, np.int64))

    def _walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            inside = (at & 63).astype(np.uint64)
            ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << inside) - np.uint64(1)))
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbols[i]`` occurs before position ``at[i]``."""
        return self._walk(symbols, at) - self.base[symbols]


class FmIndex:
    """FM-index of a text, exact for patterns of up to ``depth`` symbols.

    Suffixes are sorted by their first ``depth`` symbols, which is all that
    patterns of that length can tell apart.
    """

    def __init__(self, text: np.ndarray, kinds: int, depth: int) -> None:
        n = len(text)
        rank, done = text.astype(np.int64), 1
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[: max(0, n - done)] = rank[done:] + 1
            key = rank * (max(n, kinds) + 2) + ahead
            self.suffixes = np.argsort(key, kind="stable")
            step = key[self.suffixes]
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = np.concatenate(([0], np.cumsum(step[1:] != step[:-1])))
            done *= 2
            if done >= depth:
                break
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=kinds))))
        self.turned = WaveletMatrix(text[self.suffixes - 1], kinds)

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of every row of ``patterns``, by backward search.

        The search for a pattern stops, with an empty range, once fewer than
        ``least`` places are left.
        """
        last = patterns[:, -1]
        low, high = self.before[last], self.before[last + 1]
        open_ = np.arange(len(patterns))
        for k in reversed(range(patterns.shape[1])):
            if k < patterns.shape[1] - 1:
                symbols = patterns[open_, k]
                low[open_] = self.before[symbols] + self.turned.rank(symbols, low[open_])
                high[open_] = self.before[symbols] + self.turned.rank(symbols, high[open_])
            enough = high[open_] - low[open_] >= least
            high[open_[~enough]] = low[open_[~enough]]
            open_ = open_[enough]
        return low, high
