"""A compressed full-text index over words: an FM-index with a wavelet matrix.

The index keeps no suffix array, only the permuted text in bits, and finds all
occurrences of a run of words by backward search. Many texts are searched in
step with each other, one word of each at a time.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Bits packed to one each, with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers, a bit of all of them at each level."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(int(values.max(initial=0)).bit_length(), 1))):
            bits = (values >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(bits), len(bits) - int(bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the next of these symbols at or after each place is at the lowest level.

        Differences between results for one symbol count its occurrences.
        """
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(places)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places


class WordIndex:
    """Finds all windows of ``window`` words among texts, and the least owner of each."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, owners: np.ndarray, window: int):
        """Text i has the words from ``bounds[i]`` to ``bounds[i + 1]`` and belongs to ``owners[i]``."""
        self.window, texts = window, len(bounds) - 1
        self.names, symbols = np.unique(words, return_inverse=True)
        lengths = np.diff(bounds)
        size = len(words) + texts
        ends = np.cumsum(lengths + 1) - 1  # a mark of its own ends each text
        is_word = np.ones(size, bool)
        is_word[ends] = False
        rank = np.zeros(size, np.int64)
        rank[ends], rank[is_word] = np.arange(texts), symbols + texts
        ranks, length = {1: rank}, 1
        while length <= lengths.max(initial=0):  # order by ever longer beginnings
            key = rank * (size + 1)
            key[:-length] += rank[length:] + 1
            order = np.argsort(key)
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank, length = np.empty(size, np.int64), 2 * length
            rank[order] = new
            ranks[length] = rank
        suffixes = np.empty(size, np.int64)
        suffixes[rank] = np.arange(size)

        before = np.zeros(size, np.int64)
        before[is_word] = symbols + 1
        self.permuted = WaveletMatrix(before[suffixes - 1])
        counts = np.bincount(symbols, minlength=len(self.names))
        every = np.arange(len(self.names)) + 1
        # From a place at the lowest level to the suffixes that begin with the symbol.
        self.shift = texts + np.cumsum(counts) - counts - self.permuted.descend(every, 0 * every)
        self.size = size

        def groups(depth: int) -> np.ndarray:
            """First suffix of each group that begins with the same ``depth`` words."""
            differs, at = np.zeros(size - 1, bool), 0
            for length in sorted(ranks, reverse=True):
                if depth & length:
                    beyond = np.append(ranks[length], np.full(depth, -1))[suffixes + at]
                    differs |= (beyond[1:] != beyond[:-1]) | (beyond[1:] < 0)
                    at += length
            return np.concatenate([[0], np.flatnonzero(differs) + 1])

        self.wide, self.full = groups(window - 1), groups(window)
        owner = np.repeat(owners, lengths + 1)
        self.least = np.minimum.reduceat(owner[suffixes], self.full)

    def least_owners(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each word of these texts, the least owner of the window that begins there.

        Every text has to be among those indexed. Backward search lengthens
        the match at hand by a word on the left; once it has a window's length, a word on
        the right goes. Words where no window begins have the largest number.
        """
        found = np.full(len(words), np.iinfo(np.int64).max)
        symbols = np.searchsorted(self.names, words)
        order = np.argsort(bounds[:-1] - bounds[1:], kind="stable")  # longest first
        lengths, ends = np.diff(bounds)[order], bounds[1:][order]
        low, high = np.zeros(len(order), np.int64), np.full(len(order), self.size)
        for step in range(lengths.max(initial=0)):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            low, high = low[:active], high[:active]
            if step >= self.window:
                group = np.searchsorted(self.wide, low, side="right")
                low = self.wide[group - 1]
                high = np.append(self.wide, self.size)[group]
            at = ends[:active] - 1 - step
            symbol = symbols[at]
            low, high = (self.permuted.descend(symbol + 1, place) + self.shift[symbol]
                         for place in (low, high))
            if step >= self.window - 1:
                found[at] = self.least[np.searchsorted(self.full, low, side="right") - 1]
        return found
