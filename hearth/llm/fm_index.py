"""Finding phrases in a shard of texts with an FM-index.

The index holds strings of symbols (words numbered from 1). It keeps their
Burrows-Wheeler transform as a wavelet matrix, which counts a symbol in any
prefix with one lookup a bit, and every few positions of the suffix array.
All phrases are searched at once, as arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class WaveletMatrix:
    """Counts symbols in prefixes of a sequence of whole numbers."""

    def __init__(self, sequence: np.ndarray, largest: int):
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (sequence >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bits)]).astype(np.int32)
            self.levels.append((shift, ones, len(sequence) - int(ones[-1])))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where prefixes of length ``at`` end within the sequence sorted by
        bits; ends of the same symbol differ by its count between them."""
        for shift, ones, zeros in self.levels:
            before = ones[at]
            at = np.where((symbols >> shift) & 1, zeros + before, at - before)
        return at

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbols at positions ``at``."""
        out = np.zeros(len(at), np.int64)
        for _, ones, zeros in self.levels:
            before = ones[at]
            bit = ones[at + 1] - before
            out = 2 * out + bit
            at = np.where(bit, zeros + before, at - before)
        return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The positions of ``text`` in the order of the suffixes that start there.
    Zeros end strings; each of them counts as smaller than all after it."""
    ends = text == 0
    keys = text + ends.sum()
    keys[ends] = np.arange(ends.sum())
    n, step = len(text), 1
    order = np.argsort(keys, kind="stable")
    rank = _ranks(keys[order], np.zeros(n, np.int64), order, np.arange(n))
    slots = np.arange(n)
    while True:
        # Only positions that share their rank are compared further, with the
        # rank of what follows: the compared length doubles each time.
        taken = rank[order[slots]]
        tied = np.zeros(len(slots), bool)
        tied[1:] = taken[1:] == taken[:-1]
        tied[:-1] |= tied[1:]
        slots = slots[tied]
        if not len(slots):
            return order
        some = order[slots]
        keys = rank[some] * (n + 1) + rank[some + step]  # a tie never reaches the end of the text
        by_key = np.argsort(keys, kind="stable")
        order[slots] = some[by_key]
        rank = _ranks(keys[by_key], rank, some[by_key], slots)
        step *= 2


def _ranks(keys: np.ndarray, rank: np.ndarray, order: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """``rank`` with that of ``order``'s positions set to the first slot of their key."""
    if len(keys):
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order] = slots[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return rank


class FMIndex:
    """``text``: strings of symbols from 1 up, each ended by a zero."""

    def __init__(self, text: np.ndarray, largest: int):
        order = suffix_order(text)
        before = text[order - 1]
        self.matrix = WaveletMatrix(before, largest)
        counts = np.bincount(text, minlength=largest + 1)
        symbols = np.arange(largest + 1)
        # A symbol's first row in suffix order, less where its prefix counts start.
        self.shift = np.cumsum(counts) - counts - self.matrix.place(symbols, np.zeros(largest + 1, np.int64))
        # Sampled: every eighth position of a string, its first one included, so
        # that a walk to the left never leaves the string.
        ends = np.flatnonzero(text == 0)
        begins = np.concatenate([[0], ends[:-1] + 1])
        within = np.arange(len(text)) - np.repeat(begins, ends - begins + 1)
        sampled = within[order] % SAMPLE_EVERY == 0
        self.sampled = sampled
        self.sample_at = np.cumsum(sampled) - 1
        self.samples = order[sampled]
        self.size = len(text)

    def _back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.matrix.place(symbols, rows) + self.shift[symbols]

    def search(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase; phrase p
        is ``symbols[starts[p]:starts[p] + lengths[p]]``."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        live = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = live[(lengths[live] >= step) & (low[live] < high[live])]
            if not len(live):
                break
            symbol = symbols[starts[live] + lengths[live] - step]
            low[live], high[live] = self._back(symbol, low[live]), self._back(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row: steps to the left up to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            rows[walking] = self._back(self.matrix.symbol(at), at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_at[rows]] + steps
