"""A compressed full-text index over words: counts the places of any word sequence.

The text's Burrows-Wheeler transform is kept in a wavelet matrix, one packed bit vector per
bit of a word's number. Backward search reads a pattern from its last word to its first
and narrows the range of suffixes that begin with what was read.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` in order, by prefix doubling; the symbols must be such that
    no two suffixes are equal up to the end of the text."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    width, alone = 1, first & np.append(first[1:], True)
    open_ = np.flatnonzero(~alone)
    while len(open_):
        # Only suffixes that still share their rank are sorted again, each within its rank.
        at = order[open_]
        group, after = rank[at], rank[np.minimum(at + width, n)]
        turn = np.argsort(group * (n + 1) + after + 1, kind="stable")
        at, group, after = at[turn], group[turn], after[turn]
        order[open_] = at
        first = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        rank[at] = np.maximum.accumulate(np.where(first, open_, 0))
        open_ = open_[~(first & np.append(first[1:], True))]
        width *= 2
    return order


class WaveletMatrix:
    """Counts a symbol among the first symbols of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.bits = max(1, int(size - 1).bit_length())
        self.words, self.ones, self.zeros = [], [], []
        values = symbols.astype(np.uint32)
        for level in reversed(range(self.bits)):
            bit = (values >> np.uint32(level)) & np.uint32(1) > 0
            packed = np.packbits(np.append(bit, np.zeros(64 + -len(bit) % 64, bool)), bitorder="little")
            packed = packed.view(np.uint64)
            self.words.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            values = np.concatenate([values[~bit], values[bit]])
        self.begin = self._walk(np.arange(size), np.zeros(size, np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, level in enumerate(reversed(range(self.bits))):
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.ones[k][word] + np.bitwise_count(self.words[k][word] & mask)
            at = np.where((symbol >> level) & 1, self.zeros[k] + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``at``."""
        return self._walk(symbol, at) - self.begin[symbol]


class FMIndex:
    """The index of several texts, given as numbers from 1; 0 is no word of any text."""

    def __init__(self, texts: np.ndarray, lengths: np.ndarray):
        size, ends = int(texts.max(initial=0)) + 1, np.cumsum(lengths)
        # Every text ends in a mark of its own, smaller than all words.
        marked = np.insert(texts + len(lengths), ends, np.arange(len(lengths)))
        order = suffix_order(marked)
        before = marked[order - 1] - len(lengths)
        self.matrix = WaveletMatrix(np.maximum(before, 0), size)
        self.first = len(lengths) + np.concatenate([[0, 0], np.cumsum(np.bincount(texts, minlength=size)[1:])])
        self.all = len(marked)

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray):
        """The suffix ranges of patterns with one more word in front."""
        both = self.matrix.rank(np.concatenate([word, word]), np.concatenate([low, high]))
        first = self.first[word]
        return first + both[:len(word)], first + both[len(word):]


def repeated_windows(texts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For each word position, whether the ``window`` words from there, within one text,
    occur at a second place of any text.

    Matching statistics are taken from both ends of the windows still undecided. Read from
    the last one's end, a match that goes on for longer decides all windows within it; read
    from the first one's end, a match that breaks off decides all windows over the break.
    """
    index = FMIndex(texts, lengths)
    begin = np.cumsum(lengths) - lengths
    found = np.zeros(len(texts) + 1, np.int64)
    low, high = begin.copy(), begin + lengths - window   # first and last undecided window
    live = np.flatnonzero(low <= high)
    from_last = True
    while len(live):
        end = (high if from_last else low)[live] + window
        reach = _matches(index, texts, end, low[live])
        start = end - window
        whole = reach <= start
        if from_last:
            np.add.at(found, reach[whole], 1)
            np.add.at(found, start[whole] + 1, -1)
            high[live] = np.where(whole, reach, start) - 1
        else:
            np.add.at(found, start[whole], 1)
            np.add.at(found, start[whole] + 1, -1)
            low[live] = np.where(whole, start + 1, reach)
        live = live[low[live] <= high[live]]
        from_last = not from_last
    return np.cumsum(found)[:-1] > 0


def _matches(index: FMIndex, texts: np.ndarray, end: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """How far to the left, at most to ``stop``, the words before ``end`` occur twice."""
    reach = end.copy()
    live = np.arange(len(end))
    low, high = np.zeros(len(end), np.int64), np.full(len(end), index.all)
    while len(live):
        low, high = index.extend(texts[reach[live] - 1], low, high)
        more = high - low > 1
        live, low, high = live[more], low[more], high[more]
        reach[live] -= 1
        more = reach[live] > stop[live]
        live, low, high = live[more], low[more], high[more]
    return reach
