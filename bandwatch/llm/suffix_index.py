"""Words found with one spelling error, over the ranks of all suffixes of a vocabulary (an FM-index)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: So many words are looked up at once; bounds the memory of a search.
AT_ONCE = 5_000


def code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all ``words`` in a row, each word followed by a 0, and the words' lengths."""
    return np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64), np.array([len(w) for w in words])


class SuffixIndex:
    """All suffixes of distinct ``words``, each up to its end mark, by rank.

    The suffixes that begin with some string have ranks without a gap. From their interval follows that of the strings
    that are one letter longer in front, so a search reads a pattern backwards. ``steps`` holds, sorted, the letter before
    every suffix together with the suffix's rank: the place of a letter and a bound in it is the letter's new bound.
    """

    def __init__(self, words: Sequence[str]) -> None:
        text, lengths = code_points(words)
        self.letters, text = np.unique(text, return_inverse=True)
        self.size, self.marks = len(text), len(words)
        ends = np.flatnonzero(text == 0)
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))  # every end mark is a letter of its own, so no two suffixes are equal
        known = 1
        while known <= lengths.max():
            after = np.append(rank[known:], np.zeros(min(known, self.size), np.int64))
            rank = np.unique(rank * (self.size + len(self.letters) + len(ends)) + after, return_inverse=True)[1]
            known *= 2
        before = np.empty(self.size, np.int64)
        before[rank] = np.roll(text, 1)
        self.before = before
        self.steps = np.sort(before * (self.size + 1) + np.arange(self.size))
        word = np.empty(self.size, np.int64)
        word[rank] = np.repeat(np.arange(len(words)), lengths + 1)
        self.word = word

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with ``letter`` in front."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters that stand before each interval, as (interval, letter). Wide intervals are tried with all letters."""
        wide, n = high - low > len(self.letters), len(self.letters)
        few = np.flatnonzero(~wide)
        sizes = (high - low)[few]
        at = np.arange(sizes.sum()) + np.repeat(low[few] - np.cumsum(sizes) + sizes, sizes)
        found = np.unique(np.repeat(few, sizes) * n + self.before[at])
        found = np.concatenate([found, (np.flatnonzero(wide)[:, None] * n + np.arange(n)).ravel()])
        found = found[found % n > 0]
        return found // n, found % n

    def one_error(self, patterns: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(pattern, word) for all words that differ by one letter put in, left out or replaced before the last half of the
        pattern, which must match. A pair may come more than once."""
        for start in range(0, len(patterns), AT_ONCE):
            for pattern, word in self._one_error(patterns[start : start + AT_ONCE]):
                yield pattern + start, word

    def _one_error(self, patterns: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        text, lengths = code_points(patterns)
        at = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        text = np.where(self.letters[at] == text, at, len(self.letters))  # letters unknown here match nothing
        starts = np.cumsum(lengths + 1) - lengths - 1
        # pattern, letters still to read, interval
        exact = np.stack([np.arange(len(patterns)), lengths, np.zeros(len(patterns), int), np.full(len(patterns), self.marks)])
        half = lengths - lengths // 2
        read = []
        while exact.shape[1]:
            whole = exact[1] == half[exact[0]]
            read.append(exact[:, whole])
            exact = self._read(exact[:, ~whole], text, starts)
        exact, wrong = np.concatenate(read, 1), np.zeros((4, 0), int)
        while exact.shape[1] or wrong.shape[1]:
            pattern, left, low, high = exact
            more = left > 0
            omitted = np.stack([pattern, left - 1, low, high])[:, more]
            branch, letter = self.branches(low, high)
            low, high = self.extend(letter, low[branch], high[branch])
            pattern, left = pattern[branch], left[branch]
            met = low < high
            fits = (text[starts[pattern] + np.maximum(left, 1) - 1] == letter) & (left > 0)
            added = np.stack([pattern, left, low, high])[:, met]
            replaced = np.stack([pattern, left - 1, low, high])[:, met & ~fits & (left > 0)]
            exact = np.stack([pattern, left - 1, low, high])[:, met & fits]
            wrong = np.concatenate([self._read(wrong, text, starts), omitted, added, replaced], 1)
            done = wrong[1] == 0
            low, high = self.extend(np.zeros(done.sum(), int), *wrong[2:, done])
            found = low < high
            yield wrong[0, done][found], self.word[self.steps[low[found]]]  # the end mark's letter is 0: its steps are ranks
            wrong = wrong[:, ~done]

    def _read(self, states: np.ndarray, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """States after the next letter of their patterns, without those that nothing matches."""
        pattern, left, low, high = states
        low, high = self.extend(text[starts[pattern] + left - 1], low, high)
        return np.stack([pattern, left - 1, low, high])[:, low < high]
