"""A bidirectional FM-index over the word ids of one shard, with vectorized phrase extension.

A phrase is represented by a suffix array interval and an equally sized interval in the suffix array of
the reversed text. The Burrows-Wheeler transform (BWT) over the first interval lists the words preceding
the phrase, and the reverse BWT over the second lists the words following it.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

# Terminates every text segment and never appears within a phrase.
SEPARATOR_ID = 0


class Intervals(NamedTuple):
    """Intervals of equal-length phrases. Each phrase is ``word`` followed by the shorter phrase at index ``rest``."""

    word: np.ndarray
    rest: np.ndarray
    start: np.ndarray
    reverse_start: np.ndarray
    size: np.ndarray

    def only(self, mask: np.ndarray) -> "Intervals":
        return Intervals(*[field[mask] for field in self])


class FmIndex:
    """FM-index for phrases of up to ``depth`` words. ``ids`` must end with ``SEPARATOR_ID``."""

    def __init__(self, ids: np.ndarray, depth: int):
        self._ids, self._depth = ids, depth
        self._before = _burrows_wheeler_transform(ids, depth)
        # BWT row indices grouped by word. A row's position in this array is its LF mapping.
        self._occurrences = _stable_argsort(self._before)
        self._first_words = self._before[self._occurrences]

    def empty_phrase(self) -> Intervals:
        return Intervals(*np.zeros((4, 1), np.int64), np.array([len(self._ids)]))

    def extend_left(self, phrases: Intervals) -> Intervals:
        """Return all one-word left extensions of the given phrases.

        The LF mapping maps the rows of an interval that share a word to the extended phrase's interval.
        In the reverse index, the extensions partition the shorter phrase's interval in word order.
        """
        deltas = np.zeros(len(self._ids) + 1, np.int32)
        phrase_numbers = np.arange(1, len(phrases.start) + 1)
        deltas[phrases.start] += phrase_numbers
        deltas[phrases.start + phrases.size] -= phrase_numbers
        parent_indices = np.cumsum(deltas, dtype=np.int32)[self._occurrences] - 1
        is_boundary = (parent_indices[1:] != parent_indices[:-1]) | (
            self._first_words[1:] != self._first_words[:-1]
        )
        bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        has_parent = parent_indices[bounds[:-1]] >= 0
        start = bounds[:-1][has_parent]
        size = np.diff(bounds)[has_parent]
        word = self._first_words[start]
        rest = parent_indices[start]

        parent_order = _stable_argsort(rest)
        reverse_start = np.empty_like(start)
        reverse_start[parent_order] = _exclusive_cumsum(size[parent_order])
        reverse_start += (phrases.reverse_start - _exclusive_cumsum(phrases.size))[rest]
        return Intervals(word, rest, start, reverse_start, size).only(
            word != SEPARATOR_ID
        )

    def only_word_before(self, phrases: Intervals) -> np.ndarray:
        """Return the word that precedes every occurrence of each phrase, or ``SEPARATOR_ID`` if there is none."""
        return _unique_word_in_range(self._before, phrases.start, phrases.size)

    def only_word_after(self, phrases: Intervals) -> np.ndarray:
        """Return the word that follows every occurrence of each phrase, or ``SEPARATOR_ID`` if there is none."""
        return _unique_word_in_range(self._after, phrases.reverse_start, phrases.size)

    @cached_property
    def _after(self) -> np.ndarray:
        return _burrows_wheeler_transform(self._ids[::-1], self._depth)


def _burrows_wheeler_transform(ids: np.ndarray, depth: int) -> np.ndarray:
    """Return the word preceding each rotation of the text, with rotations sorted by their first ``depth`` words."""
    ranks, prefix_length = ids.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32 | np.roll(ranks, -step)
        order = np.argsort(keys)
        prefix_length = prefix_length + step
        if prefix_length == depth:
            return ids[order - 1]
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _exclusive_cumsum(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _unique_word_in_range(
    bwt: np.ndarray, start: np.ndarray, size: np.ndarray
) -> np.ndarray:
    run_ids = np.cumsum(np.diff(bwt, prepend=SEPARATOR_ID) != 0, dtype=np.int32)
    return np.where(
        run_ids[start] == run_ids[start + size - 1], bwt[start], SEPARATOR_ID
    )
