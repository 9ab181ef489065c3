"""Locality-sensitive hashing for edit distance, using the CGK embedding.

A random walk (Chakraborty, Goldenberg and Koucký, STOC 2016) emits the symbol under a pointer, then advances
the pointer by a random bit derived from the step and the symbol. Two walks with the same bits lose
alignment at an edit and soon regain it, so a small edit distance gives a small Hamming distance. Sampling
steps of the embedding gives an LSH key that similar strings often share (Zhang and Zhang, KDD 2017).
"""

import numpy as np

SAMPLED_STEPS = 4
KEYS_PER_WALK = 8

# A key's steps are sampled from a window of this length, since aligned walks tend to stay aligned.
_STRETCH = 20
_TRIALS = 1000
_WALKS_PER_TRY, _MOST_WALKS = 4, 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WalkFamily:
    """An LSH family of random walks and sampled steps for strings of ``min_length`` symbols or slightly more."""

    def __init__(self, min_length: int, walk_ids: range):
        # A pointer advances every second step on average, so this many steps stay within the string.
        self.steps = min_length * 8 // 5
        generators = [
            np.random.default_rng([min_length, walk_id]) for walk_id in walk_ids
        ]
        self._coins = np.stack(
            [
                rng.integers(0, 1 << 64, (self.steps, 1), np.uint64) | 1
                for rng in generators
            ],
            axis=1,
        )
        self._sampled = np.array([self._sample(rng, min_length) for rng in generators])
        self._salts = np.array(
            [
                rng.integers(0, 1 << 64, (KEYS_PER_WALK, 1), np.uint64)
                for rng in generators
            ]
        )
        self.n_walks = len(walk_ids)

    @classmethod
    def reaching(
        cls, recall: float, min_length: int, max_length: int, n_edits: int
    ) -> "WalkFamily":
        """Build a family with enough walks to reach ``recall`` on simulated strings with ``n_edits`` random edits."""
        rng = np.random.default_rng([min_length, max_length, n_edits])
        originals = rng.integers(1, 1 << 31, (_TRIALS, max_length))
        edited = [
            np.append(_apply_random_edits(original, n_edits, rng), 0)
            for original in originals
        ]
        pairs = [
            _concat_with_bounds([np.append(original, -1) for original in originals]),
            _concat_with_bounds(edited),
        ]
        missed = np.arange(_TRIALS)
        for n_walks in range(_WALKS_PER_TRY, _MOST_WALKS + 1, _WALKS_PER_TRY):
            family = cls(min_length, range(n_walks - _WALKS_PER_TRY, n_walks))
            left, right = (
                family.keys(symbols, starts[missed], ends[missed])
                for symbols, starts, ends in pairs
            )
            missed = missed[(left != right).all(axis=0)]
            if len(missed) <= (1 - recall) * _TRIALS:
                return cls(min_length, range(n_walks))
        raise ValueError(
            f"{_MOST_WALKS} walks do not reach a recall of {recall} at {n_edits} edits in {max_length} symbols"
        )

    def keys(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        left_padding: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return a column of LSH keys for the window at each start. Pointers stop at ``ends``, which must hold padding.

        Each window is prefixed with ``left_padding`` copies of the symbol before its start, wrapping around at index 0.
        """
        pointers = np.tile(starts - left_padding, (self.n_walks, 1))
        pad_indices = starts - 1
        embedding = np.empty((self.steps, self.n_walks, len(starts)), np.uint64)
        for step, multipliers in enumerate(self._coins):
            embedding[step] = _mix_hash(
                symbols[np.maximum(pointers, pad_indices)].astype(np.uint64)
            )
            pointers = np.minimum(
                pointers + (embedding[step] * multipliers >> 63).view(np.int64), ends
            )
        keys = self._salts
        walk_indices = np.arange(self.n_walks)[:, None]
        for i in range(SAMPLED_STEPS):
            keys = _mix_hash(keys ^ embedding[self._sampled[:, :, i], walk_indices])
        return keys.reshape(self.n_walks * KEYS_PER_WALK, len(starts))

    def _sample(self, rng: np.random.Generator, min_length: int) -> list[np.ndarray]:
        # No pointer leaves a string in its first ``min_length`` steps, so an exact copy always matches the first key.
        limits = [min_length] + [self.steps] * (KEYS_PER_WALK - 1)
        windows = [
            (rng.integers(limit - min(_STRETCH, limit) + 1), min(_STRETCH, limit))
            for limit in limits
        ]
        return [
            start + rng.choice(length, SAMPLED_STEPS, replace=False)
            for start, length in windows
        ]


def closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int, int]:
    """Return the edit distance, start and end of a substring of ``text`` that best matches ``pattern``."""
    target = list(pattern)
    for start in [i for i, symbol in enumerate(text) if symbol == target[0]]:
        if text[start : start + len(target)] == target:
            return 0, start, start + len(target)
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[:end][::-1][: len(pattern) + distance]
    )
    return distance, end - length, end


def _find_best_match_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match.

    Uses Myers' bit-parallel algorithm (JACM 1999), which delta-encodes each column of the DP table.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values + _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    return values ^ values >> 29


def _apply_random_edits(
    symbols: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` random substitutions, deletions or insertions, each equally likely."""
    positions = rng.choice(len(symbols), n_edits, replace=False)
    edit_types = rng.integers(3, size=n_edits)
    pairs = np.stack([np.full(len(symbols), -1), symbols], axis=1)
    (
        pairs[positions[edit_types == 0], 1],
        pairs[positions[edit_types == 1], 1],
        pairs[positions[edit_types == 2], 0],
    ) = (0, -1, 0)
    return pairs[pairs >= 0]


def _concat_with_bounds(
    padded: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(row) for row in padded])
    return np.concatenate(padded), np.cumsum(lengths) - lengths, np.cumsum(lengths) - 1
