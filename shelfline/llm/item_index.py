"""Index one block of a benchmark so that a task can search its documents for all items at once.

The window starting at each word of a document is embedded with CGK walks and hashed by sampling, in the same
way as the items; items of similar length share their walks. A matching key yields a candidate, which is then
verified by exact edit distance. Windows can also start before a document, left-padded with unknown words, to
align with an item whose first words are missing.

Two bigram count filters reduce the work without losing matches. An edit breaks at most two bigrams, so a window
must contain a minimum number of benchmark bigrams. An edit also breaks at most one of an item's non-overlapping
bigrams, so some of the rarest of those must be present. Only windows that pass both filters are embedded, and
only candidates that pass both on their own bigrams are verified. A prefix shared by many items is never rare.
"""

import functools
import itertools
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from shelfline.llm.cgk import WalkFamily, closest_passage
from shelfline.llm.tasks import Ragged, expand_counts, lengths_to_offsets
from shelfline.llm.words import WordCache

# Items too short for CGK walks are matched exactly. Very long items are split into segments, at least one of
# which has no more than its proportional share of the edits.
SHORTEST_WALKED, LONGEST_STRETCH = 5, 128

_MATCH_TYPE = pa.struct(
    {name: pa.int64() for name in ("item_id", "start", "end", "edits")}
)

# Scripts that are written without spaces, in which each character counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[{_CJK_RANGES}]|[^\W_{_CJK_RANGES}]+")
_UNKNOWN, _AFTER_ITEM = 0, -1
_EMBEDDING_BATCH_SIZE = 1 << 21
_LARGE_BUCKET_THRESHOLD = 64
# An LSH table entry is a hash key with these low bits replaced by the segment id.
_MEMBER_MASK = np.uint64((1 << 22) - 1)


def tokenize_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


class ItemIndex:
    """Approximate-match index over a block of benchmark items. Word ids come from the block's own vocabulary."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        max_edit_share: float,
        recall: float,
        min_words: int = 1,
    ):
        self._vocabulary: dict[str, int] = {}
        ids_by_item: dict[tuple[int, ...], list[int | None]] = defaultdict(list)
        for item_id, text in items:
            if len(words := tokenize_words(text)) >= max(min_words, 1):
                symbols = [
                    self._vocabulary.setdefault(word, len(self._vocabulary) + 1)
                    for word in words
                ]
                ids_by_item[tuple(symbols)].append(item_id)
        self._items = list(ids_by_item)
        self._ids = list(ids_by_item.values())
        self._share, self._cache = max_edit_share, WordCache(self._symbols)

        self._short = defaultdict(dict)
        segments_by_size = defaultdict(dict)
        for item_idx, item in enumerate(self._items):
            if len(item) < SHORTEST_WALKED:
                self._short[len(item)][item] = item_idx
                continue
            n_segments = -(-len(item) // LONGEST_STRETCH)
            for start, end in itertools.pairwise(
                len(item) * n // n_segments for n in range(n_segments + 1)
            ):
                segments_by_size[_size_class_bounds(end - start)][item_idx, start] = (
                    item[start:end]
                )
        self._pairs = _BigramFilter(
            np.fromiter(itertools.chain(*self._items), np.int32)
        )
        self._classes = [
            _SizeClassIndex(segments, max_edit_share, recall, self._pairs)
            for segments in segments_by_size.values()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = self._cache.joined(texts).ending_in(_UNKNOWN)
        bigram_flags = self._pairs.marks_in(words.values)
        candidate_starts = defaultdict(list)
        candidates = [
            size_class.candidates(words, bigram_flags) for size_class in self._classes
        ]
        for row, item_idx, start in itertools.chain(
            self._short_copies(words), *candidates
        ):
            candidate_starts[row, item_idx].append(start)

        matches = [[] for _ in range(len(texts))]
        for (row, item_idx), starts in candidate_starts.items():
            row_start = words.offsets[row]
            text = words.values[words.offsets[row] : words.offsets[row + 1] - 1]
            edits, start, end = self._verified(
                self._items[item_idx], text, np.sort(starts) - row_start
            )
            if edits <= _allowed_edits(len(self._items[item_idx]), self._share):
                matches[row] += [
                    (item_id, start, end, edits) for item_id in self._ids[item_idx]
                ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _short_copies(self, words: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item index, start) for the first exact match of each short item in each text."""
        for length, items in self._short.items():
            starts = np.arange(len(words.values) - length)
            for position, allowed_words in enumerate(zip(*items)):
                starts = starts[
                    np.isin(
                        words.values[starts + position], allowed_words, kind="table"
                    )
                ]
            rows = np.searchsorted(words.offsets, starts, side="right") - 1
            passages = np.column_stack(
                [rows, words.values[starts[:, None] + np.arange(length)]]
            )
            unique_passages, first_indices = np.unique(
                passages, axis=0, return_index=True
            )
            for (row, *passage), start in zip(
                unique_passages.tolist(), starts[first_indices].tolist()
            ):
                if tuple(passage) in items:
                    yield row, items[tuple(passage)], start

    def _verified(
        self, item: tuple[int, ...], text: np.ndarray, starts: np.ndarray
    ) -> tuple[int, int, int]:
        """Return the best (edits, start, end) near ``starts``, which may be off by less than the item's length."""
        best_match = len(item), 0, 0
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * len(item)) + 1
        ):
            offset = max(int(cluster[0]) - len(item), 0)
            edits, start, end = closest_passage(
                item, text[offset : cluster[-1] + 3 * len(item)].tolist()
            )
            best_match = min(best_match, (edits, offset + start, offset + end))
            if not best_match[0]:
                break
        return best_match

    def _symbols(self, chunks: list[str]) -> pa.Array:
        get_symbol = self._vocabulary.get
        symbols = [
            [get_symbol(word, _UNKNOWN) for word in tokenize_words(chunk)]
            for chunk in chunks
        ]
        return pa.array(symbols, pa.list_(pa.int32()))


class _BigramFilter:
    """Sets of word bigrams, stored as bit flags in a hash table. Collisions can only cause false positives."""

    def __init__(self, benchmark: np.ndarray):
        self._slot_bits = min(max(len(benchmark).bit_length() + 7, 12), 23)
        self._marks = np.zeros(1 << self._slot_bits, np.uint32)
        self._bits = itertools.cycle(range(32))
        self._word_uses, self._used_slots = np.bincount(benchmark), np.sort(
            self.slots(benchmark)
        )
        self._is_present = np.zeros(len(self._marks), bool)

    def slots(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.uint32)
        return (symbols[:-1] * np.uint32(0x01000193) + symbols[1:]) * np.uint32(
            0x9E3779B1
        ) >> (32 - self._slot_bits)

    def add_set(self, slots: np.ndarray) -> np.uint32:
        """Set the next flag bit on the given slots and return its mask."""
        bit = np.uint32(1 << next(self._bits))
        self._marks[slots] |= bit
        return bit

    def marks_in(self, symbols: np.ndarray) -> np.ndarray:
        is_known = symbols != _UNKNOWN
        return self._marks[self.slots(symbols)] * (is_known[:-1] & is_known[1:])

    @contextmanager
    def presence_in(self, passage: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask of the passage's slots. The buffer is reused because it is large and passages are short."""
        slots = self.slots(passage)
        self._is_present[slots] = True
        try:
            yield self._is_present
        finally:
            self._is_present[slots] = False

    def rarest(self, segment: tuple[int, ...], n: int) -> np.ndarray:
        """Return the slots of the ``n`` rarest non-overlapping bigrams, breaking ties by lowest word frequency."""
        symbols = np.array(segment)
        slots = self.slots(symbols)[::2]
        word_counts = self._word_uses[symbols]
        slot_counts = np.searchsorted(
            self._used_slots, slots, side="right"
        ) - np.searchsorted(self._used_slots, slots)
        return slots[
            np.lexsort([(word_counts[:-1] * word_counts[1:])[::2], slot_counts])[:n]
        ]


class _SizeClassIndex:
    """LSH table for segments of similar length, each identified by its item index and offset within that item."""

    def __init__(
        self,
        segments: dict[tuple[int, int], tuple],
        share: float,
        recall: float,
        bigrams: _BigramFilter,
    ):
        if len(segments) >= _MEMBER_MASK:
            raise ValueError(
                "A block of the benchmark has too many items; make the blocks smaller"
            )
        lengths = np.array(list(map(len, segments.values())))
        min_len, max_len = _size_class_bounds(lengths[0])
        self._stretches = list(segments)
        self._pairs = bigrams
        self._edits = int(_allowed_edits(max_len, share))
        self._n_pairs, self._least_known = min_len - 1, min_len - 1 - 2 * self._edits
        self._reach, self._least_rare = max_len + self._edits, min(
            max(min_len // 10, 1), min_len // 2 - self._edits
        )

        values = np.fromiter(itertools.chain(*segments.values()), np.int32)
        symbols = Ragged(values, lengths_to_offsets(lengths)).ending_in(_AFTER_ITEM)
        self._own_pairs = Ragged(bigrams.slots(symbols.values), symbols.offsets)
        self._least_own = lengths - 1 - 2 * _allowed_edits(lengths, share)
        self._rare = np.array(
            [
                bigrams.rarest(segment, self._edits + self._least_rare)
                for segment in segments.values()
            ]
        )
        self._known_bit, self._rare_bit = bigrams.add_set(
            self._own_pairs.values
        ), bigrams.add_set(self._rare)

        self._family = WalkFamily.reaching(recall, min_len, max_len, self._edits)
        starts = symbols.offsets[:-1]
        key_batches = self._keys_at(symbols, starts, np.zeros_like(starts))
        entries = [
            keys & ~_MEMBER_MASK
            | np.searchsorted(starts, batch_starts).astype(np.uint64)
            for batch_starts, keys in key_batches
        ]
        self._table = np.sort(np.concatenate(entries, axis=None))
        # Few window keys are in the table. A prefix filter rejects most misses without a binary search.
        self._prefix_shift = 64 - min(len(self._table).bit_length() + 4, 24)
        self._has_prefix = np.zeros(1 << 64 - self._prefix_shift, bool)
        self._has_prefix[self._table >> self._prefix_shift] = True
        self._crowd = functools.lru_cache(1024)(
            lambda start, end: self._members(slice(start, end)).tobytes()
        )

    def candidates(
        self, words: Ragged, bigram_flags: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item index, estimated item start) for windows that share an LSH key with an item."""
        for starts, keys in self._keys_at(words, *self._windows(words, bigram_flags)):
            rows = np.searchsorted(words.offsets, starts, side="right") - 1
            region_starts = starts - (starts - words.offsets[rows]) % self._reach
            for lo, hi in itertools.pairwise(
                np.flatnonzero(np.diff(region_starts, prepend=-1, append=-1))
            ):
                row, first_start, last_start = rows[lo], starts[lo], starts[hi - 1]
                span = max(first_start - self._edits, words.offsets[row]), min(
                    last_start + self._reach, words.offsets[row + 1]
                )
                for segment_id in self._plausible(
                    self._sharing(keys[:, lo:hi]), words.values[slice(*span)]
                ):
                    item_idx, offset = self._stretches[segment_id]
                    yield from (
                        (row, item_idx, start - offset)
                        for start in (first_start, last_start)
                    )

    def _sharing(self, keys: np.ndarray) -> np.ndarray:
        """Return the ids of segments matching any key. Large buckets are often identical, so they are deduplicated."""
        keys = np.sort(
            keys[self._has_prefix.take((keys >> self._prefix_shift).view(np.int64))]
        )
        starts = self._table.searchsorted(keys & ~_MEMBER_MASK)
        ends = self._table.searchsorted(keys | _MEMBER_MASK)
        is_large = ends - starts > _LARGE_BUCKET_THRESHOLD
        is_match = np.zeros(len(self._stretches), bool)
        buckets, offsets = expand_counts((ends - starts) * ~is_large)
        is_match[self._members(starts[buckets] + offsets)] = True
        for bucket_bytes in set(
            map(self._crowd, starts[is_large].tolist(), ends[is_large].tolist())
        ):
            is_match[np.frombuffer(bucket_bytes, np.int32)] = True
        return np.flatnonzero(is_match)

    def _members(self, entries: np.ndarray | slice) -> np.ndarray:
        return (self._table[entries] & _MEMBER_MASK).astype(np.int32)

    def _plausible(self, segment_ids: np.ndarray, passage: np.ndarray) -> list[int]:
        """Return the ids of segments that share enough rare bigrams and enough total bigrams with the passage."""
        with self._pairs.presence_in(passage) as is_present:
            segment_ids = segment_ids[
                is_present[self._rare[segment_ids]].sum(axis=1) >= self._least_rare
            ]
            slots, bounds = self._own_pairs
            candidate_indices, offsets = expand_counts(
                bounds[segment_ids + 1] - bounds[segment_ids] - 2
            )
            n_present = np.bincount(
                candidate_indices,
                is_present[slots[bounds[segment_ids][candidate_indices] + offsets]],
                len(segment_ids),
            )
        return segment_ids[n_present >= self._least_own[segment_ids]].tolist()

    def _windows(
        self, words: Ragged, bigram_flags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and left padding (in unknown words) of each window that passes the bigram filters."""
        known_cumsum = np.cumsum(
            np.pad(bigram_flags & self._known_bit > 0, (1, self._n_pairs)),
            dtype=np.int32,
        )
        starts = np.flatnonzero(
            known_cumsum[self._n_pairs :] - known_cumsum[: -self._n_pairs]
            >= self._least_known
        )
        # From here on, count bigrams within each text so that results do not depend on adjacent texts in the batch.
        rare_positions = np.flatnonzero(bigram_flags & self._rare_bit > 0)
        ends = _row_end_positions(words, starts)
        n_rare = rare_positions.searchsorted(
            np.minimum(starts + self._reach, ends)
        ) - rare_positions.searchsorted(starts)
        starts = starts[n_rare >= self._least_rare]
        is_row_start = words.offsets[np.searchsorted(words.offsets, starts)] == starts
        window_indices, padding = expand_counts(1 + is_row_start * self._edits)
        starts = starts[window_indices]
        stops = np.minimum(
            starts + self._n_pairs - padding, _row_end_positions(words, starts)
        )
        has_enough_bigrams = (
            known_cumsum[stops] - known_cumsum[starts] >= self._least_known
        )
        return starts[has_enough_bigrams], padding[has_enough_bigrams]

    def _keys_at(
        self, rows: Ragged, starts: np.ndarray, padding: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(
            _EMBEDDING_BATCH_SIZE // (self._family.steps * self._family.n_walks), 1
        )
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            batch_padding = padding[offset : offset + batch_size]
            yield batch_starts, self._family.keys(
                rows.values,
                batch_starts,
                _row_end_positions(rows, batch_starts),
                batch_padding,
            )


def _allowed_edits(length: int | np.ndarray, share: float) -> np.ndarray:
    return np.floor(length * share + 1e-9)


def _row_end_positions(rows: Ragged, positions: np.ndarray) -> np.ndarray:
    """Return the last index of the row containing each position."""
    return rows.offsets[np.searchsorted(rows.offsets, positions, side="right")] - 1


def _size_class_bounds(length: int) -> tuple[int, int]:
    """Return the inclusive bounds of the size class for ``length``. Each class starts 25% above the previous one."""
    min_len = SHORTEST_WALKED
    while (next_min_len := min_len * 5 // 4) <= length:
        min_len = next_min_len
    return min_len, next_min_len - 1
