"""Word splitting and caching, to compute once per distinct word instead of once per occurrence.

Words repeat heavily in text, so an expensive per-word operator, such as a tokenizer, runs ten times
faster if it processes each word only once. Splitting, cache lookups and reassembly are vectorized.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.tasks import Ragged

# Limits for each worker's word cache. Eviction affects performance only, never results.
CACHED_WORDS = 1_000_000
MAX_CACHE_BYTES = 32 << 20
_MAX_CACHED_WORD_LENGTH = 64

Split = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
Normalizer = Callable[[pa.Array], pa.Array]


def split_words(texts: pa.Array, at_marks: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words losslessly, returning the words and each text's offsets into them.

    A word starts at a run of whitespace and, if ``at_marks`` is set, at punctuation after an ASCII letter.
    No split is made where the start of a run is ambiguous from the bytes alone.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    previous, current = data[:-1], data[1:]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= ~_is_between(data[:-3], "\xe1", "\xe3")
    if at_marks:
        is_punctuation = (
            _is_between(current, "!", "/")
            | _is_between(current, ":", ";")
            | (current == ord("?"))
        )
        is_boundary[1:-1] |= is_punctuation & _is_between(previous | 0x20, "a", "z")
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, offsets)


def _is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def keep_whole(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Treat each text as a single word."""
    return texts.cast(pa.large_string()), np.arange(len(texts) + 1)


class WordCache:
    """Applies ``compute``, which returns one value per word, to the words of each text and caches the results.

    ``fold`` optionally normalizes words to reduce cardinality. It must not change the result of ``compute``.
    """

    _WORDS_PER_CALL = 1024

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        split: Split = split_words,
        fold: Normalizer | None = None,
    ):
        self._compute = compute
        self._split = split
        self._fold = fold
        self._words = pa.array([], pa.large_string())
        self._values = compute([])

    def per_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every word and each text's offsets into those values."""
        words, text_offsets = self._split(texts)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        indices = encoded.indices
        if self._fold:
            normalized = self._fold(distinct_words).dictionary_encode()
            distinct_words = normalized.dictionary
            indices = normalized.indices.take(indices)
        return self._of_distinct(distinct_words).take(indices), text_offsets

    def joined(self, texts: pa.Array) -> Ragged:
        """Concatenate the per-word values of each text. The values must be lists."""
        lists, text_offsets = self.per_word(texts)
        return Ragged(
            lists.values.to_numpy(),
            lists.offsets.to_numpy()[text_offsets].astype(np.int64),
        )

    def _of_distinct(self, words: pa.Array) -> pa.Array:
        # Look up the cached words in the batch, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        offsets = range(0, len(misses), self._WORDS_PER_CALL)
        computed = [
            self._compute(misses.slice(offset, self._WORDS_PER_CALL).to_pylist())
            for offset in offsets
        ]
        self._words, self._values = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._values, *computed])

        values = self._values.take(cache_indices)
        if len(self._words) > CACHED_WORDS or self._words.nbytes > MAX_CACHE_BYTES:
            is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
            self._words, self._values = words.filter(is_short), values.filter(is_short)
        return values
