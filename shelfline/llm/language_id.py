"""Language identification with hyperdimensional profiles.

Each letter has a random bipolar (+1/-1) vector. A trigram binds three of them: the first is rotated twice, the
second once, and all are multiplied elementwise. A text is encoded as the sum (bundle) of its trigram vectors, and
a language prototype as the sum over all its texts. The prediction is the nearest prototype by cosine similarity.

Letters are lowercased and keep their combining marks. Each run of other characters collapses to a single word
boundary, which is also treated as a letter.
"""

import itertools
import unicodedata
from collections.abc import Iterator
from functools import partial
from hashlib import shake_128
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, rint, sort_array, sqrt, struct

from shelfline.llm.rows import text_or_empty
from shelfline.llm.tasks import (
    WorkerSingleton,
    limit_arrow_batch_size,
    map_text_batches,
    split_batch,
    to_valid_utf8,
)

DIMENSIONS = 4096
UNDETERMINED = "und"

# The prototypes are collected and broadcast. This limit is large enough for every language with an ISO 639 code.
MAX_MODEL_BYTES = 128 << 20

_WORD_BOUNDARY = ord(" ")
_LETTER_BITS = 21
# Number of characters and trigrams a task processes at a time, regardless of text length.
_CHARACTERS, _TRIGRAMS = 1 << 20, 1 << 14
# Maximum number of bits that can be summed in one byte without overflow.
_BYTE_SUM = 255

Batches = Iterator[pa.RecordBatch]


class LanguageModel(NamedTuple):
    """Sorted ``languages``, with one unit-length row per language in ``prototypes``."""

    languages: list[str]
    prototypes: np.ndarray


class _TrigramCounts(NamedTuple):
    """Counts per ``row`` and ``trigram`` in a batch. Each trigram is three code points packed into one integer."""

    row: np.ndarray
    trigram: np.ndarray
    count: np.ndarray


def fit_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit a prototype for each ``lang`` from all its texts. Rows with a null ``lang`` or ``text`` are ignored.

    Each trigram is weighted by the square root of its document frequency, so that duplicate texts do
    not dominate their language. The weights are rounded to integers, so partitioning cannot change the model.
    Raises ``ValueError`` if ``lang`` has so many distinct values that the model would exceed ``MAX_MODEL_BYTES``.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    limit_arrow_batch_size(docs.sparkSession)
    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        to_valid_utf8(col("lang").cast("string")).alias("lang"),
        to_valid_utf8(text_or_empty()).alias("text"),
    )
    n_languages = labelled_docs.select("lang").distinct().count()
    if n_languages * dimensions * 4 > MAX_MODEL_BYTES:
        raise ValueError(
            f"The prototypes of {n_languages} languages are too large to broadcast"
        )
    doc_frequencies = labelled_docs.mapInArrow(
        _count_document_frequencies, "lang string, trigram long, n_texts long"
    )
    weights = doc_frequencies.groupBy("lang", "trigram").agg(
        rint(sqrt(F.sum("n_texts")) * 16).alias("weight")
    )
    partial_sums = weights.sortWithinPartitions("lang").mapInArrow(
        partial(_build_partial_prototypes, dimensions),
        "lang string, dimension long, share long",
    )
    dimension_totals = partial_sums.groupBy("lang", "dimension").agg(
        F.sum("share").cast("float").alias("value")
    )
    vector = sort_array(collect_list(struct("dimension", "value")))["value"]
    prototype_table = (
        dimension_totals.groupBy("lang")
        .agg(vector.alias("vector"))
        .toArrow()
        .sort_by("lang")
    )
    prototypes = (
        pc.list_flatten(prototype_table["vector"]).to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(
        prototype_table["lang"].to_pylist(),
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct of the nearest ``lang`` and its cosine similarity ``score``, with negatives clamped to 0.

    The prediction uses the full text and is independent of other rows. Ties go to the first language in order.
    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model is empty.
    """
    shared_model = WorkerSingleton(spark, LanguageModel, *model)
    return map_text_batches(
        text,
        lambda texts: _find_nearest_language(shared_model.get(), texts),
        "struct<lang: string, score: double>",
    )


def encode_texts(texts: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """Sum each text's trigram vectors, weighted by the bit length of their counts to downweight repeated lines."""
    trigram_counts = _count_trigrams(texts)
    weights = np.frexp(trigram_counts.count)[1]
    bit_counts = np.zeros((len(texts), dimensions), np.int32)
    for offset in range(0, len(weights), _TRIGRAMS):
        chunk = slice(offset, offset + _TRIGRAMS)
        unique_trigrams, inverse = np.unique(
            trigram_counts.trigram[chunk], return_inverse=True
        )
        rows = np.repeat(trigram_counts.row[chunk], weights[chunk])
        inverse = np.repeat(inverse, weights[chunk])
        # Sum eight dimensions at once, one per byte of a uint64.
        lanes = _trigram_bits(unique_trigrams, dimensions).view(np.uint64)
        bounds = np.union1d(
            np.flatnonzero(np.diff(rows, append=-1)) + 1,
            np.arange(0, len(rows), _BYTE_SUM),
        )
        for start, end in itertools.pairwise(bounds.tolist()):
            bit_counts[rows[start]] += (
                lanes.take(inverse[start:end], axis=0).sum(axis=0).view(np.uint8)
            )
    return (
        np.bincount(trigram_counts.row, weights, len(texts))[:, None] - 2 * bit_counts
    )


def letter_bits(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's vector as packed bits (0 for +1, 1 for -1), deterministic across machines."""
    return np.frombuffer(
        shake_128(code_point.to_bytes(3)).digest(dimensions // 8), np.uint8
    )


def _trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit vector per trigram. Sign multiplication becomes XOR, and each rotation shifts by one byte."""
    code_points = (
        trigrams >> np.arange(3)[:, None] * _LETTER_BITS & (1 << _LETTER_BITS) - 1
    )
    letters, inverse = np.unique(code_points, return_inverse=True)
    vectors = np.array([letter_bits(letter, dimensions) for letter in letters.tolist()])
    last, middle, first = [
        np.roll(vectors, shift, axis=1)[inverse[shift]] for shift in range(3)
    ]
    return np.unpackbits(first ^ middle ^ last, axis=1)


def _count_trigrams(texts: list[str]) -> _TrigramCounts:
    """Return trigram counts sorted by row, then trigram. Each text begins and ends with a word boundary."""
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    alphabet, symbol_ids = np.unique(
        [_normalize_code_point(code) for code in np.flatnonzero(is_present).tolist()],
        return_inverse=True,
    )
    symbol_lookup = np.zeros(len(is_present), np.min_scalar_type(len(alphabet)))
    symbol_lookup[is_present] = symbol_ids

    # Symbol 0 is the word boundary. Consecutive boundaries collapse to the first, so adjacent texts share one.
    symbols = symbol_lookup[code_points]
    keep_mask = np.concatenate([[True], (symbols[1:] | symbols[:-1]) != 0])
    bounds = np.cumsum([1, *[len(text) + 1 for text in texts]])
    sizes = [
        np.count_nonzero(keep_mask[start:end])
        for start, end in itertools.pairwise(bounds)
    ]
    symbols = symbols[keep_mask]
    rows = np.repeat(np.arange(len(texts), dtype=np.uint16), sizes)

    shape = (len(texts), *[len(alphabet)] * 3)
    key_type = np.min_scalar_type(len(texts) * len(alphabet) ** 3)
    partial_counts = []
    for first in range(0, max(len(rows), 1), _CHARACTERS):
        row = rows[first : first + _CHARACTERS + 1]
        letters = symbols[first : first + _CHARACTERS + 2]
        keys = row[:-1].astype(key_type)
        for position in range(3):
            keys = keys * len(alphabet) + letters[position : position + len(keys)]
        partial_counts.append(np.unique(keys[row[:-1] == row[1:]], return_counts=True))
    keys, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    row, *letters = np.unravel_index(keys.astype(np.int64), shape)
    first = alphabet[letters[0]]
    middle = alphabet[letters[1]]
    last = alphabet[letters[2]]
    return _TrigramCounts(
        row, (first << _LETTER_BITS | middle) << _LETTER_BITS | last, counts
    )


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_BOUNDARY
    )


def _iter_text_blocks(texts: pa.Array, n_rows: int = 256) -> Iterator[list[str]]:
    return (
        texts[offset : offset + n_rows].to_pylist()
        for offset in range(0, len(texts), n_rows)
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            block_trigrams = [
                _count_trigrams(block).trigram
                for chunk in split_batch(texts)
                for block in _iter_text_blocks(texts[chunk])
            ]
            trigrams, n_texts = np.unique(
                np.concatenate(block_trigrams), return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(trigrams)),
                    "trigram": trigrams,
                    "n_texts": n_texts,
                }
            )


def _build_partial_prototypes(dimensions: int, batches: Batches) -> Batches:
    """Yield a partial prototype sum for each language in a partition. Rows must be sorted by language."""
    chunks = (
        batch.slice(offset, 1024)
        for batch in batches
        for offset in range(0, len(batch), 1024)
    )
    runs = (
        chunk.filter(pc.equal(chunk["lang"], lang))
        for chunk in chunks
        for lang in chunk["lang"].unique()
    )
    for lang, lang_runs in itertools.groupby(runs, lambda run: run["lang"][0]):
        partial_sum = sum(
            run["weight"].to_numpy()
            @ (1 - 2.0 * _trigram_bits(run["trigram"].to_numpy(), dimensions))
            for run in lang_runs
        )
        columns = [
            pa.repeat(lang, dimensions),
            np.arange(dimensions),
            partial_sum.astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "dimension", "share"])


def _find_nearest_language(model: LanguageModel, texts: pa.Array) -> pa.Array:
    languages, scores = [], []
    for block in _iter_text_blocks(texts):
        vectors = encode_texts(block, model.prototypes.shape[1])
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        # Round so that ties are not decided by floating-point error that depends on the other rows in the block.
        for text, similarities in zip(
            block, (vectors @ model.prototypes.T / norms).round(9)
        ):
            is_classifiable = len(similarities) > 0 and any(map(str.isalpha, text))
            languages.append(
                model.languages[similarities.argmax()]
                if is_classifiable
                else UNDETERMINED
            )
            scores.append(
                min(max(similarities.max(), 0.0), 1.0) if is_classifiable else 0.0
            )
    columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
    return pa.StructArray.from_arrays(columns, ["lang", "score"])
