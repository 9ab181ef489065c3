"""Text quality classification using k-nearest neighbours in a latent semantic space.

Each text is represented as a bag of terms: its words and their shapes, lengths and repeat distances.
The latent space comes from a truncated SVD of the labelled sample's TF-IDF matrix. The sample vectors
are broadcast, and each document is scored by an exact, blockwise nearest-neighbour search, with votes
weighted by cosine similarity.
"""

import functools
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from shelfline.llm.rows import doc_id, text_or_empty
from shelfline.llm.tasks import WorkerSingleton, Ragged, map_text_batches
from shelfline.llm.words import WordCache, split_words

MAX_EXAMPLES = 8192
DIMENSIONS = 48
NUM_NEIGHBOURS = 15

# Number of terms per feature group. Words and shapes are hashed; the others are clipped to the last bucket.
_WORDS = 512
_SHAPES = 512
_LENGTHS = 24
_RECURRENCES = 16
_NUM_TERMS = _WORDS + _SHAPES + _LENGTHS + _RECURRENCES
_BLOCK_ROWS = 256
# Similarities within this tolerance count as ties, so rounding error cannot affect neighbour selection.
_TIE_TOLERANCE = 1e-9

_SHAPE_RUN_PATTERN = re.compile(r"(\d+)|([^\W\d]+)|(\s+)|(.)\4*")


class QualityModel(NamedTuple):
    """A fitted model: ``projection`` maps term weights to the latent space; ``vectors`` embeds the labelled texts."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Samples at most ``max_examples`` documents by id hash, which bounds the data that is
    collected and broadcast. Labels with a null in either column are ignored, duplicate labels are
    averaged, and documents are deduplicated by id.
    """
    valid_labels = labels.select(
        doc_id(), col("quality").cast("double").alias("label")
    ).na.drop()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text")).join(
        broadcast(doc_labels.limit(max_examples)), "doc_id"
    )
    vectorizer = WorkerSingleton(docs.sparkSession, _TermVectorizer)

    def vectorize(texts: pa.Array) -> pa.Array:
        return Ragged(
            vectorizer.get().weights(texts).ravel(),
            np.arange(len(texts) + 1) * _NUM_TERMS,
        ).as_lists()

    examples = texts.select(
        "doc_id",
        "label",
        map_text_batches(col("text"), vectorize, "array<float>").alias("weights"),
    )
    sample = (
        examples.groupBy("doc_id", "label")
        .agg(F.max("weights").alias("weights"))
        .toArrow()
    )
    order = np.argsort(sample["doc_id"].to_numpy())

    def iter_blocks() -> Iterator[np.ndarray]:
        for start in range(0, max(len(order), 1), _BLOCK_ROWS):
            rows = [
                sample["weights"][row_idx].values.to_numpy()
                for row_idx in order[start : start + _BLOCK_ROWS]
            ]
            yield np.array(rows).reshape(-1, _NUM_TERMS)

    idf = 1 + np.log(
        (1 + len(order))
        / (1 + sum(np.count_nonzero(block, axis=0) for block in iter_blocks()))
    )
    _, eigenvectors = np.linalg.eigh(
        sum(
            tfidf.T @ tfidf
            for tfidf in (_normalize_rows(block * idf) for block in iter_blocks())
        )
    )
    projection = idf[:, None] * eigenvectors[:, ::-1][:, :dimensions]
    vectors = np.vstack(
        [_normalize_rows(block @ projection) for block in iter_blocks()]
    )
    return QualityModel(projection, vectors, sample["label"].to_numpy()[order])


def quality_score(
    spark: SparkSession,
    model: QualityModel,
    text: Column,
    n_neighbours: int = NUM_NEIGHBOURS,
) -> Column:
    """Score a text from 0 to 1 as the similarity-weighted mean label of its nearest neighbours.

    The score depends only on the text. Examples tied with the k-th neighbour also vote. A text with no similar
    example, such as a null or empty one, gets the mean label; if the model has no examples, every text scores 1.
    There is no distance cutoff, so low-quality text of a kind missing from the labels can score high.
    """
    scorer = WorkerSingleton(spark, _KnnScorer, *model, n_neighbours)
    return map_text_batches(text, lambda texts: scorer.get().scores(texts), "double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least ``threshold``. Preserves all columns and does not shuffle."""
    return docs.filter(
        quality_score(docs.sparkSession, model, text_or_empty()) >= threshold
    )


class _TermVectorizer:
    def __init__(self):
        self._cache = WordCache(
            self._describe, functools.partial(split_words, at_marks=False)
        )

    def weights(self, texts: pa.Array) -> np.ndarray:
        """Return one row of square-root term frequencies per text, normalized for text length."""
        features, offsets = self._cache.per_word(texts)
        word_hashes, shapes, lengths = (
            features.flatten().to_numpy().reshape(-1, 3).T.astype(np.int64)
        )
        n_words = np.diff(offsets)
        row_idx = np.repeat(np.arange(len(texts)), n_words)
        feature_groups = (
            (word_hashes % _WORDS, _WORDS),
            (shapes, _SHAPES),
            (lengths, _LENGTHS),
        )
        counts = [
            np.bincount(row_idx * size + term_idx, minlength=len(texts) * size)
            .reshape(-1, size)
            .astype(np.float32)
            for term_idx, size in (
                *feature_groups,
                (_bucket_repeat_distances(word_hashes, row_idx), _RECURRENCES),
            )
        ]
        return np.sqrt(
            np.hstack(counts) / np.maximum(n_words, 1).astype(np.float32)[:, None]
        )

    @staticmethod
    def _describe(words: list[str]) -> pa.Array:
        features = [
            (
                zlib.crc32(word.strip().lower().encode()) >> 1,
                zlib.crc32(_SHAPE_RUN_PATTERN.sub(_encode_run_shape, word).encode())
                % _SHAPES,
                min(len(word.strip()), _LENGTHS - 1),
            )
            for word in words
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.array(features, np.int32).ravel(), 3
        )


def _encode_run_shape(run: re.Match) -> str:
    """Encode a run of digits, letters, whitespace or one repeated symbol in at most two characters."""
    digits, letters, space, _ = run.groups()
    if letters:
        return (
            "a"
            if letters.islower()
            else "Aa" if letters.istitle() else "A" if letters.isupper() else "x"
        )
    return "0" if digits else "\n" * ("\n" in space) if space else run[0][:2]


def _bucket_repeat_distances(
    word_hashes: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Bucket each word by the bit length of the distance to its previous occurrence in the text, or 0 if none."""
    sorted_keys = np.sort(word_hashes << 32 | np.arange(len(word_hashes)))
    positions = sorted_keys & 0xFFFFFFFF
    repeat_idx = np.flatnonzero(
        (np.diff(sorted_keys >> 32) == 0) & (np.diff(row_idx[positions]) == 0)
    )
    buckets = np.zeros(len(word_hashes), np.int64)
    buckets[positions[repeat_idx + 1]] = np.minimum(
        np.frexp(np.diff(positions)[repeat_idx])[1], _RECURRENCES - 1
    )
    return buckets


class _KnnScorer:
    def __init__(
        self,
        projection: np.ndarray,
        vectors: np.ndarray,
        labels: np.ndarray,
        n_neighbours: int,
    ):
        self._terms = _TermVectorizer()
        self._model = QualityModel(projection, vectors, labels)
        self._neighbours = min(n_neighbours, len(labels))

    def scores(self, texts: pa.Array) -> pa.Array:
        if not self._neighbours or not len(texts):
            return pa.array(np.ones(len(texts)))
        vectors = _normalize_rows(self._terms.weights(texts) @ self._model.projection)
        block_scores = [
            self._vote(vectors[start : start + _BLOCK_ROWS])
            for start in range(0, len(vectors), _BLOCK_ROWS)
        ]
        return pa.array(np.concatenate(block_scores).round(9).clip(0, 1))

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self._model.vectors.T
        kth_similarity = np.partition(similarities, -self._neighbours, axis=1)[
            :, -self._neighbours, None
        ]
        similarities *= similarities >= np.maximum(
            kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE
        )
        weight_sums = similarities.sum(axis=1)
        prior = np.full(len(vectors), self._model.labels.mean())
        return np.divide(
            similarities @ self._model.labels,
            weight_sums,
            out=prior,
            where=weight_sums > 0,
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)
