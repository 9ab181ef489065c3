"""Quality scoring tests. Low-quality documents are synthetic text that was deliberately corrupted."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfline.llm.quality import (
    _TermVectorizer,
    drop_low_quality,
    fit_quality,
    quality_score,
)
from tests.llm.corpus import to_multiset, generate_text
from tests.support.tables import get_query_plan, collect_rows, collect_tuples

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "label": pa.string()}
)
CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}??" for word in words),
    lambda words: " / ".join(words),
    lambda words: " ".join(word for word in words[::12] for _ in range(12)),
)


@pytest.fixture(scope="module")
def labelled() -> list[dict]:
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(30, 400)) for _ in range(600)]
    texts[::4] = [rng.choice(CORRUPTIONS)(text.split()) for text in texts[::4]]
    return [
        {"doc_id": 10_000 + n, "text": text, "quality": min(n % 4, 1)}
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(as_table, labelled, rows):
    edge_case_labels = [
        {"doc_id": None, "quality": 1},
        {"doc_id": 4},
        {"doc_id": -1, "quality": 0},
        labelled[0],
    ]
    edge_case_labels += [
        {"doc_id": doc_id, "quality": 1} for doc_id in (0, 1, 101, 102)
    ]
    return fit_quality(
        as_table(labelled + rows),
        as_table(labelled[:400] + edge_case_labels, LABEL_SCHEMA),
    )


def collect_quality_scores(spark, model, docs) -> list[tuple]:
    return collect_tuples(docs.select("text", quality_score(spark, model, col("text"))))


def reference_features(text: str) -> np.ndarray:
    """Return the square-root frequencies of hashed words, hashed shapes, lengths and repeat distances (ASCII only)."""

    def char_class(char: str) -> str:
        return (
            "0"
            if char.isdigit()
            else "a" if char.isalpha() else " " if char.isspace() else char
        )

    def shape(run: str) -> str:
        if run.isalpha():
            return (
                "a"
                if run.islower()
                else "Aa" if run.istitle() else "A" if run.isupper() else "x"
            )
        return (
            "0" if run.isdigit() else "\n" * ("\n" in run) if run.isspace() else run[:2]
        )

    counts = np.zeros(1064)
    last_seen = {}
    words = re.findall(r"\s*\S+", text)
    for pos, word in enumerate(words):
        word_hash = zlib.crc32(word.strip().lower().encode()) >> 1
        word_shape = "".join(
            shape("".join(run)) for _, run in itertools.groupby(word, char_class)
        )
        length = min(len(word.strip()), 23)
        distance_bin = min((pos - last_seen.get(word_hash, pos)).bit_length(), 15)
        counts[
            [
                word_hash % 512,
                512 + zlib.crc32(word_shape.encode()) % 512,
                1024 + length,
                1048 + distance_bin,
            ]
        ] += 1
        last_seen[word_hash] = pos
    return np.sqrt(counts / len(words))


def test_scores_match_reference_lsa_knn(spark, as_table, labelled):
    def normalize(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    # Random labels make the neighbours disagree, so every weight affects the score.
    rng = random.Random(1)
    train_rows = [row | {"quality": rng.randrange(2)} for row in labelled[:200]]
    features = np.array([reference_features(row["text"]) for row in labelled[:300]])
    tfidf = features * (
        1 + np.log(201 / (1 + np.count_nonzero(features[:200], axis=0)))
    )
    vectors = normalize(
        tfidf @ np.linalg.svd(normalize(tfidf[:200]), full_matrices=False)[2][:48].T
    )
    labels = np.array([row["quality"] for row in train_rows])
    expected = {}
    for row, cosines in zip(labelled, vectors @ vectors[:200].T):
        nearest = np.argsort(cosines)[-15:]
        expected[row["text"]] = np.average(labels[nearest], weights=cosines[nearest])
    model = fit_quality(as_table(train_rows), as_table(train_rows, LABEL_SCHEMA))
    assert dict(
        collect_quality_scores(spark, model, as_table(labelled[:300]))
    ) == pytest.approx(expected, abs=1e-5)


def test_held_out_accuracy(spark, as_table, labelled, model):
    scores = dict(collect_quality_scores(spark, model, as_table(labelled[400:])))
    assert (
        np.mean(
            [(scores[row["text"]] >= 0.7) == row["quality"] for row in labelled[400:]]
        )
        >= 0.97
    )


def test_scores_are_weighted_knn_averages_including_ties(
    spark, as_table, labelled, rows, model
):
    assert len(model.labels) == 404
    for text, score in collect_quality_scores(
        spark, model, as_table(rows + labelled[380:])
    ):
        vector = _TermVectorizer().weights(pa.array([text or ""]))[0] @ model.projection
        cosines = model.vectors @ vector / (np.linalg.norm(vector) or 1)
        is_neighbour = (cosines >= sorted(cosines)[-15] - 1e-9) & (cosines > 1e-9)
        expected = (
            np.average(model.labels[is_neighbour], weights=cosines[is_neighbour])
            if text
            else model.labels.mean()
        )
        assert 0 <= score <= 1 and score == pytest.approx(expected, abs=1e-7)


def test_training_sample_is_bounded_and_independent_of_partitioning(as_table, labelled):
    model_a, model_b = (
        fit_quality(
            as_table(labelled, n_files=n), as_table(labelled, LABEL_SCHEMA, n), 50
        )
        for n in (1, 5)
    )
    assert len(model_a.labels) == 50 and np.array_equal(
        model_a.vectors, model_b.vectors
    )


def test_drop_low_quality_preserves_columns_without_shuffle(
    spark, as_table, labelled, rows, model
):
    docs = as_table(rows + labelled)
    scores = dict(collect_quality_scores(spark, model, docs))
    filtered_df = drop_low_quality(docs, model, 0.7)
    assert to_multiset(collect_rows(filtered_df)) == to_multiset(
        row for row in rows + labelled if scores[row["text"]] >= 0.7
    )
    assert "Exchange" not in get_query_plan(filtered_df)


def test_keeps_all_rows_without_labels(as_table, docs, rows, no_docs, model):
    assert to_multiset(
        collect_rows(
            drop_low_quality(docs, fit_quality(docs, as_table([], LABEL_SCHEMA)), 0.7)
        )
    ) == to_multiset(rows)
    assert drop_low_quality(no_docs, model, 0.7).isEmpty()
