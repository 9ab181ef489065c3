"""Test hyperdimensional language ID against a reference implementation and held-out labels. All text is synthetic."""

import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfline.llm import jobs, language_id
from shelfline.llm.language_id import (
    fit_languages,
    letter_bits,
    predict_language,
    encode_texts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA
from tests.support.tables import Tables, collect_rows, collect_tuples

VECTOR_SIZE = 256
DOCUMENT_SCHEMA_WITH_LANG = DOCUMENT_SCHEMA.append(
    pa.field("lang", pa.string())
).append(pa.field("trigram", pa.string()))
TRAINING_TEXTS = {
    "de": "Der Hund schläft unter dem großen Baum, während die Kinder im Garten spielen und sich freuen.",
    "el": "Ο σκύλος κοιμάται κάτω από το μεγάλο δέντρο, ενώ τα παιδιά παίζουν στον κήπο.",
    "en": "The dog sleeps under the large tree while the children are playing in the garden with their friends.",
    "hi": "कुत्ता बड़े पेड़ के नीचे सोता है और बच्चे बगीचे में खेलते हैं।",
}


def reference_trigrams(text: str | None) -> Counter:
    letters = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text or ""
    )
    padded = f" {' '.join(letters.split())} "
    return Counter(padded[i : i + 3] for i in range(len(padded) - 2))


def reference_bundle(weights: dict[str, int]) -> np.ndarray:
    bundle = np.zeros(VECTOR_SIZE)
    for trigram, weight in weights.items():
        first, middle, last = [
            1 - 2.0 * np.unpackbits(letter_bits(ord(letter), VECTOR_SIZE))
            for letter in trigram
        ]
        bundle += weight * np.roll(first, 16) * np.roll(middle, 8) * last
    return bundle


def reference_vector(text: str | None) -> np.ndarray:
    return reference_bundle(
        {
            trigram: count.bit_length()
            for trigram, count in reference_trigrams(text).items()
        }
    )


def make_training_df(as_table, *extra_rows: dict):
    return as_table(
        [
            *[{"lang": lang, "text": text} for lang, text in TRAINING_TEXTS.items()],
            *extra_rows,
        ],
        DOCUMENT_SCHEMA_WITH_LANG,
    )


def predict_languages(spark, model, docs) -> dict:
    predictions_df = docs.select(
        "text", predict_language(spark, model, col("text")).alias("found")
    )
    return {
        text: (lang, score)
        for text, lang, score in collect_tuples(
            predictions_df.select("text", "found.*")
        )
    }


@pytest.mark.parametrize("limit", [7, 1 << 20])
def test_vectors_match_reference_for_any_chunk_size(rows, monkeypatch, limit):
    monkeypatch.setattr(language_id, "_CHARACTERS", limit)
    monkeypatch.setattr(language_id, "_TRIGRAMS", limit)
    texts = [
        *[text or "" for text in EDGE_CASE_TEXTS],
        *[row["text"] for row in rows[:20]],
        *TRAINING_TEXTS.values(),
        "",
    ]
    assert np.array_equal(
        encode_texts(texts, VECTOR_SIZE), [reference_vector(text) for text in texts]
    )


def test_prototypes_and_predictions_match_brute_force(spark, as_table, rows, docs):
    labelled_rows = [
        row | {"lang": ["xx", "yy", None][n % 3]} for n, row in enumerate(rows)
    ]
    model = fit_languages(
        as_table(labelled_rows, DOCUMENT_SCHEMA_WITH_LANG), VECTOR_SIZE
    )
    expected = []
    assert model.languages == ["xx", "yy"]
    for lang in model.languages:
        doc_freq = Counter(
            trigram
            for row in labelled_rows
            if row["lang"] == lang
            for trigram in reference_trigrams(row["text"])
        )
        bundle = reference_bundle(
            {trigram: round(n_texts**0.5 * 16) for trigram, n_texts in doc_freq.items()}
        )
        expected.append(bundle / np.linalg.norm(bundle))
    assert np.allclose(model.prototypes, expected, atol=1e-6)

    predictions = predict_languages(spark, model, docs)
    assert set(predictions) == {row["text"] for row in rows}
    for text, (lang, score) in predictions.items():
        if any(map(str.isalpha, text or "")):
            similarities = (
                np.array(expected)
                @ reference_vector(text)
                / np.linalg.norm(reference_vector(text))
            )
            assert (lang, score) == (
                model.languages[similarities.argmax()],
                pytest.approx(max(*similarities, 0), abs=1e-5),
            )
        else:
            assert (lang, score) == ("und", 0.0)


def test_classifies_unseen_sentences_using_full_text(spark, as_table):
    expected = {
        "DIE HUNDE SPIELEN": "de",
        "τα δέντρα": "el",
        "their gardener is sleeping": "en",
        "बच्चे सोते हैं": "hi",
        "the " * 5_000 + TRAINING_TEXTS["el"] * 5_000: "el",
        "12 + 3 = \u0301 🙂": "und",
    }
    predictions = predict_languages(
        spark,
        fit_languages(make_training_df(as_table)),
        as_table([{"text": text} for text in expected]),
    )
    assert {text: lang for text, (lang, _) in predictions.items()} == expected


def test_breaks_ties_by_language_code(spark, as_table):
    model = fit_languages(
        make_training_df(
            as_table,
            {"lang": "ek", "text": TRAINING_TEXTS["en"]},
            {"lang": "aa", "text": "42"},
        )
    )
    assert (
        predict_languages(spark, model, as_table([{"text": "the garden"}]))[
            "the garden"
        ][0]
        == "ek"
    )


def test_fit_and_predict_handle_empty_tables(spark, as_table, no_docs):
    model = fit_languages(as_table([], DOCUMENT_SCHEMA_WITH_LANG))
    assert predict_languages(spark, model, as_table([{"text": "words"}])) == {
        "words": ("und", 0.0)
    }
    assert predict_languages(spark, model, no_docs) == {}


def test_rejects_model_too_large_to_broadcast(as_table, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 3 * 4 * VECTOR_SIZE)
    with pytest.raises(ValueError, match="4 languages"):
        fit_languages(make_training_df(as_table), VECTOR_SIZE)


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    corpus = Tables(sample_dir, ["documents"])
    documents = corpus.rows("documents")
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    predictions = sorted(
        collect_rows(jobs.language_predictions(spark, corpus.path)),
        key=lambda row: row["doc_id"],
    )
    assert len(predictions) == len(documents) and {
        row["doc_id"] for row in predictions if row["held_out"]
    } == set(held_out_labels)
    assert sum(
        held_out_labels.get(row["doc_id"]) == row["lang_pred"] for row in predictions
    ) >= 0.97 * len(held_out_labels)

    mislabelled_rows = [
        row | {"lang": "zz"} if row["doc_id"] in held_out_labels else row
        for row in documents
    ]
    rerun_df = jobs.language_predictions(
        spark, corpus.replaced({"documents": mislabelled_rows}, tmp_path).path
    )
    assert collect_rows(rerun_df.orderBy("doc_id")) == predictions
