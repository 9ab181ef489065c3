"""Test model save/load round trips. All texts and vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from shelfline.llm.language_id import fit_languages, predict_language
from shelfline.llm.model_files import (
    load_languages,
    load_whitening,
    save_languages,
    save_whitening,
)
from shelfline.llm.whitening import WhiteningModel, fit_whitening, apply_whitening
from tests.support.tables import collect_tuples

LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
LABELLED_TEXTS = [
    ("en", "the weather is fine today"),
    ("de", "das Wetter ist heute schön"),
    (None, "heute"),
    ("en", None),
]


def assert_same_model(loaded: tuple, fitted: tuple) -> None:
    for actual, expected in zip(loaded, fitted, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("n_rows", [0, 30])
def test_whitening_model_round_trip_is_exact(spark, as_table, tmp_path, n_rows):
    rows = [
        {"x": vector}
        for vector in np.random.default_rng(0).normal(size=(n_rows, 5)).tolist()
    ]
    vectors_df = as_table(rows, pa.schema({"x": pa.list_(pa.float64())}), n_files=1)
    x = col("x")
    fitted = fit_whitening(vectors_df, x, n_components=3)
    model_dir = str(tmp_path / "model [1]")
    save_whitening(spark, fitted, model_dir)
    loaded = load_whitening(spark, model_dir)
    assert_same_model(loaded, fitted)
    whitened_df = vectors_df.select(
        apply_whitening(spark, loaded, x).alias("loaded"),
        apply_whitening(spark, fitted, x).alias("fitted"),
    )
    assert all(actual == expected for actual, expected in collect_tuples(whitened_df))


@pytest.mark.parametrize("texts", [[], LABELLED_TEXTS])
def test_language_id_model_round_trip_is_exact(spark, as_table, tmp_path, texts):
    docs = as_table(
        [{"lang": lang, "text": text} for lang, text in texts],
        LABELLED_SCHEMA,
        n_files=1,
    )
    fitted = fit_languages(docs, dimensions=1024)
    model_dir = str(tmp_path / "model")
    save_languages(spark, fitted, model_dir)
    loaded = load_languages(spark, model_dir)
    assert_same_model(loaded, fitted)
    predictions_df = spark.range(1, numPartitions=1).select(
        predict_language(spark, loaded, lit("heute schön"))["lang"]
    )
    assert collect_tuples(predictions_df) == [("de" if texts else "und",)]


def test_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    model = WhiteningModel(2, np.zeros(1), np.ones((1, 1)), np.ones(1), 1.0)
    model_dir = str(tmp_path / "model")
    save_whitening(spark, model, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        save_whitening(spark, model, model_dir)
    with pytest.raises(ValueError, match="of this kind"):
        load_languages(spark, model_dir)
