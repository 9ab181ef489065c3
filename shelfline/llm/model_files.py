"""Save and load fitted models as small Parquet tables, so later jobs can apply the same model without refitting.

Embeddings are only comparable if whitened with the same model, and new document batches have no training labels.
Saving never overwrites an existing folder. Empty models are saved and loaded like any other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfline.llm.language_id import LanguageModel
from shelfline.llm.whitening import WhiteningModel
from shelfline.storage import files

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_WHITENING_SCHEMA = pa.schema(
    dict(
        n_rows=pa.int64(),
        mean=_DOUBLE_LIST_TYPE,
        components=_DOUBLE_LIST_TYPE,
        variances=_DOUBLE_LIST_TYPE,
        total_variance=pa.float64(),
    )
)
_LANGUAGE_MODEL_SCHEMA = pa.schema(
    dict(
        languages=pa.list_(pa.string()),
        dimensions=pa.int64(),
        prototypes=pa.list_(pa.float32()),
    )
)


def save_whitening(spark: SparkSession, model: WhiteningModel, model_dir: str) -> None:
    _save(
        spark,
        model._asdict() | {"components": model.components.ravel()},
        _WHITENING_SCHEMA,
        model_dir,
    )


def load_whitening(spark: SparkSession, model_dir: str) -> WhiteningModel:
    row = _load(spark, _WHITENING_SCHEMA, model_dir)
    mean, components, variances = [
        _to_numpy(row[name]) for name in ("mean", "components", "variances")
    ]
    components = components.reshape(len(mean), len(variances))
    return WhiteningModel(
        row["n_rows"].as_py(),
        mean,
        components,
        variances,
        row["total_variance"].as_py(),
    )


def save_languages(spark: SparkSession, model: LanguageModel, model_dir: str) -> None:
    flattened_fields = {
        "dimensions": model.prototypes.shape[1],
        "prototypes": model.prototypes.ravel(),
    }
    _save(spark, model._asdict() | flattened_fields, _LANGUAGE_MODEL_SCHEMA, model_dir)


def load_languages(spark: SparkSession, model_dir: str) -> LanguageModel:
    row = _load(spark, _LANGUAGE_MODEL_SCHEMA, model_dir)
    return LanguageModel(
        row["languages"].as_py(),
        _to_numpy(row["prototypes"]).reshape(-1, row["dimensions"].as_py()),
    )


def _save(spark: SparkSession, row: dict, schema: pa.Schema, model_dir: str) -> None:
    spark.createDataFrame(pa.Table.from_pylist([row], schema)).write.parquet(model_dir)


def _load(
    spark: SparkSession, schema: pa.Schema, model_dir: str
) -> dict[str, pa.Scalar]:
    model_df = spark.read.parquet(files.escape_glob(model_dir))
    if model_df.columns != schema.names or model_df.count() != 1:
        raise ValueError(f"{model_dir} does not hold one model of this kind")
    table = model_df.toArrow()
    return {name: table[name][0] for name in schema.names}


def _to_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False)
