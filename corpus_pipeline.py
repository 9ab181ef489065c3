"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage reads the previous stage's output and is materialized as Parquet before the next starts,
so losing an executor recomputes at most part of one stage. All stages but the last preserve the input schema.
Null text is treated as empty, rows with null or duplicate ids are treated as regular documents, and empty
input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import decontamination, exact_dedup, jobs, packing, quality, simhash
from shelfline.session import build_session
from shelfline.sources.tables import read_table
from shelfline.storage.scratch import cleaned_up, materialize, new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return quality.drop_low_quality(
        docs, jobs.train_quality_model(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its placement and token ``ids``, ready for ``packing.build_sequences``."""
    packed = packing.pack(jobs.build_document_chunks(docs), jobs.SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Their results lie under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with cleaned_up(spark):
            docs = materialize(stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    packing.build_sequences(
        run(build_session("corpus-pipeline"), data_dir)
    ).write.parquet(output)
