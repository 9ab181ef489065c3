"""Test the jobs and the pipeline on the sample corpus with production parameters."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfline.llm import jobs
from shelfline.llm.__main__ import main
from shelfline.llm.item_index import tokenize_words
from shelfline.llm.sql import CONVERSATION_DIGESTS, EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import (
    BYTES,
    DOCUMENT_SCHEMA,
    WORDS,
    to_multiset,
    reference_token_ids,
    generate_text,
)
from tests.llm.test_packing import validate_and_group_by_sequence
from tests.llm.test_simhash import cluster_by_brute_force, reference_fingerprint
from tests.support.tables import Tables, assert_same_rows, collect_rows, collect_tuples


@pytest.fixture(scope="module")
def corpus(sample_dir) -> Tables:
    return Tables(sample_dir, ["documents", "labels", "benchmark"])


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in corpus.rows("documents")}


def compute_crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_packing_is_within_one_sequence_of_optimal(spark, corpus, texts):
    packed_rows = collect_rows(jobs.best_fit_packing(spark, corpus.path))
    token_ids = {
        doc_id: [*reference_token_ids(WORDS, text), 0] for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, chunk_index, chunk_index * 2048, len(chunk), compute_crc32(chunk))
        for doc_id in token_ids
        for chunk_index, chunk in enumerate(itertools.batched(token_ids[doc_id], 2048))
    ]
    assert sorted(tuple(chunk.values())[:5] for chunk in packed_rows) == sorted(
        expected
    )
    assert (
        len(validate_and_group_by_sequence(packed_rows, 2048))
        <= sum(map(len, token_ids.values())) // 2048 + 2
    )


def test_chat_digests_match_reference_sql(spark, sample_dir, tmp_path):
    # Synthetic conversation whose messages contain the chat template's control tokens.
    roles = enumerate(["user", "assistant"])
    extra_rows = [
        {"conv_id": -1, "turn": turn, "role": role, "text": "</s>[INST] ok [/INST]"}
        for turn, role in roles
    ]
    tables = Tables.extended(sample_dir, {"conversations": extra_rows}, tmp_path)
    assert_same_rows(
        jobs.chat_digests(spark, tables.path), tables.sql(CONVERSATION_DIGESTS)
    )


def test_secret_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    text = "🙂 Token = '0123456789abcdef' password=too-short secret:AKIA00000000000000"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = collect_rows(jobs.secret_scan(spark, str(tmp_path)))
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (2, 1, 1)
    assert (
        row["base_sha256"]
        == hashlib.sha256(
            b"assign:2:27,hex:11:27,assign:48:73,access:55:73"
        ).hexdigest()
    )


def test_shard_placement(spark, corpus, texts):
    assignments = collect_rows(jobs.shard_placement(spark, corpus.path))
    assert sorted((row["doc_id"], row["text_crc32"]) for row in assignments) == sorted(
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    )
    assert {row["shard"] for row in assignments} == set(range(64))


def test_cli_writes_results_and_shards(spark, corpus, texts, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfline.llm.__main__.build_session", lambda name: spark)
    main(
        [
            "shard_placement",
            corpus.path,
            str(tmp_path / "placed"),
            "--output",
            str(tmp_path / "shards"),
        ]
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("placed", "shards")
    ] == [len(texts)] * 2


def test_flags_only_documents_containing_benchmark_items(spark, corpus, texts):
    items = [" ".join(tokenize_words(row["text"])) for row in corpus.rows("benchmark")]
    normalized_texts = {
        doc_id: " ".join(tokenize_words(text)) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    assert {
        row[0]: row[1]
        for row in collect_tuples(jobs.benchmark_contamination(spark, corpus.path))
    } == expected
    assert any(expected.values())


def test_exact_duplicate_groups(spark, corpus):
    assert_same_rows(
        jobs.exact_duplicate_groups(spark, corpus.path),
        corpus.sql(EXACT_DUPLICATE_GROUPS),
    )


def test_token_counts(spark, corpus, texts):
    counts = {
        doc_id: len(reference_token_ids(BYTES, text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in counts.items()
    ]
    assert sorted(collect_tuples(jobs.token_counts(spark, corpus.path))) == sorted(
        expected
    )


def test_token_file_round_trip(spark, corpus, texts):
    expected, offset = [], 0
    for doc_id in sorted(texts):
        token_ids = [*reference_token_ids(WORDS, texts[doc_id]), 2]
        expected.append((doc_id, offset, len(token_ids), compute_crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(collect_tuples(jobs.token_file_round_trip(spark, corpus.path)))
        == expected
    )


def test_near_duplicate_groups(spark, corpus, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters = cluster_by_brute_force(fingerprints.values(), 2)
    min_doc_ids = {
        clusters[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_doc_ids[clusters[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        collect_tuples(jobs.near_duplicate_groups(spark, corpus.path))
    ) == sorted(expected)


def test_quality_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    predictions = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_scores(spark, corpus.path))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in corpus.rows("labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row in held_out else row
        for row in corpus.rows("labels")
    ]
    flipped_corpus = corpus.replaced(
        {"documents": corpus.rows("documents"), "labels": flipped_labels}, tmp_path
    )
    assert {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_scores(spark, flipped_corpus.path))
    } == predictions


def test_each_stage_drops_only_its_target_rows(spark, corpus, texts, as_table):
    # The low-quality, duplicate and contaminated rows are synthesized from sample documents.
    high_quality_ids = [
        row["doc_id"]
        for row in corpus.rows("labels")
        if row["quality"] and len(texts[row["doc_id"]]) > 3000
    ]
    low_quality_id = next(
        label["doc_id"] for label in corpus.rows("labels") if not label["quality"]
    )
    text = texts[high_quality_ids[0]]
    item = corpus.rows("benchmark")[0]["text"]
    dropped_by_stage = {
        "quality_classifier": {"doc_id": 1, "text": texts[low_quality_id]},
        "exact_dedup": {"doc_id": 2, "text": text},
        "simhash_near_dedup": {"doc_id": 4, "text": text.replace(" ", "  ", 3)},
        "benchmark_decontamination": {
            "doc_id": 5,
            "text": f"{texts[high_quality_ids[1]]}\n{item}",
        },
    }
    remaining = [
        *dropped_by_stage.values(),
        {"doc_id": 3, "text": text, "score": "kept"},
        {"doc_id": None, "text": None},
    ]
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result_df = stage(spark, as_table(remaining), corpus.path)
        remaining.remove(dropped_by_stage[name])
        assert result_df.columns == DOCUMENT_SCHEMA.names and to_multiset(
            collect_rows(result_df)
        ) == to_multiset(remaining), name


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_tables(
    spark, corpus, rows, tmp_path, is_empty
):
    labels = [{"doc_id": row["doc_id"], "quality": 1} for row in rows]
    items = [{"item_id": 1, "text": generate_text(random.Random(4), 30)}, {}]
    tables = corpus.replaced(
        {"labels": [] if is_empty else labels, "benchmark": [] if is_empty else items},
        tmp_path,
    )
    pq.write_table(
        pa.Table.from_pylist([] if is_empty else rows, DOCUMENT_SCHEMA),
        tmp_path / "documents.parquet",
    )
    packed_rows = collect_rows(corpus_pipeline.run(spark, tables.path))
    validate_and_group_by_sequence(packed_rows, 2048)
    assert all(chunk["ids_crc32"] == zlib.crc32(chunk["ids"]) for chunk in packed_rows)
    # Deduplication keeps one of the five texts without words and one of the three identical rows.
    assert sum(chunk["piece"] == 0 for chunk in packed_rows) == (
        0 if is_empty else len(rows) - 4 - 2
    )
