import numpy as np
import pytest
import xxhash
from hypothesis import given, strategies
from pyspark.errors import AnalysisException

from shelfline.llm.token_files import (
    BIT_PLANES,
    BYTE_PLANES,
    decode_planes,
    read_token_range,
    read_tokens,
    encode_planes,
    write_tokens,
)
from tests.llm.corpus import WORDS, reference_token_ids
from tests.support.tables import collect_rows, collect_tuples


def sort_by_storage_order(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        text_hash = xxhash.xxh64_intdigest(row["text"] or "", 42)
        return row["doc_id"] is not None, row["doc_id"] or 0, text_hash ^ 1 << 63

    return sorted(rows, key=sort_key)


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
@given(ids=strategies.lists(strategies.integers(0, 2**32 - 1), min_size=1))
def test_plane_encoding_round_trip(plane_bits, ids):
    assert (
        decode_planes(
            encode_planes(np.array(ids, np.uint32), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


@pytest.mark.parametrize(
    "block_ids, plane_bits", [(97, BYTE_PLANES), (4096, BIT_PLANES)]
)
def test_round_trip_across_chunks_and_shards(
    spark, docs, rows, tmp_path, as_if_large, settings, block_ids, plane_bits
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    write_tokens(docs, str(tmp_path), WORDS, 2, block_ids, plane_bits)
    expected, stream = [], []
    for row in sort_by_storage_order(rows):
        ids = [*reference_token_ids(WORDS, row["text"]), 2]
        expected.append(
            (row["doc_id"], len(stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        stream += ids
    assert (
        sorted(
            collect_tuples(read_tokens(spark, str(tmp_path))), key=lambda row: row[1]
        )
        == expected
    )

    index = sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "index"))),
        key=lambda chunk: chunk["start"],
    )
    n_shards = len({chunk["shard"] for chunk in index})
    ends = [chunk["start"] + chunk["n_ids"] for chunk in index]
    assert [chunk["start"] for chunk in index] == [0, *ends[:-1]] and ends[-1] == len(
        stream
    )
    assert (
        n_shards > 1 and sum(chunk["n_ids"] != block_ids for chunk in index) <= n_shards
    )

    for start, stop in (
        (5000, 5001),
        (90, len(stream) - 3000),
        (len(stream), len(stream) + 9),
    ):
        parts = sorted(
            collect_tuples(read_token_range(spark, str(tmp_path), start, stop))
        )
        assert (
            np.frombuffer(b"".join(ids for _, ids in parts), "<u4").tolist()
            == stream[start:stop]
        )


def test_plane_encoding_compresses_token_ids(rows):
    ids = np.array(
        [
            token_id
            for row in rows
            for token_id in reference_token_ids(WORDS, row["text"])
        ],
        np.uint32,
    )
    assert sum(map(len, encode_planes(ids, BYTE_PLANES))) < 1.5 * len(ids)


def test_empty_table_round_trips_and_is_not_overwritten(spark, no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path), WORDS, 2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(no_docs, str(tmp_path), WORDS, 2)
