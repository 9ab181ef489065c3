"""Store token ids on disk in blocks whose byte or bit planes are compressed separately.

The high bits of ids are skewed and the low bits nearly random, so transposing them into planes lets each
be entropy-coded independently. A token folder holds two tables, written through Spark's commit protocol
so that a lost executor leaves no partial file:

- ``chunks``: one row per block of ``block_size`` ids, with one zstandard frame per plane and the
  documents that overlap the block. A shard is a range of ``doc_id``; only its last block can be shorter.
- ``index``: one row per chunk with its global token offset. It is written last and marks the folder as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    expr,
    lit,
    xxhash64,
)

from shelfline.llm.rows import doc_id, text_or_empty
from shelfline.llm.tasks import Ragged, split_batch, to_valid_utf8
from shelfline.llm.tokenizer import broadcast_encoder
from shelfline.storage import files

BLOCK_IDS = 1 << 17
BYTE_PLANES, BIT_PLANES = 8, 1

_CHUNK_SCHEMA = """
    shard int, offset long, n_ids long, plane_bits int, planes array<binary>,
    documents array<struct<doc_id: long, offset: long, n_tokens: long>>"""
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_SEGMENT_SCHEMA = "doc_id long, start long, n_tokens long, at long, ids binary"
# The planes are already compressed, and small row groups let readers skip to the chunks they need.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    block_size: int = BLOCK_IDS,
    plane_bits: int = BYTE_PLANES,
) -> None:
    """Tokenize each row, append ``eos_id``, and write all ids to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only ``eos_id``. Null document ids sort first, and ties on ``doc_id`` are
    broken by the XXH64 hash of the text. An empty input produces a folder with no chunks.
    """
    if plane_bits not in (BYTE_PLANES, BIT_PLANES) or block_size < 1:
        raise ValueError("Planes have 1 or 8 bits, and a block has at least one id")
    spark = docs.sparkSession
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _ShardBuffer(TaskContext.get().partitionId(), block_size, plane_bits)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in split_batch(batch["text"])
        ):
            buffer.add(
                rows["doc_id"], encoder.get().encode(rows["text"]).ending_in(eos_id)
            )
            yield from buffer.chunks(least=block_size)
        yield from buffer.chunks(least=1)

    keyed_docs = docs.select(doc_id(), text_or_empty().alias("text")).withColumn(
        "tie", xxhash64("text")
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    chunks = sorted_docs.select(
        "doc_id", to_valid_utf8(col("text")).alias("text")
    ).mapInArrow(encode_partition, _CHUNK_SCHEMA)
    chunks.write.options(**_PARQUET_OPTIONS).parquet(files.join(folder, "chunks"))
    _build_index(_table(spark, folder, "chunks")).write.parquet(
        files.join(folder, "index")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

    The ids are little-endian unsigned 32-bit integers. Only documents that span chunks are shuffled.
    """
    chunks = _read_chunks_with_offsets(spark, folder)
    single_chunk_docs = chunks.mapInArrow(
        lambda batches: _iter_segments(batches, spanning=False), _SEGMENT_SCHEMA
    ).drop("at")
    segments = chunks.mapInArrow(
        lambda batches: _iter_segments(batches, spanning=True), _SEGMENT_SCHEMA
    )
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `at`)")
    return single_chunk_docs.unionByName(
        segments.groupBy("doc_id", "start", "n_tokens").agg(ids.alias("ids"))
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids at offsets ``[start, stop)`` as one row of ``start`` and ``ids`` per chunk.

    Chunks are pruned using the index, so only those that overlap the range are decompressed.
    """
    overlaps = (
        (col("start") < stop)
        & (col("start") + col("n_ids") > start)
        & lit(start < stop)
    )
    shard_range = (
        _table(spark, folder, "index")
        .filter(overlaps)
        .agg(F.min("shard"), F.max("shard"))
        .first()
    )
    chunks = (
        _read_chunks_with_offsets(spark, folder)
        .filter(col("shard").between(*shard_range) & overlaps)
        .drop("documents")
    )

    def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            slice_start = max(start, chunk["start"])
            ids = _decode_chunk(chunk)[
                slice_start - chunk["start"] : stop - chunk["start"]
            ]
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    return chunks.mapInArrow(slice_chunks, "start long, ids binary")


def encode_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compress ids into one frame per plane, least significant first, using as many planes as the largest id needs."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = [(ids >> shift).astype(np.uint8) for shift in shifts]
    if plane_bits == BIT_PLANES:
        planes = [np.packbits(plane & 1) for plane in planes]
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return [compressor.compress(plane) for plane in planes]


def decode_planes(frames: list[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    ids = np.zeros(n_ids, "<u4")
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        plane = np.unpackbits(plane, count=n_ids) if plane_bits == BIT_PLANES else plane
        ids |= plane.astype(np.uint32) << (plane_index * plane_bits)
    return ids


class _ShardBuffer:
    """Buffers a task's token ids and their document metadata until they are flushed as chunks."""

    def __init__(self, shard_id: int, block_size: int, plane_bits: int):
        self._number = shard_id
        self._block_ids = block_size
        self._plane_bits = plane_bits
        self._offset = 0
        self._ids = np.empty(0, np.uint32)
        self._documents = pa.RecordBatch.from_pylist([], _DOCUMENT_SCHEMA)

    def add(self, doc_ids: pa.Array, ids: Ragged) -> None:
        new_docs = pa.record_batch(
            [doc_ids, self._offset + len(self._ids) + ids.offsets[:-1], ids.lengths],
            _DOCUMENT_SCHEMA,
        )
        self._documents = pa.concat_batches([self._documents, new_docs])
        self._ids = np.concatenate([self._ids, ids.values.astype(np.uint32)])

    def chunks(self, least: int) -> Iterator[pa.RecordBatch]:
        while len(self._ids) >= least:
            block, self._ids = (
                self._ids[: self._block_ids],
                self._ids[self._block_ids :],
            )
            block_end = self._offset + len(block)
            doc_starts = self._documents["offset"].to_numpy()
            block_docs = self._documents[
                : np.searchsorted(doc_starts, block_end)
            ].to_struct_array()
            yield pa.record_batch(
                {
                    "shard": pa.array([self._number], pa.int32()),
                    "offset": [self._offset],
                    "n_ids": [len(block)],
                    "plane_bits": pa.array([self._plane_bits], pa.int32()),
                    "planes": pa.array(
                        [encode_planes(block, self._plane_bits)], pa.list_(pa.binary())
                    ),
                    "documents": pa.ListArray.from_arrays(
                        [0, len(block_docs)], block_docs
                    ),
                }
            )
            n_flushed_docs = np.searchsorted(
                doc_starts + self._documents["n_tokens"].to_numpy(),
                block_end,
                side="right",
            )
            self._offset, self._documents = block_end, self._documents[n_flushed_docs:]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(files.join(folder, name)))


def _build_index(chunks: DataFrame) -> DataFrame:
    # There is one shard per shuffle partition, so the totals are small enough for a single task and a broadcast.
    shard_totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shard_offsets = shard_totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("before"),
    )
    return chunks.join(broadcast(shard_offsets), "shard").select(
        "shard",
        "offset",
        (col("before") + col("offset")).alias("start"),
        "n_ids",
        array_min("documents.doc_id").alias("first_doc_id"),
        array_max("documents.doc_id").alias("last_doc_id"),
    )


def _read_chunks_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chunks and add each one's global token offset as ``start``."""
    shard_offsets = (
        _table(spark, folder, "index")
        .filter(col("offset") == 0)
        .select("shard", "start")
    )
    chunks = _table(spark, folder, "chunks").join(broadcast(shard_offsets), "shard")
    return chunks.withColumn("start", col("start") + col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _decode_chunk(chunk: dict) -> np.ndarray:
    return decode_planes(chunk["planes"], chunk["plane_bits"], chunk["n_ids"])


def _iter_segments(
    batches: Iterator[pa.RecordBatch], spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the per-chunk segments of multi-chunk documents if ``spanning``, otherwise the single-chunk documents."""
    for chunk in _iter_rows(batches):
        documents = pa.RecordBatch.from_pylist(chunk["documents"], _DOCUMENT_SCHEMA)
        doc_starts = documents["offset"].to_numpy() - chunk["offset"]
        n_tokens = documents["n_tokens"].to_numpy()
        segments = Ragged(
            _decode_chunk(chunk), np.append(np.maximum(doc_starts, 0), chunk["n_ids"])
        )
        columns = {
            "doc_id": documents["doc_id"],
            "start": chunk["start"] + doc_starts,
            "n_tokens": n_tokens,
            "at": chunk["start"] + segments.offsets[:-1],
            "ids": segments.as_uint32_bytes(),
        }
        yield pa.record_batch(columns).filter((segments.lengths < n_tokens) == spanning)
