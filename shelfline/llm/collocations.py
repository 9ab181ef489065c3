"""Frequent phrases and collocations per language, using an FM-index of each corpus shard.

ASCII letters are lowercased. Texts are split into segments at ``. , ; : ! ?`` and line breaks, and segments into
words at spaces and tabs. Phrases never cross a segment boundary, and overlapping occurrences all count.

Nearly all phrases are rare, and emitting their text would shuffle the corpus many times over, so counting
takes two passes. In the first, each shard adds all its phrase counts to hashed cells, at three bytes per
phrase, and gets back those of its cells that reach the threshold. Every frequent phrase hashes to such a cell.
In the second, each shard extends only the phrases in those cells, and their exact counts are summed by text.
Both passes shuffle a shard's entries as one row of arrays per cell range.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
)

from shelfline.llm.fm_index import SEPARATOR_ID, FmIndex, Intervals
from shelfline.llm.rows import get_shuffle_partitions, text_or_empty
from shelfline.llm.tasks import (
    to_ragged_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    to_valid_utf8,
)
from shelfline.operators.frames import write_with_metrics
from shelfline.operators.joins import Dimension, join_dimension
from shelfline.operators.ordered import with_row_number
from shelfline.storage.scratch import materialize

MIN_COUNT = 100
MAX_WORDS = 5
UNKNOWN_LANGUAGE = "und"

# Bounds task memory: a task indexes about this much text at a time, or a single text if that is longer.
SHARD_BYTES = 12 << 20
_WORDS_PER_TASK = 1 << 20

# Segment delimiters, and word delimiters within a segment.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"

# The number of cells scales with the corpus. Aggregation uses fixed-size ranges: buckets for cells, lanes for phrases.
_BUCKET_BITS, _LANE_BITS = 16, 19
_CELLS_PER_MIN_COUNT = 12
# A shard's count for a cell is stored in one byte. A saturated cell is treated as frequent.
_SATURATED_COUNT = 255

_SHARD_SCHEMA = "lang string, n_words long, vocabulary binary, ids binary"
_CELL_COUNT_SCHEMA = "shard long, bucket long, cells binary, counts binary"
_PHRASE_COUNT_SCHEMA = "lane long, lang string, counts binary, words binary"
_PHRASE_SCHEMA = (
    "phrase string, lang string, count long, always_before string, always_after string"
)

Batches = Iterator[pa.RecordBatch]


class PhraseCounts(NamedTuple):
    """The frequent ``phrases`` of up to ``max_words`` words, and ``totals`` with ``n_words`` per ``lang``.

    Each phrase row has ``lang``, ``phrase`` and ``count``. ``always_before`` and ``always_after`` hold the
    word that precedes or follows every occurrence, or null if there is no such word.
    """

    phrases: DataFrame
    totals: DataFrame
    max_words: int


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> PhraseCounts:
    """Return exact counts of phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in a ``lang``.

    A null language becomes ``und``, null text is treated as empty, and duplicate rows are each counted. The result
    is independent of ``shard_bytes`` and of the input partitioning. Nothing is collected or broadcast.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        to_valid_utf8(lang).alias("lang"), to_valid_utf8(text_or_empty()).alias("text")
    )
    encoded = texts.mapInArrow(partial(_encode_shards, shard_bytes), _SHARD_SCHEMA)
    numbered = encoded.withColumn("shard", monotonically_increasing_id())
    shards, metrics = write_with_metrics(numbered, materialize, words=col("n_words"))
    n_cells = (
        metrics["words"]
        * max_words
        * _CELLS_PER_MIN_COUNT
        // min(min_count, _SATURATED_COUNT)
        + 1
    )

    cell_counts = shards.mapInArrow(
        partial(_count_cells, max_words, n_cells), _CELL_COUNT_SCHEMA
    )
    frequent_by_bucket = cell_counts.groupBy("bucket").applyInArrow(
        lambda bucket: _find_frequent_cells(bucket, min_count),
        "shard long, cells array<long>",
    )
    n_partitions = max(
        get_shuffle_partitions(docs), metrics["words"] // _WORDS_PER_TASK
    )
    frequent_cells = flatten(collect_list("cells")).alias("frequent_cells")
    frequent_by_shard = (
        frequent_by_bucket.repartition(n_partitions, "shard")
        .groupBy("shard")
        .agg(frequent_cells)
    )
    candidate_shards = shards.repartition(n_partitions, "shard").join(
        frequent_by_shard.hint("shuffle_hash"), "shard"
    )
    counts = candidate_shards.mapInArrow(
        partial(_emit_candidate_phrases, max_words, n_cells), _PHRASE_COUNT_SCHEMA
    )
    phrases = counts.groupBy("lane", "lang").applyInArrow(
        lambda lane: _aggregate_frequent_phrases(lane, min_count), _PHRASE_SCHEMA
    )
    return PhraseCounts(
        materialize(phrases),
        shards.groupBy("lang").agg(F.sum("n_words").alias("n_words")),
        max_words,
    )


def score_collocations(counts: PhraseCounts) -> DataFrame:
    """Return multi-word phrases with a ``score``: the ratio of observed to expected frequency, in thousandths.

    Each split of a phrase scores ``floor(1000 * count * n_words / (left_count * right_count))``, in exact
    arithmetic. The minimum is used, with ties broken by the earliest ``cut``. Phrases that only occur
    inside a single longer counted phrase are excluded.
    """
    words = split("phrase", " ")
    split_pos = col("cut")
    is_standalone = coalesce("always_before", "always_after").isNull() | (
        size(words) == counts.max_words
    )
    splits = counts.phrases.filter((size(words) > 1) & is_standalone).select(
        "lang",
        "phrase",
        "count",
        explode(sequence(lit(1), size(words) - 1)).alias("cut"),
    )
    part_counts = counts.phrases.select("lang", "phrase", "count").toDF(
        "lang", "part", "part_count"
    )
    part_lookup = Dimension(part_counts, ["lang", "part"])
    for side, part in ("left", F.slice(words, 1, split_pos)), (
        "right",
        F.slice(words, split_pos + 1, counts.max_words),
    ):
        splits = part_lookup.join_to(splits.withColumn("part", array_join(part, " ")))
        splits = splits.withColumnRenamed("part_count", f"{side}_count")

    count, n_words, left_count, right_count = [
        col(name).cast("decimal(19, 0)")
        for name in ("count", "n_words", "left_count", "right_count")
    ]
    score = call_function(
        "div", count * n_words * 1000, left_count * right_count
    ).alias("score")
    min_split = F.min(struct(score, split_pos, "left_count", "right_count")).alias(
        "weakest"
    )
    scored = (
        join_dimension(splits, counts.totals, ["lang"])
        .groupBy("phrase", "lang", "count", "n_words")
        .agg(min_split)
    )
    return scored.select("lang", "phrase", "count", "n_words", "weakest.*")


def top_collocations(scored: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, descending count and ascending phrase. One distributed sort
    numbers all of them, so a large language is spread across many tasks.
    """
    descending_keys = {"falling_score": -col("score"), "falling_count": -col("count")}
    numbered = with_row_number(
        scored.withColumns(descending_keys),
        ["lang", *descending_keys, "phrase"],
        "place",
    )
    with_offsets = join_dimension(
        numbered,
        numbered.groupBy("lang").agg(F.min("place").alias("first_place")),
        ["lang"],
    )
    rank = col("place") - col("first_place") + 1
    return with_offsets.filter(rank <= n).select(*scored.columns, rank.alias("rank"))


def _encode_shards(shard_bytes: int, batches: Batches) -> Batches:
    """Yield one row per language in each chunk of texts, with its compressed vocabulary and word ids."""
    for chunk in _stretches(batches, shard_bytes):
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            vocabulary, ids = _encode_words(texts.combine_chunks())
            if len(vocabulary):
                shard = {
                    "lang": lang.as_py(),
                    "n_words": np.count_nonzero(ids),
                    "vocabulary": zstandard.compress(
                        b" ".join([b"", *vocabulary.to_pylist()])
                    ),
                    "ids": zstandard.compress(
                        ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    ),
                }
                yield pa.RecordBatch.from_pylist([shard])


def _stretches(batches: Batches, n_bytes: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes // 2 > n_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and the texts as 1-based word ids, with ``SEPARATOR_ID`` after each segment."""
    data, offsets = to_ragged_bytes(pc.ascii_lower(texts))
    class_by_byte = np.zeros(256, np.uint8)
    class_by_byte[list(_SPACES)], class_by_byte[list(_PIECE_ENDS)] = 1, 2
    data = np.insert(data, offsets[1:], _PIECE_ENDS[0])
    byte_classes = class_by_byte[data]
    delimiter_positions = np.flatnonzero(byte_classes)
    lengths = np.diff(delimiter_positions, prepend=-1) - 1
    is_segment_end = byte_classes[delimiter_positions] == 2
    segment_ids = (np.cumsum(is_segment_end) - is_segment_end)[lengths > 0]

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths[lengths > 0])),
        pa.py_buffer(data[byte_classes == 0]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(segment_ids), buffers
    ).dictionary_encode()
    last_word_indices = np.flatnonzero(np.diff(segment_ids, append=-1))
    return words.dictionary, np.insert(
        words.indices.to_numpy() + 1, last_word_indices + 1, SEPARATOR_ID
    ).astype("<i4")


class _IndexedShard:
    """A decompressed shard and its FM-index."""

    def __init__(self, row: dict, max_words: int, n_cells: int):
        self.vocabulary = zstandard.decompress(row["vocabulary"]).split(b" ")
        byte_planes = np.frombuffer(zstandard.decompress(row["ids"]), np.uint8).reshape(
            4, -1
        )
        self.index = FmIndex(byte_planes.T.ravel().view("<i4"), max_words)
        self._seed = xxhash.xxh3_64_intdigest(row["lang"].encode())
        self._max_words = max_words
        self._n_cells = n_cells

    def phrases(
        self, cell_filter: Callable | None = None
    ) -> Iterator[tuple[Intervals, np.ndarray]]:
        """Yield the phrases of each length with their cells.

        Phrases whose cell fails ``cell_filter`` are pruned: they are neither yielded nor extended.
        """
        word_hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, self._seed) for word in self.vocabulary],
            np.uint64,
        )
        phrases = self.index.empty_phrase()
        hashes = np.zeros(1, np.uint64)
        for _ in range(self._max_words):
            phrases = self.index.extend_left(phrases)
            hashes = ((hashes ^ hashes >> 29) * 0x9E3779B97F4A7C15)[
                phrases.rest
            ] + word_hashes[phrases.word]
            cells = (hashes % self._n_cells).astype(np.int64)
            if cell_filter:
                mask = cell_filter(cells)
                phrases = phrases.only(mask)
                hashes = hashes[mask]
                cells = cells[mask]
            yield phrases, cells


def _count_cells(max_words: int, n_cells: int, batches: Batches) -> Batches:
    """Yield one row per shard and bucket, packing each phrase's cell into two bytes and its count into one."""
    for row in _iter_rows(batches):
        phrases_by_length = _IndexedShard(row, max_words, n_cells).phrases()
        entries = np.concatenate(
            [
                cells << 8 | np.minimum(phrases.size, _SATURATED_COUNT)
                for phrases, cells in phrases_by_length
            ]
        )
        entries.sort()
        buckets = (entries >> 8 + _BUCKET_BITS).astype(np.int32)
        bounds = _find_run_boundaries(buckets)
        cell_counts = {
            "shard": np.full(len(bounds) - 1, row["shard"]),
            "bucket": buckets[bounds[:-1]].astype(np.int64),
            "cells": _to_binary_array((entries >> 8).astype("<u2"), bounds),
            "counts": _to_binary_array(entries.astype(np.uint8), bounds),
        }
        yield pa.record_batch(cell_counts)


def _find_frequent_cells(cell_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum one bucket's counts and return, for each shard, the frequent cells it contributed to."""
    cells = to_ragged_bytes(cell_counts["cells"].combine_chunks()).values.view("<u2")
    counts, bounds = to_ragged_bytes(cell_counts["counts"].combine_chunks())
    sums = np.bincount(
        cells, np.where(counts == _SATURATED_COUNT, np.int64(min_count), counts)
    )
    hits = np.flatnonzero(sums[cells] >= min_count)
    first_cell = np.int64(cell_counts["bucket"][0].as_py() << _BUCKET_BITS)
    frequent = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(hits, bounds), pa.int32()), first_cell + cells[hits]
    )
    return pa.table({"shard": cell_counts["shard"], "cells": frequent}).filter(
        pc.greater(frequent.value_lengths(), 0)
    )


def _emit_candidate_phrases(max_words: int, n_cells: int, batches: Batches) -> Batches:
    """Yield one row per shard and lane, with a count and a text record for each phrase in a frequent cell.

    A record has three tab-terminated fields: the phrase, and the words that always precede and follow it, if any.
    """
    for row in _iter_rows(batches):
        shard, frequent = _IndexedShard(row, max_words, n_cells), pa.array(
            row["frequent_cells"], pa.int64()
        )
        words = pa.array(shard.vocabulary, pa.string())
        phrase_texts = pa.nulls(1, pa.string())
        candidates = []
        for phrases, cells in shard.phrases(
            lambda cells: pc.is_in(cells, frequent).to_numpy(zero_copy_only=False)
        ):
            first_words = words.take(phrases.word)
            suffixes = phrase_texts.take(phrases.rest)
            phrase_texts = pc.binary_join_element_wise(
                first_words, suffixes, " ", null_handling="skip"
            )
            prev_ids = shard.index.only_word_before(phrases)
            next_ids = shard.index.only_word_after(phrases)
            records = pc.binary_join_element_wise(
                phrase_texts, words.take(prev_ids), words.take(next_ids), "", "\t"
            )
            candidates.append(
                pa.record_batch(
                    {
                        "lane": cells >> _LANE_BITS,
                        "count": phrases.size,
                        "line": records,
                    }
                )
            )
        by_lane = pa.Table.from_batches(candidates).sort_by("lane")
        lanes = by_lane["lane"].to_numpy()
        record_bytes = to_ragged_bytes(by_lane["line"].combine_chunks())
        bounds = _find_run_boundaries(lanes)
        counts = {
            "lane": lanes[bounds[:-1]],
            "lang": pa.repeat(row["lang"], len(bounds) - 1),
            "counts": _to_binary_array(
                by_lane["count"].to_numpy().astype("<u4"), bounds
            ),
            "words": _to_binary_array(
                record_bytes.values, record_bytes.offsets[bounds]
            ),
        }
        yield pa.record_batch(counts)


def _aggregate_frequent_phrases(lane: pa.Table, min_count: int) -> pa.Table:
    """Sum the phrase counts for one language and lane, and return the frequent phrases.

    ``always_before`` and ``always_after`` are set only if every shard containing the phrase reports the same word.
    """
    records = pc.utf8_slice_codeunits(
        lane["words"].combine_chunks().cast(pa.large_string()), 0, -1
    )
    fields = pc.split_pattern(records, "\t").flatten().dictionary_encode()
    phrase_ids, *contexts = fields.indices.to_numpy().reshape(-1, 3).T
    sums = np.zeros(len(fields.dictionary), np.int64)
    np.add.at(
        sums,
        phrase_ids,
        to_ragged_bytes(lane["counts"].combine_chunks())
        .values.view("<u4")
        .astype(np.int64),
    )
    frequent = np.flatnonzero(sums >= min_count)
    texts = fields.dictionary.cast(pa.string())

    def merge_context(word_ids: np.ndarray) -> pa.Array:
        word_by_phrase = np.zeros(len(sums), word_ids.dtype)
        word_by_phrase[phrase_ids] = word_ids
        has_conflict = np.isin(
            frequent, phrase_ids[word_ids != word_by_phrase[phrase_ids]]
        )
        words = texts.take(pa.array(word_by_phrase[frequent], mask=has_conflict))
        return pc.if_else(pc.equal(words, ""), None, words)

    columns = [
        texts.take(frequent),
        pa.repeat(lane["lang"][0], len(frequent)),
        sums[frequent],
        *map(merge_context, contexts),
    ]
    return pa.table(
        columns, ["phrase", "lang", "count", "always_before", "always_after"]
    )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
