"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each bin is filled greedily with the longest chunks that fit. Its smallest chunk is then replaced by
the pair of unpacked chunks that best fills the available space, if any pair improves the fit.

Chunks of equal length are interchangeable, so the packing plan is computed from the corpus's length
histogram, which has at most ``capacity`` entries. Spark then ranks the chunks of each length and
joins each rank to its placement. The result is the same as packing all chunks in a single process.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfline.llm.rows import (
    nest_row,
    doc_id,
    get_shuffle_partitions,
    unnest_row,
    text_or_empty,
)
from shelfline.llm.tasks import Ragged, expand_counts, split_batch, to_valid_utf8
from shelfline.llm.tokenizer import broadcast_encoder
from shelfline.storage.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document), ``length``, and
    ``ids`` as little-endian uint32 values. A null or empty text yields one chunk containing only ``end_id``.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[part] for batch in batches for part in split_batch(batch["text"])
        ):
            token_ids = encoder.get().encode(sub_batch["text"]).ending_in(end_id)
            row_idx, chunk_idx = expand_counts(-(-token_ids.lengths // capacity))
            chunks = Ragged(
                token_ids.values,
                np.append(
                    token_ids.offsets[row_idx] + chunk_idx * capacity,
                    len(token_ids.values),
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": chunks.lengths,
                    "ids": chunks.as_uint32_bytes(),
                }
            )

    return docs.select(
        doc_id(), to_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack(
    chunks: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0, based on its ``length``.

    Every row, including duplicates, is assigned exactly once. Existing columns with those two names are replaced.
    Lengths must be between 1 and ``capacity``. Rows are shuffled once, salted so that chunks of equal length
    are spread across all tasks; ``order_by`` determines which of them gets which placement.
    """
    chunks = chunks.drop("sequence_id", "offset")
    salt = pmod(
        xxhash64(spark_partition_id(), *order_by),
        lit(4 * get_shuffle_partitions(chunks)),
    )
    salted = materialize(
        nest_row(chunks, col("length").cast("long").alias("length"), salt.alias("lane"))
    )
    salt_counts = materialize(salted.groupBy("length", "lane").count())
    histogram = dict(
        salt_counts.groupBy("length").agg(F.sum("count")).limit(capacity + 1).collect()
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")

    cumulative_window = Window.partitionBy("length").orderBy("lane")
    rank_offsets = salt_counts.select(
        "length",
        "lane",
        (F.sum("count").over(cumulative_window) - col("count")).alias("before"),
    )
    rank_window = Window.partitionBy("length", "lane").orderBy(
        *[col("row")[name] for name in order_by]
    )
    ranked = salted.join(rank_offsets, ["length", "lane"]).select(
        "row",
        col("length").alias("size"),
        (col("before") + row_number().over(rank_window) - 1).alias("rank"),
    )

    placements = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_placements(best_two_fit(histogram, capacity))
        )
    )
    local_rank = col("rank") - col("first_rank")
    assigned = ranked.join(
        placements,
        (col("size") == col("length"))
        & (local_rank >= 0)
        & (col("rank") < col("end_rank")),
    )
    sequence_id = col("first_sequence") + call_function(
        "div", local_rank, col("per_sequence")
    )
    offset = col("first_offset") + local_rank % col("per_sequence") * col("length")
    return unnest_row(
        assigned, sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with concatenated ``ids`` and attention boundaries in ``pieces``."""
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each run of identical bins as (chunk counts by length, number of bins).

    A run ends only when too few chunks of some length remain, which happens at most ``capacity / length + 1``
    times per length. The number of runs is therefore bounded by a function of the capacity, not the data size.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        greedy_counts = _greedy_fill(remaining, capacity)
        chunk_counts = _swap_smallest_for_pair(greedy_counts, remaining, capacity)
        n_bins = min(
            (int(remaining[size]) - max(greedy_counts[size], count)) // count + 1
            for size, count in chunk_counts.items()
        )
        for size, count in chunk_counts.items():
            remaining[size] -= n_bins * count
        yield chunk_counts, n_bins


def _greedy_fill(remaining: np.ndarray, capacity: int) -> Counter:
    chunk_counts = Counter()
    free_space = capacity
    max_size = capacity
    while (candidates := np.flatnonzero(remaining[: max_size + 1])).size:
        size = int(candidates[-1])
        chunk_counts[size] = min(int(remaining[size]), free_space // size)
        free_space -= size * chunk_counts[size]
        max_size = min(free_space, size - 1)
    return chunk_counts


def _swap_smallest_for_pair(
    chunk_counts: Counter, remaining: np.ndarray, capacity: int
) -> Counter:
    smallest = min(chunk_counts)
    free_space = (
        capacity - sum(size * count for size, count in chunk_counts.items()) + smallest
    )
    if chunk_counts.total() < 2 or free_space == smallest:
        return chunk_counts
    unpacked = remaining.copy()
    unpacked[list(chunk_counts)] -= list(chunk_counts.values())
    sizes = np.flatnonzero(unpacked[:free_space])
    # For each candidate for the shorter chunk, find the longest chunk that fits alongside it.
    shorter = sizes[2 * sizes <= free_space]
    longer = sizes[np.searchsorted(sizes, free_space - shorter, side="right") - 1]
    pair_sizes = np.where(
        (longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0
    )
    if pair_sizes.max(initial=0) <= smallest:
        return chunk_counts
    # Break ties with the most balanced pair, which saves the shortest chunks for later bins.
    best_idx = np.flatnonzero(pair_sizes == pair_sizes.max())[-1]
    return (
        chunk_counts
        - Counter([smallest])
        + Counter([int(shorter[best_idx]), int(longer[best_idx])])
    )


def _build_placements(runs: Iterator[tuple[Counter, int]]) -> pa.Table:
    """Build a table mapping chunk rank ranges to sequences and offsets, with one row per length and run of bins."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for chunk_counts, n_bins in runs:
        offset = 0
        for size, count in sorted(chunk_counts.items(), reverse=True):
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + count * n_bins,
                    first_sequence,
                    count,
                    offset,
                )
            )
            next_rank[size] += count * n_bins
            offset += size * count
        first_sequence += n_bins
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )
