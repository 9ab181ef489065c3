import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from shelfline.llm.packing import best_two_fit, chunk_documents, pack, build_sequences
from tests.llm.corpus import WORDS, reference_token_ids
from tests.support.tables import collect_rows

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "length": pa.int64(),
        "offset": pa.string(),
    }
)


def reference_bin_packing(sizes: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(sizes, reverse=True), []
    while remaining:
        current_bin = []
        for size in list(remaining):
            if sum(current_bin) + size <= capacity:
                current_bin.append(size)
                remaining.remove(size)
        available_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available_space
        ]
        if len(current_bin) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (
                    Counter(remaining) - Counter(pair) + Counter([current_bin.pop()])
                ).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def validate_and_group_by_sequence(
    packed_rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group chunks by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequences[chunk["sequence_id"]]
        )
        assert chunk["offset"] + chunk["length"] <= capacity
        sequences[chunk["sequence_id"]].append(chunk)
    return sequences


@given(strategies.lists(strategies.integers(1, 24), max_size=60))
def test_histogram_packing_matches_reference_bin_packing(sizes):
    runs = best_two_fit(Counter(sizes), 24)
    assert [
        sorted(pattern.elements()) for pattern, repeats in runs for _ in range(repeats)
    ] == reference_bin_packing(sizes, 24)


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    assert sum(repeats for _, repeats in best_two_fit({4: 2, 3: 4}, 10)) == 2


def test_packing_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    histogram = {size: rng.randrange(1, 10**9) for size in range(1, 2049)}
    runs = list(best_two_fit(histogram, 2048))
    packed_counts = Counter()
    for pattern, repeats in runs:
        packed_counts.update({size: count * repeats for size, count in pattern.items()})
    assert len(runs) < 10_000 and packed_counts == histogram


def test_sequences_preserve_all_token_ids(docs, rows, as_if_large):
    packed_df = pack(chunk_documents(docs, WORDS, 256, end_id=7), 256)
    packed_rows = collect_rows(packed_df)
    expected = Counter()
    for row in rows:
        token_ids = np.array([*reference_token_ids(WORDS, row["text"]), 7], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), 256)):
            chunk_tokens = token_ids[start : start + 256]
            expected[
                row["doc_id"],
                chunk_index,
                start,
                len(chunk_tokens),
                chunk_tokens.tobytes(),
            ] += 1
    assert Counter(tuple(chunk.values())[:5] for chunk in packed_rows) == expected

    sequences = validate_and_group_by_sequence(packed_rows, 256)
    assert len(sequences) == len(
        reference_bin_packing([chunk["length"] for chunk in packed_rows], 256)
    )
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(build_sequences(packed_df))
    } == {
        sequence_id: b"".join(chunk["ids"] for chunk in chunks)
        for sequence_id, chunks in sequences.items()
    }


def test_packing_preserves_duplicate_rows(as_table):
    chunks_df = as_table(
        [{"doc_id": None, "piece": 0, "length": 3, "offset": "replaced"}] * 1000,
        PIECE_SCHEMA,
    )
    packed_rows = collect_rows(pack(chunks_df, 10))
    assert (
        len(packed_rows) == 1000
        and len(validate_and_group_by_sequence(packed_rows, 10)) == 334
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_lengths(as_table, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(as_table([{"doc_id": 1, "piece": 0, "length": length}], PIECE_SCHEMA), 10)


def test_empty_table_returns_no_sequences(no_docs):
    assert build_sequences(pack(chunk_documents(no_docs, WORDS, 256, 0), 256)).isEmpty()
