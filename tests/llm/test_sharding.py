from collections import Counter

import numpy as np
import pytest
import xxhash

from shelfline.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpus import to_multiset
from tests.support.tables import get_query_plan, collect_rows


def compute_hash_slot(row: dict, size: int) -> int:
    key = (
        (row["text"] or "")
        if row["doc_id"] is None
        else row["doc_id"].to_bytes(8, "little", signed=True)
    )
    return int.from_bytes(xxhash.xxh64_digest(key, 42), "big", signed=True) % size


def test_lookup_table_is_filled_round_robin_in_preference_order():
    def preferences(shard: int) -> list[int]:
        offset = xxhash.xxh64_intdigest(str(shard), 0)
        stride = xxhash.xxh64_intdigest(str(shard), 1) % 100 + 1
        return [(offset + n * stride) % 101 for n in range(101)]

    table = {}
    for step in range(101):
        shard = (2, 5, 9)[step % 3]
        table[next(slot for slot in preferences(shard) if slot not in table)] = shard
    assert build_lookup_table([9, 2, 5], 101).tolist() == [
        table[slot] for slot in range(101)
    ]


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 17])
    assert set(np.bincount(before)) == {TABLE_SIZE // 64, TABLE_SIZE // 64 + 1}
    assert ((before != after) & (before != 17)).mean() < 0.01


@pytest.mark.parametrize(
    "shards, size", [(range(4), 100), (range(4), 3), ([], 7), (range(4), 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assign_shards_does_not_shuffle(docs, as_if_large):
    assert "Exchange" not in get_query_plan(assign_shards(docs, range(8))).replace(
        "BroadcastExchange", ""
    )


def test_each_row_is_written_once_to_its_assigned_shard(docs, rows, tmp_path):
    table = build_lookup_table(range(5), 101)
    output_dir = tmp_path / "shards"
    written_rows = collect_rows(write_shards(docs, str(output_dir), range(5), 101))
    assert to_multiset(written_rows) == to_multiset(
        row | {"shard": table[compute_hash_slot(row, 101)]} for row in rows
    )
    assert Counter(row["slot"] for row in written_rows) == Counter(
        compute_hash_slot(row, 101) for row in rows
    )
    assert sorted(path.name for path in output_dir.glob("shard=*")) == [
        f"shard={shard}" for shard in range(5)
    ]


def test_write_shards_handles_empty_input(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path / "shards"), range(5)).isEmpty()
