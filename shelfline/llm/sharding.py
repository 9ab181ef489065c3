"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their
next free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing
a shard remaps few slots between the others. Assigning a row takes one hash and one lookup.
"""

import itertools
import math
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from shelfline.llm.rows import nest_row, doc_id, unnest_row, text_or_empty
from shelfline.storage import files

TABLE_SIZE = 65_537
# Cap the table size because it is broadcast. This allows 40,000 shards with 100 slots each.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(shards: Collection[int], size: int = TABLE_SIZE) -> np.ndarray:
    """Build the slot-to-shard lookup table. The result depends only on the set of shards and the table size."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= size:
        raise ValueError("There must be at least one shard, and a slot for each")

    # Because the size is prime, every stride visits every slot.
    shard_ids = sorted(set(shards))
    probe_start = {
        shard: xxhash.xxh64_intdigest(str(shard), seed=0) % size for shard in shard_ids
    }
    stride = {
        shard: xxhash.xxh64_intdigest(str(shard), seed=1) % (size - 1) + 1
        for shard in shard_ids
    }
    table: list[int | None] = [None] * size
    for shard in itertools.islice(itertools.cycle(shard_ids), size):
        slot = probe_start[shard]
        while table[slot] is not None:
            slot = (slot + stride[shard]) % size
        table[slot], probe_start[shard] = shard, slot
    return np.array(table, np.int32)


def assign_shards(
    docs: DataFrame, shards: Collection[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    The slot is derived from the XXH64 hash of ``doc_id``, so rows with the same id are co-located and a hot
    source does not cause skew. Rows with a null id are hashed by their text.
    """
    lookup_table = pa.table(
        {
            "slot": np.arange(table_size, dtype=np.int32),
            "shard": build_lookup_table(shards, table_size),
        }
    )
    row_hash = when(doc_id().isNotNull(), xxhash64(doc_id())).otherwise(
        xxhash64(text_or_empty())
    )
    rows = nest_row(
        docs.drop("slot", "shard"),
        pmod(row_hash, lit(table_size)).cast("int").alias("slot"),
    )
    assigned = rows.join(
        broadcast(docs.sparkSession.createDataFrame(lookup_table)), "slot"
    )
    return unnest_row(assigned, col("slot"), col("shard"))


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: Collection[int],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by ``shard``, and return a DataFrame that reads them back.

    Large shards are split across several write tasks. Empty input produces no partition directories.
    """
    assigned = assign_shards(docs, shards, table_size)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").option(
        "compression", "zstd"
    ).parquet(output_dir)
    return docs.sparkSession.read.schema(assigned.schema).parquet(
        files.escape_glob(output_dir)
    )
