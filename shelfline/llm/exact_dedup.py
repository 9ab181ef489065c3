"""Exact deduplication with a heavy-hitter split, using only DataFrame operations.

A Misra-Gries summary identifies candidate heavy-hitter digests. A second pass verifies their counts and
picks the row to keep for each. The result is broadcast, so their duplicates are resolved without a shuffle.
Every other digest is guaranteed to be rare, and can be shuffled by key without causing skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    translate,
    unhex,
    xxhash64,
)

from shelfline.llm.rows import (
    nest_row,
    doc_id,
    get_shuffle_partitions,
    unnest_row,
    text_or_empty,
)
from shelfline.storage.scratch import materialize

MIN_COUNTERS = 1024

# A sketch that tracks m of n keys overestimates a count by at most this factor times n / m.
_ERROR_FACTOR = 2.625
_TRACKED_PER_COUNTER, _MOST_TRACKED = 8, 1_000_000
_MERGE_GROUPS = 128


def find_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared by SHA-256 without normalisation, and null is treated as empty. Exactly one row per
    group is kept, even among identical rows: one with the largest ``doc_id``, with null ranked lowest.
    ``n_counters`` bounds the summary and broadcast sizes. It affects the query plan but never the result.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        broadcast(_resolve_heavy_hitters(digests, n_counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    rare = joined.filter(col("winner").isNull()).withColumns(
        {
            "winner": F.max(_dedup_sort_key()).over(digest_window),
            "group_size": count(lit(1)).over(digest_window),
        }
    )
    return (
        joined.filter(col("winner").isNotNull())
        .unionByName(rare)
        .select(
            "doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("winner.row_id") == col("row_id")).alias("kept"),
            translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns.

    Duplicates of heavy hitters are filtered out before the shuffle.
    """
    heavy_hitters = broadcast(
        _resolve_heavy_hitters(_compute_digests(docs), n_counters)
    )
    joined = nest_row(docs, doc_id(), _digest()).join(heavy_hitters, "digest", "left")
    candidates = joined.filter(
        col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id"))
    )
    # The other columns break ties between rows with the same id, so that a retry keeps the same row.
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc("doc_id"), "tie")
    )
    ranked = candidates.select(
        "row", "digest", "doc_id", tiebreaker.alias("tie")
    ).withColumn("rank", rank)
    return unnest_row(ranked.filter(col("rank") == 1))


def misra_gries(keys: DataFrame, n_counters: int) -> DataFrame:
    """Return at most ``n_counters`` values of ``key``, including all with a frequency above ``1 / (n_counters + 1)``.

    Each task streams its keys through Spark's frequent-items sketch, which is Misra-Gries with the median counter
    as the decrement (Anderson et al., IMC 2017). Only the sketches are shuffled, and they are merged in two stages.
    ``count`` is a lower bound. Beyond 125,000 counters the sketch size is capped and accuracy stops improving.
    """
    n_tracked = min(_TRACKED_PER_COUNTER * (n_counters + 1), _MOST_TRACKED)
    sketches = keys.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("key"), lit(n_tracked)).alias(
            "sketch"
        ),
        count(lit(1)).alias("n_rows"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(n_tracked)
    ).alias("sketch")
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    summary = sketches.groupBy(lit(True)).agg(
        merged_sketch, F.sum("n_rows").alias("n_rows")
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(min(n_counters, n_tracked))
    )
    lower_bound = (
        col("count") - floor(col("n_rows") * _ERROR_FACTOR / n_tracked)
    ).alias("count")
    return (
        summary.select("n_rows", inline(top_k))
        .select(col("item").alias("key"), lower_bound)
        .filter("count > 0")
    )


def _resolve_heavy_hitters(digests: DataFrame, n_counters: int | None) -> DataFrame:
    """Return the ``winner`` and exact ``group_size`` of at most ``n_counters`` digests, including all heavy hitters."""
    # With the default, no digest left to the shuffle can exceed a quarter of an average partition.
    n_counters = n_counters or max(MIN_COUNTERS, 4 * get_shuffle_partitions(digests))
    keyed = digests.withColumn("key", xxhash64("digest"))
    candidates = keyed.join(broadcast(misra_gries(keyed, n_counters)), "key", "semi")
    groups = candidates.groupBy("digest").agg(
        F.max(_dedup_sort_key()).alias("winner"), count(lit(1)).alias("group_size")
    )
    return materialize(
        groups.filter(col("group_size") > 1)
        .orderBy(desc("group_size"), "digest")
        .limit(n_counters)
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Hash each text once. ``row_id`` distinguishes identical rows, and is stable because it is materialized."""
    return materialize(
        docs.select(doc_id(), _digest(), monotonically_increasing_id().alias("row_id"))
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _dedup_sort_key() -> Column:
    return struct("doc_id", "row_id")
