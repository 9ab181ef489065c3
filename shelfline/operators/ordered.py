"""Running totals, lag, as-of joins and row numbers that scale to groups of any size.

A standard window sends all rows of a key to one task. These operators sample the data to find hot keys
and split their rows into ranges of about equal size, called blocks. Each block is scanned independently
and then combined with the aggregates of the key's other blocks, so the rows are shuffled once.
Block boundaries and aggregates can be broadcast: there are a few per shuffle partition at any data size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)

from shelfline.operators.frames import write_with_metrics
from shelfline.storage.scratch import materialize

_BLOCK = "_block"
_BORDERS = "_borders"
_VALUE = "_value"

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 32

# monotonically_increasing_id stores the row counter in this many low bits, and the partition id above them.
_ROW_BITS = 33


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add the inclusive running sum of ``value`` per key. ``total`` optionally names a column for the key's total."""

    def add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _prefix_scan(
        df, keys, order_by, value, F.sum, add, output_col, Window.currentRow, total
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null if there is no non-null value."""
    return _prefix_scan(
        df, keys, order_by, value, F.max, greatest, output_col, -1, None
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
    output_col: str = "previous",
) -> DataFrame:
    """Add a struct of ``order_by`` and ``columns`` from the key's previous row, or null for its first row.

    ``order_by`` must be unique within each key.
    """
    return with_preceding_max(
        df, keys, order_by, struct(*order_by, *columns), output_col
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    probe_time_col: str,
    event_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add to each probe row a struct of the latest event with the same key at or before the probe's time.

    ``event_order`` is the event time column followed by its tie-breakers. Each probe matches at
    most one event: both sides are unioned and sorted, and the latest event is forward-filled.
    """
    payload_columns = [
        column for column in events.columns if column not in (*join_keys, *event_order)
    ]
    event = struct(*event_order, *payload_columns)
    latest_events = events.groupBy(*join_keys, col(event_order[0]).alias("_time")).agg(
        F.max(event).alias("_event")
    )
    # On equal timestamps the event sorts first. The partition id lets tied probes be split across blocks.
    timeline = latest_events.withColumn("_turn", lit(-1)).unionByName(
        probes.withColumns(
            {"_time": col(probe_time_col), "_turn": spark_partition_id()}
        ),
        allowMissingColumns=True,
    )
    matched_df = with_preceding_max(
        timeline, join_keys, ["_time", "_turn"], col("_event"), output_col
    )
    return matched_df.filter(col("_turn") >= 0).select(*probes.columns, output_col)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a gapless global row number, starting at 1 and sorted by ``order_by``. Ties are numbered consecutively."""
    sort_keys = [*order_by, "_source"]
    ranked_df = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_id", monotonically_increasing_id())
        .drop("_source")
    )
    partition_expr = shiftright("_id", _ROW_BITS)
    partition_sizes = sorted(ranked_df.groupBy(partition_expr).count().collect())
    offsets = [0] * (partition_sizes[-1][0] + 1 if partition_sizes else 1)
    running_count = 0
    for partition_id, size in partition_sizes:
        offsets[partition_id], running_count = running_count, running_count + size
    offset = get(
        split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>"),
        partition_expr.cast("int"),
    )
    return ranked_df.withColumn(
        output_col, offset + col("_id") % (1 << _ROW_BITS) + 1
    ).drop("_id")


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
    frame_end: int,
    total: str | None,
) -> DataFrame:
    def aggregate_over(window: WindowSpec) -> tuple[Column, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return aggregate(_VALUE).over(running_window), aggregate(_VALUE).over(
            _whole(window)
        )

    def with_results(
        source_df: DataFrame,
        preceding_agg: Column,
        running_agg: Column,
        total_agg: Column,
    ) -> DataFrame:
        return source_df.select(
            *df.columns,
            combine(preceding_agg, running_agg).alias(output_col),
            *([total_agg.alias(total)] if total else [])
        )

    staged_df, input_metrics = write_with_metrics(
        df.withColumn(_VALUE, value), materialize
    )
    # The boundaries are sampled, so materialise them to keep both uses below consistent.
    boundaries, boundary_metrics = write_with_metrics(
        _sample_block_boundaries(staged_df, keys, order_by, input_metrics["rows"]),
        materialize,
        borders=F.size(_BORDERS),
    )
    if not boundary_metrics["borders"]:
        return with_results(
            staged_df,
            lit(None),
            *aggregate_over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    def assign_blocks(how: str) -> DataFrame:
        boundaries_by_key = broadcast(
            boundaries.select(struct(*keys).alias("_key"), _BORDERS)
        )
        return _with_block(
            staged_df.join(boundaries_by_key, struct(*keys) == col("_key"), how),
            order_by,
            boundary_metrics["borders"],
        )

    cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    block_aggregates = (
        assign_blocks("inner")
        .groupBy(*keys, _BLOCK)
        .agg(aggregate(_VALUE).alias(_VALUE))
        .select(
            struct(*keys, _BLOCK).alias("_at"),
            aggregate(_VALUE)
            .over(cross_block_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            aggregate(_VALUE).over(_whole(cross_block_window)).alias("_total"),
        )
    )
    running_agg, block_total = aggregate_over(
        Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    )
    joined_df = assign_blocks("left").join(
        broadcast(block_aggregates), struct(*keys, _BLOCK) == col("_at"), "left"
    )
    return with_results(
        joined_df, col("_before"), running_agg, coalesce("_total", block_total)
    )


def _sample_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the sorted ``order_by`` split points for each key that spans more than one block.

    The sample size depends only on the number of shuffle partitions. It affects load balance, not results.
    """
    n_blocks = _BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_fraction = min(n_blocks * _SAMPLES_PER_BLOCK / max(n_rows, 1), 1.0)
    sample_df = df.select(*keys, struct(*order_by).alias("_border")).sample(
        sample_fraction, seed=0
    )
    ranked_df = sample_df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_border"))
    )
    boundaries = ranked_df.filter(col("_rank") % _SAMPLES_PER_BLOCK == 0)
    return boundaries.groupBy(*keys).agg(
        sort_array(collect_list("_border")).alias(_BORDERS)
    )


def _with_block(
    df: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add each row's block index: the number of boundaries at or before it.

    The binary search is unrolled to stay within whole-stage codegen.
    """
    df = df.withColumn(_BLOCK, lit(0))
    for step in reversed(range(max_boundaries.bit_length())):
        candidate_block = col(_BLOCK) + (1 << step)
        reaches_boundary = get(_BORDERS, candidate_block - 1) <= struct(*order_by)
        df = df.withColumn(
            _BLOCK, when(reaches_boundary, candidate_block).otherwise(col(_BLOCK))
        )
    return df


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
