"""Exact quantiles for groups too large to fit in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from shelfline.operators.ordered import with_running_sum


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key with a linearly interpolated quantile column for each entry in ``probabilities``.

    Spark's ``percentile`` buffers all distinct values of a group in one task's memory. This instead
    counts each distinct value, computes cumulative counts in parallel and selects the required ranks.
    ``weight_col`` holds optional frequency weights. ``extras`` are additional aggregates over the
    distinct values and their counts ``n``. Values must be finite.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.sum(col(weight_col) if weight_col else lit(1)).alias("n")
    )
    cumulative_counts = with_running_sum(
        value_counts, keys, [value_col], col("n"), "_through", total="_size"
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (col("_through") - col("n") <= rank) & (rank < col("_through"))
        return F.max(when(contains_rank, col(value_col)))

    def compute_quantile(probability: float) -> Column:
        position = (col("_size") - 1) * probability
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        fraction = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return cumulative_counts.groupBy(*keys).agg(
        *[compute_quantile(p).alias(name) for name, p in probabilities.items()], *extras
    )
