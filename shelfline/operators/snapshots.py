"""Build current and nightly product snapshots from a log of fetched records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number

PRODUCT_KEY = ["feed_id", "product_id"]

# Sort columns that order a product's records from oldest to latest.
RECENCY_ORDER = ["fetched_at", "record_id"]

# A partition is skewed if its row count exceeds this multiple of the average.
_SKEW_FACTOR = 1.5


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls ranked lowest.

    Spark turns the rank filter into a top-1 limit on both sides of the shuffle, so each input
    partition sends at most one row per key and hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(column) for column in order_by])
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def with_night(records: DataFrame) -> DataFrame:
    """Add ``night``, the fetch date. Late-arriving records are assigned to the night they were fetched."""
    return records.withColumn("night", col("fetched_at").cast("date"))


def current_products(records: DataFrame) -> DataFrame:
    """Return the latest record per product, even if incomplete. Records with a null product id are dropped."""
    return get_latest_per_key(
        records.filter(col("product_id").isNotNull()), PRODUCT_KEY, RECENCY_ORDER
    )


def get_nightly_products(records: DataFrame, night_first: bool = False) -> DataFrame:
    """Return the latest record per product and night.

    The result has at most one row per product and calendar day, which bounds any per-product window.
    Each partition is sorted by product, or by night with ``night_first``, which avoids a downstream sort.
    """
    keys = ["night", *PRODUCT_KEY] if night_first else [*PRODUCT_KEY, "night"]
    return get_latest_per_key(
        with_night(records).filter(col("product_id").isNotNull()), keys, RECENCY_ORDER
    )


def repartition_by_product(records: DataFrame) -> DataFrame:
    """Repartition records by product, dropping those with a null product id.

    ``get_nightly_products`` and downstream windows and joins reuse this shuffle. No top-1 limit precedes it,
    so partition sizes are counted first, and rows bound for a skewed partition are deduplicated to the
    latest record per product and night.
    """
    records = records.filter(col("product_id").isNotNull())
    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_expr = pmod(F.hash(*PRODUCT_KEY), lit(n_partitions))
    partition_sizes = dict(records.groupBy(partition_expr).count().collect())
    skew_threshold = _SKEW_FACTOR * sum(partition_sizes.values()) / n_partitions
    if skewed_partitions := [
        partition_id
        for partition_id, size in partition_sizes.items()
        if size > skew_threshold
    ]:
        deduplicated_df = get_nightly_products(
            records.filter(partition_expr.isin(skewed_partitions))
        ).select(records.columns)
        records = records.filter(~partition_expr.isin(skewed_partitions)).unionByName(
            deduplicated_df
        )
    return records.repartition(*PRODUCT_KEY)
