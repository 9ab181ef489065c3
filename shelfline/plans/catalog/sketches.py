"""Approximate aggregations using fixed-size sketches that are built map-side and merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from shelfline.functions.columns import is_finite
from shelfline.functions.text import normalize_label
from shelfline.operators.cleaning import drop_incomplete_rows
from shelfline.operators.curation import normalize_category
from shelfline.operators.snapshots import PRODUCT_KEY, with_night
from shelfline.sources.tables import read_all_products, read_flat_products
from shelfline.storage.store import Store

# 2^14 registers: each sketch takes at most 8 kB and has a standard error of 0.8%.
HLL_PRECISION = 14

PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Enough counters to keep the error in a tag's count below 0.05% of all tag occurrences.
TAG_COUNTERS = 8_192


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct products per category and night, plus per-category totals where ``night`` is null.

    The nightly HyperLogLog sketches are stored and can be unioned to cover any longer period.
    """
    records = drop_incomplete_rows(
        with_night(read_flat_products(spark, data_dir)), ["product_id", "category"]
    )
    nightly_sketches = (
        normalize_category(records)
        .groupBy("category", "night")
        .agg(hll_sketch_agg(xxhash64(*PRODUCT_KEY), HLL_PRECISION).alias("sketch"))
    )
    stored_sketches = Store.at(spark, output, "product-sketches").replace(
        "sketches", nightly_sketches
    )
    overall_sketches = stored_sketches.groupBy("category").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return stored_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        "category", "night", hll_sketch_estimate("sketch").alias("approx_products")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category over all records of both dialects, for reviewing tier thresholds."""
    records = read_all_products(spark, data_dir).filter(
        col("category").isNotNull() & is_finite(col("price"))
    )
    estimates = (
        normalize_category(records)
        .groupBy("category")
        .agg(
            count(lit(1)).alias("n_prices"),
            percentile_approx(
                "price", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
            ).alias("prices"),
        )
    )
    percentile_entries = explode(map_from_arrays(lit(list(PERCENTILES)), "prices"))
    exploded = estimates.select(
        "*", percentile_entries.alias("percentile", "approx_price")
    )
    return exploded.select("category", "percentile", "n_prices", "approx_price")


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find tags with at least ``min_share`` of all occurrences, in one pass with a fixed number of counters.

    The threshold is lowered by 25% so that underestimated counts do not cause false negatives.
    """
    threshold = 0.75 * min_share
    tags = read_flat_products(spark, data_dir).select(explode("tags").alias("tag"))
    tags = tags.select(normalize_label(col("tag")).alias("tag")).filter(
        col("tag") != ""
    )
    k = int(1 / threshold) + 1
    top_k = call_function("approx_top_k", col("tag"), lit(k), lit(max(TAG_COUNTERS, k)))
    return (
        tags.agg(top_k.alias("top"), count(lit(1)).alias("total_uses"))
        .select(inline("top"), "total_uses")
        .filter(col("count") >= col("total_uses") * threshold)
        .toDF("tag", "approx_uses", "total_uses")
    )
