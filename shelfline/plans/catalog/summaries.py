"""Exact summaries of the catalog for BI tools."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from shelfline.functions.columns import is_finite
from shelfline.functions.labels import BUDGET, MID_RANGE, PREMIUM, price_tier
from shelfline.functions.text import normalize_barcode
from shelfline.operators.curation import complete_products
from shelfline.operators.quantiles import exact_quantiles
from shelfline.operators.snapshots import PRODUCT_KEY, current_products
from shelfline.plans.catalog.changes import build_nightly_catalogs
from shelfline.sources.tables import read_flat_products, read_nested_products


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the current products of both dialects by category, tier and label. Null dimensions mark subtotals."""
    dimensions = ["category", "price_tier", "rating_label"]
    flat = current_products(read_flat_products(spark, data_dir))
    nested = current_products(read_nested_products(spark, data_dir))
    products = complete_products(flat.unionByName(nested, allowMissingColumns=True))
    # Pre-aggregate per feed, because the cube expands each input row into eight grouping sets.
    per_feed = products.groupBy(*dimensions, "feed_id").agg(
        count(lit(1)).alias("n"),
        F.sum("price").alias("price"),
        F.sum("rating_rate").alias("rating"),
    )
    return per_feed.cube(*dimensions).agg(
        F.sum("n").alias("n_products"),
        count_distinct("feed_id").alias("n_feeds"),
        (F.sum("price") / F.sum("n")).alias("avg_price"),
        (F.sum("rating") / F.sum("n")).alias("avg_rating"),
    )


def top_rated_per_category(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top-rated current products per category and tier, from feeds that report rating counts.

    Spark applies the limit in each partition before the shuffle, so even a skewed category shuffles few rows.
    """
    products = complete_products(
        current_products(read_nested_products(spark, data_dir))
    )
    group_columns = ["category", "price_tier"]
    value_columns = ["title", "price", "rating_rate", "rating_count"]
    rank_window = Window.partitionBy(*group_columns).orderBy(
        desc("rating_rate"), desc("rating_count"), *PRODUCT_KEY
    )
    return (
        products.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            *group_columns,
            col("place").cast("bigint").alias("place"),
            *PRODUCT_KEY,
            *value_columns
        )
    )


def category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and product counts by price tier for each category and night."""

    def count_in_tier(tier: str) -> Column:
        return F.sum(when(price_tier(col("price")) == tier, col("n")).otherwise(0))

    products = build_nightly_catalogs(read_flat_products(spark, data_dir)).filter(
        is_finite(col("price"))
    )
    quartiles = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
    tiers = {"n_budget": BUDGET, "n_mid_range": MID_RANGE, "n_premium": PREMIUM}
    counts = [
        F.sum("n").alias("n_products"),
        *[count_in_tier(tier).alias(name) for name, tier in tiers.items()],
    ]
    summary = exact_quantiles(
        products, ["category", "night"], "price", quartiles, extras=counts
    )
    return summary.select("category", "night", "n_products", *quartiles, *tiers)


def cross_feed_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current prices for each barcode that appears in more than one feed."""
    price = col("price")
    listings = (
        current_products(read_flat_products(spark, data_dir))
        .select(
            normalize_barcode(col("meta.barcode")).alias("barcode"), "feed_id", "price"
        )
        .filter(col("barcode").isNotNull() & is_finite(price) & (price > 0))
    )
    n_tiers = sum(
        bool_or(price_tier(price) == tier).cast("bigint")
        for tier in (BUDGET, MID_RANGE, PREMIUM)
    )
    return (
        listings.groupBy("barcode")
        .agg(
            count(lit(1)).alias("n_listings"),
            count_distinct("feed_id").alias("n_feeds"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            avg(price).alias("avg_price"),
            F.min(struct(price, "feed_id"))["feed_id"].alias("cheapest_feed_id"),
            n_tiers.alias("n_tiers"),
        )
        .filter(col("n_feeds") > 1)
    )
