"""Data quality checks on decoded records: rejected rows, category spellings, volume drops and price outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    lag,
    lit,
    percentile,
    regexp_replace,
    row_number,
    trim,
    when,
)

from shelfline.functions.columns import is_finite
from shelfline.functions.text import normalize_label
from shelfline.operators.cleaning import has_value
from shelfline.operators.curation import is_complete, normalize_category
from shelfline.operators.joins import join_dimension
from shelfline.operators.quantiles import exact_quantiles
from shelfline.operators.snapshots import PRODUCT_KEY, current_products, with_night
from shelfline.sources.tables import read_all_products, read_flat_products
from shelfline.storage.scratch import materialize


def nightly_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input records, curated records and rejections by reason for each feed and night."""
    records = with_night(read_all_products(spark, data_dir))
    rejection_reasons = {
        "no_price": "price",
        "no_category": "category",
        "no_rating": "rating_rate",
    }
    counts = records.groupBy("dialect", "feed_id", "night").agg(
        count(lit(1)).alias("rows_in"),
        (count(lit(1)) - count_distinct("record_id")).alias("n_redelivered"),
        *[
            count_if(~has_value(records, column)).alias(reason)
            for reason, column in rejection_reasons.items()
        ],
        count_if(is_complete(records)).alias("rows_out"),
    )
    return counts.withColumn("kept_share", col("rows_out") / col("rows_in"))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw category spelling with its usage counts and its share of the normalized category."""
    records = read_all_products(spark, data_dir).filter(col("category").isNotNull())
    spellings = (
        records.select(
            "dialect", "record_id", "feed_id", col("category").alias("spelling")
        )
        .distinct()
        .groupBy("spelling")
        .agg(
            count(lit(1)).alias("n_records"), count_distinct("feed_id").alias("n_feeds")
        )
        .withColumn("category", normalize_label(col("spelling")))
    )
    # Window partitions stay small: they hold one row per distinct spelling, not per record.
    category_window = Window.partitionBy("category")
    return spellings.select(
        "spelling",
        "category",
        "n_records",
        "n_feeds",
        (col("n_records") / F.sum("n_records").over(category_window)).alias("share"),
        (
            row_number().over(category_window.orderBy(desc("n_records"), "spelling"))
            == 1
        ).alias("is_main"),
    )


def category_merge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate categories that remain after normalization, and suggest a merge target for each.

    Variants differ only in accents, letters like the German sharp s, invisible characters or word separators,
    and fragment any report grouped by category. Punctuation within numbers and symbols such as ``#`` are
    significant, so ``5.5`` does not match ``55``. The variant with the most rows is the merge target.
    """
    records = normalize_category(read_all_products(spark, data_dir)).filter(
        col("category").isNotNull()
    )
    category_counts = records.groupBy("category").agg(count(lit(1)).alias("n_rows"))
    punctuation = r"[\p{Pd}\p{Pc}.,;:/]"
    separators = rf"(?:[\p{{Z}}\s]|(?<=\p{{L}}){punctuation}|{punctuation}(?!\p{{N}}))+"
    cleaned_category = regexp_replace(
        regexp_replace("category", r"\p{Cf}", ""), separators, " "
    )
    # This collation is case- and accent-insensitive, so only base letters are compared.
    match_key = collate(trim(cleaned_category), "UNICODE_CI_AI")
    frequency_window = Window.partitionBy(match_key).orderBy(desc("n_rows"), "category")
    variants = category_counts.withColumn(
        "merge_into", first("category").over(frequency_window)
    )
    return variants.filter(col("category") != col("merge_into"))


def feed_volume_drops(
    spark: SparkSession, data_dir: str, baseline_nights: int = 7, min_share: float = 0.5
) -> DataFrame:
    """Flag nights when a feed's product count fell below ``min_share`` of its trailing median."""
    nightly_counts = (
        with_night(read_flat_products(spark, data_dir))
        .groupBy("feed_id", "night")
        .agg(count_distinct("product_id").alias("n_products"))
    )
    feed_window = Window.partitionBy("feed_id").orderBy("night")
    baseline = percentile("n_products", 0.5).over(
        feed_window.rowsBetween(-baseline_nights, -1)
    )
    nights_skipped = datediff("night", lag("night").over(feed_window)) - 1
    return nightly_counts.withColumns(
        {"baseline": baseline, "nights_skipped": nights_skipped.cast("bigint")}
    ).withColumn(
        "dropped", coalesce(col("n_products") < col("baseline") * min_share, lit(False))
    )


def price_outliers(
    spark: SparkSession, data_dir: str, max_spreads: float = 20
) -> DataFrame:
    """Find current prices that are non-positive or more than ``max_spreads`` spreads above the category median.

    The spread is the median absolute deviation (MAD), which is robust to outliers.
    """
    price = col("price")
    median = col("median_price")
    spread = col("spread")
    latest_products = current_products(read_flat_products(spark, data_dir))
    priced_products = latest_products.filter(
        is_finite(price) & col("category").isNotNull()
    )
    products = materialize(
        normalize_category(priced_products.select(*PRODUCT_KEY, "category", "price"))
    )
    medians = exact_quantiles(products, ["category"], "price", {"median_price": 0.5})
    deviations = join_dimension(products, medians, ["category"]).withColumn(
        "distance", F.abs(price - median)
    )
    spreads = exact_quantiles(
        deviations, ["category", "median_price"], "distance", {"spread": 0.5}
    )
    reason = when(price <= 0, "not_positive").when(
        (spread > 0) & (price - median > spread * max_spreads), "too_high"
    )
    return (
        join_dimension(products, spreads, ["category"])
        .select(*PRODUCT_KEY, "category", price, median, spread, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
