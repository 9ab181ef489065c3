"""Night-over-night product changes, which an overwritten catalog does not retain.

Every window here covers one product or one category with at most one row per night, so its size
is bounded by the number of nights regardless of feed skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    inline,
    lag,
    lead,
    lit,
    log,
    struct,
    when,
)

from shelfline.functions.columns import is_finite
from shelfline.operators.curation import complete_products, normalize_category
from shelfline.operators.joins import join_dimension
from shelfline.operators.snapshots import (
    PRODUCT_KEY,
    repartition_by_product,
    get_nightly_products,
    with_night,
)
from shelfline.sources.tables import read_flat_products
from shelfline.storage.scratch import materialize
from shelfline.storage.store import Store


def build_nightly_catalogs(records: DataFrame, night_first: bool = False) -> DataFrame:
    """Select the latest record per product and night, then drop incomplete records and add labels."""
    return complete_products(get_nightly_products(records, night_first))


def _over_product_window(expr: Column) -> Column:
    return expr.over(Window.partitionBy(*PRODUCT_KEY).orderBy("night"))


def catalog_nightly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of products added, removed or changed since each feed's previous pull."""
    records = read_flat_products(spark, data_dir)
    pulls = with_night(records).select("feed_id", "night").distinct()
    pulls = pulls.withColumn(
        "next_night", lead("night").over(Window.partitionBy("feed_id").orderBy("night"))
    )
    tracked_values = struct(
        "price", "category", col("rating_rate").alias("rating")
    ).alias("values")
    catalogs = build_nightly_catalogs(repartition_by_product(records)).select(
        *PRODUCT_KEY, "night", tracked_values
    )
    # Materialize to avoid repeating the shuffle: join_dimension scans the facts twice when pulls is large.
    candidates = join_dimension(
        materialize(_find_change_candidates(catalogs)), pulls, ["feed_id", "night"]
    )
    is_in_next_pull = col("later_night").eqNullSafe(col("next_night"))
    initial_insert = _change_struct(
        when(col("is_first"), col("night")), lit(None), col("values")
    )
    update_or_delete = _change_struct(
        col("next_night"), col("values"), when(is_in_next_pull, col("later_values"))
    )
    reinsert = _change_struct(
        when(~is_in_next_pull, col("later_night")), lit(None), col("later_values")
    )
    events = candidates.select(
        *PRODUCT_KEY, inline(array(initial_insert, update_or_delete, reinsert))
    ).filter(col("night").isNotNull())
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    old_new_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("price", "category", "rating")
        for side in ("old", "new")
    ]
    changes = events.filter(~old.eqNullSafe(new))
    return changes.select(
        "feed_id", "night", "product_id", change_type.alias("change"), *old_new_columns
    )


def _find_change_candidates(catalogs: DataFrame) -> DataFrame:
    """Add the night and values of each product's next listing, and flag its first listing.

    Listings that are unchanged the next day are dropped, except for a product's first. This is safe
    because no pull can fall between consecutive nights.
    """
    listings = catalogs.filter(col("night").isNotNull()).select(
        "*",
        _over_product_window(lag("night")).isNull().alias("is_first"),
        _over_product_window(lead("night")).alias("later_night"),
        _over_product_window(lead("values")).alias("later_values"),
    )
    is_unchanged = col("later_night").eqNullSafe(date_add("night", 1)) & col(
        "later_values"
    ).eqNullSafe(col("values"))
    return listings.filter(col("is_first") | ~is_unchanged)


def _change_struct(night: Column, old: Column, new: Column) -> Column:
    return struct(night.alias("night"), old.alias("old"), new.alias("new"))


def product_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each product's price, category and rating label."""
    tracked_columns = ["price", "category", "rating_label"]
    catalogs = build_nightly_catalogs(read_flat_products(spark, data_dir))
    is_new_version = ~struct(*tracked_columns).eqNullSafe(
        _over_product_window(lag(struct(*tracked_columns)))
    )
    versioned = catalogs.withColumn("starts", is_new_version).withColumn(
        "version", _over_product_window(count_if("starts"))
    )
    versions = versioned.groupBy(*PRODUCT_KEY, "version", *tracked_columns).agg(
        F.min("night").alias("night"), count(lit(1)).alias("n_nights")
    )
    validity_columns = [
        col("night").alias("valid_from"),
        _over_product_window(lead("night")).alias("valid_to"),
    ]
    history = versions.select(
        *PRODUCT_KEY, "version", *validity_columns, *tracked_columns, "n_nights"
    )
    return Store.at(spark, output, "product-history").replace("history", history)


def price_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price tier transitions between each product's consecutive listings, by category."""
    transitions = build_nightly_catalogs(read_flat_products(spark, data_dir)).select(
        *PRODUCT_KEY,
        "category",
        _over_product_window(lag("price_tier")).alias("from_tier"),
        col("price_tier").alias("to_tier"),
    )
    transition_counts = (
        transitions.filter(col("from_tier").isNotNull())
        .groupBy("category", "from_tier", "to_tier", *PRODUCT_KEY)
        .count()
        .groupBy("category", "from_tier", "to_tier")
        .agg(F.sum("count").alias("n_steps"), count(lit(1)).alias("n_products"))
    )
    from_tier_total = F.sum("n_steps").over(Window.partitionBy("category", "from_tier"))
    return transition_counts.withColumn("share", col("n_steps") / from_tier_total)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per category from products priced on two consecutive nights."""
    price = col("price")
    products = get_nightly_products(read_flat_products(spark, data_dir))
    priced_products = products.filter(
        col("category").isNotNull() & is_finite(price) & (price > 0)
    )
    log_ratios = normalize_category(priced_products).select(
        "category",
        "night",
        datediff("night", _over_product_window(lag("night"))).alias("gap"),
        (log(price) - _over_product_window(lag(log(price)))).alias("log_ratio"),
    )
    chain_links = (
        log_ratios.filter(col("gap") == 1)
        .groupBy("category", "night")
        .agg(count(lit(1)).alias("n_pairs"), avg("log_ratio").alias("log_link"))
    )
    price_index = 100 * exp(
        F.sum("log_link").over(Window.partitionBy("category").orderBy("night"))
    )
    return chain_links.select(
        "category",
        "night",
        "n_pairs",
        exp("log_link").alias("link"),
        price_index.alias("price_index"),
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods with their restock dates and quantities."""
    stock_levels = get_nightly_products(
        read_flat_products(spark, data_dir)
    ).withColumnRenamed("rating_count", "stock")
    stock_levels = stock_levels.filter(col("stock").isNotNull())
    is_out_of_stock = col("stock") <= 0
    # Gaps and islands: a stockout's rows and the restock that ends it share the same count of prior in-stock nights.
    prior_in_stock_count = _over_product_window(count_if(~is_out_of_stock)) - (
        ~is_out_of_stock
    ).cast("int")
    stockout_night = when(is_out_of_stock, col("night"))
    return (
        stock_levels.withColumn("spell", prior_in_stock_count)
        .groupBy(*PRODUCT_KEY, "spell")
        .agg(
            F.min(stockout_night).alias("first_night"),
            F.max(stockout_night).alias("last_night"),
            count(stockout_night).alias("n_nights"),
            F.max(when(~is_out_of_stock, col("night"))).alias("restocked_on"),
            F.max(when(~is_out_of_stock, col("stock"))).alias("restocked_to"),
        )
        .filter(col("n_nights") > 0)
        .drop("spell")
    )
