"""Profiling, valuation and catalog reconciliation reports for the large stock sheet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    length,
    lit,
    sequence,
    struct,
    when,
)

from shelfline.functions.cells import parse_as, nullify_missing
from shelfline.functions.columns import is_finite, string_array_literal
from shelfline.functions.text import strip, strip_to_null
from shelfline.operators.ordered import as_of_join
from shelfline.operators.snapshots import (
    RECENCY_ORDER,
    current_products,
    get_latest_per_key,
)
from shelfline.sources.sheets import STOCK_COLUMNS, cast_stock_rows
from shelfline.sources.tables import read_flat_products, read_table
from shelfline.storage.scratch import materialize


def profile_columns(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute exact missing, padded, parseable and distinct counts, max length and top value per string column.

    Distinct values are counted in a single pass, so the type patterns only run once per distinct value.
    """
    cells_df = (
        raw_df.select(*columns)
        .unpivot([], columns, "column_name", "cell")
        .withColumn("cell", nullify_missing(col("cell")))
    )
    value_counts_df = cells_df.groupBy(
        "column_name", strip(col("cell")).alias("text")
    ).agg(
        count(lit(1)).alias("n"),
        count_if(col("cell") != strip(col("cell"))).alias("n_padded"),
    )
    # Add a zero-count row per column so that every column appears in the result even for empty input.
    zero_counts_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(string_array_literal(columns)).alias("column_name"),
        lit(0).alias("n"),
        lit(0).alias("n_padded"),
    )
    text, n = col("text"), col("n")
    most_frequent = F.min(when(text.isNotNull(), struct((-n).alias("minus_n"), text)))
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(text.isNull(), n).otherwise(0)).alias("n_missing"),
            F.sum("n_padded").alias("n_padded"),
            *[
                F.sum(
                    when(parse_as(text, cell_type).isNotNull(), n).otherwise(0)
                ).alias(f"n_{cell_type}")
                for cell_type in ("bigint", "double", "boolean")
            ],
            count(text).alias("n_distinct"),
            F.max(length(text)).cast("bigint").alias("max_length"),
            most_frequent["text"].alias("top_value"),
            coalesce(-most_frequent["minus_n"], lit(0)).alias("top_count"),
        )
    )


def stock_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the raw stock sheet to help choose its schema."""
    return profile_columns(
        read_table(spark, data_dir, "stock_rows"), list(STOCK_COLUMNS)
    )


def stock_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each stock count at its SKU's latest price from any feed as of the time it was received."""
    typed_df = cast_stock_rows(read_table(spark, data_dir, "stock_rows"))
    stock_counts_df = typed_df.select("row_id", "sku", "quantity", "received_at")
    price_history_df = (
        read_flat_products(spark, data_dir)
        .select(strip_to_null(col("sku")).alias("sku"), *RECENCY_ORDER, "price")
        .filter(col("sku").isNotNull() & is_finite(col("price")))
    )
    return as_of_join(
        stock_counts_df, price_history_df, ["sku"], "received_at", RECENCY_ORDER, "seen"
    ).select(
        "row_id",
        "sku",
        "quantity",
        "seen.record_id",
        col("seen.fetched_at").alias("priced_at"),
        "seen.price",
        (col("quantity") * col("seen.price")).alias("stock_value"),
    )


def catalog_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile availability in the product feeds with warehouse stock for each SKU."""
    listings_df = current_products(read_flat_products(spark, data_dir)).select(
        strip(col("sku")).alias("sku"),
        lit(True).alias("is_listing"),
        col("rating_count").alias("units"),
    )
    typed_df = cast_stock_rows(read_table(spark, data_dir, "stock_rows")).filter(
        col("warehouse").isNotNull()
    )
    stock_counts_df = get_latest_per_key(
        typed_df, ["sku", "warehouse"], ["received_at", "row_id"]
    ).select("sku", lit(False).alias("is_listing"), col("quantity").alias("units"))
    is_listing = col("is_listing")
    has_units = col("units") > 0
    sku_summary_df = (
        listings_df.unionByName(stock_counts_df)
        .filter(col("sku") != "")
        .groupBy("sku")
        .agg(
            count_if(is_listing).alias("n_listings"),
            count_if(is_listing & has_units).alias("n_offered"),
            count_if(~is_listing).alias("n_warehouses"),
            count_if(~is_listing & has_units).alias("n_holding"),
        )
    )
    is_offered = col("n_offered") > 0
    is_in_stock = col("n_holding") > 0
    status = (
        when(col("n_listings") == 0, "not_listed")
        .when(col("n_warehouses") == 0, "not_counted")
        .when(is_offered & ~is_in_stock, "offered_without_stock")
        .when(is_in_stock & ~is_offered, "held_not_offered")
        .otherwise("agreed")
    )
    return sku_summary_df.withColumn("status", status)


def warehouse_stock_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stock levels and value per warehouse, forward-filling each count until the next one.

    Counts with the same validity interval are aggregated first, so only the aggregates are exploded into
    days. Totals never use subtraction, so an extreme price cannot cause precision loss on later days.
    """
    day = col("day")
    quantity = col("quantity")
    price = col("unit_price")
    stock_counts_df = cast_stock_rows(read_table(spark, data_dir, "stock_rows"))
    valid_df = stock_counts_df.filter(
        quantity.isNotNull() & (col("sku") != "") & (col("warehouse") != "")
    )
    valid_df = valid_df.select(
        "warehouse", "sku", "received_at", "row_id", quantity, price
    )
    dated_df = valid_df.withColumn("day", col("received_at").cast("date"))
    daily_latest_df = get_latest_per_key(
        dated_df, ["warehouse", "sku", "day"], ["received_at", "row_id"]
    )
    valid_until = date_sub(
        lead(day).over(Window.partitionBy("warehouse", "sku").orderBy(day)), 1
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0.0))

    is_in_stock = quantity > 0
    is_priced = coalesce(is_finite(price) & (price > 0), lit(False))
    measures = {
        "n_skus": count(lit(1)),
        "n_out": count_if(~is_in_stock),
        "units": sum_if(is_in_stock, quantity.cast("double")),
        "stock_value": sum_if(is_in_stock & is_priced, quantity * price),
        "n_unpriced": count_if(is_in_stock & ~is_priced),
    }
    intervals_df = daily_latest_df.withColumn("until", valid_until).groupBy(
        "warehouse", day.alias("since"), "until"
    )
    intervals_df = materialize(
        intervals_df.agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    last_day = lit(intervals_df.agg(F.max("since")).first()[0]).cast("date")
    exploded_df = intervals_df.withColumn(
        "day", explode(sequence("since", coalesce("until", last_day)))
    )
    n_skus, *other_totals = [F.sum(name).alias(name) for name in measures]
    n_counted = F.sum(when(day == col("since"), col("n_skus")).otherwise(0)).alias(
        "n_counted"
    )
    return exploded_df.groupBy("warehouse", "day").agg(n_skus, n_counted, *other_totals)
