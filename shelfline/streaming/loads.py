"""Append-only streaming jobs whose rows are final once processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfline.functions.instants import (
    INGESTION_TIMESTAMP_COLUMN,
    format_timestamp_column,
)
from shelfline.functions.text import strip_to_null
from shelfline.operators.curation import complete_products
from shelfline.operators.frames import repartition_small_scan
from shelfline.operators.joins import Dimension
from shelfline.operators.snapshots import PRODUCT_KEY, current_products
from shelfline.sources.responses import explode_products, parse_products
from shelfline.sources.sheets import (
    get_accepted_rows,
    get_rejected_sheets,
    validate_and_materialize_sheets,
    cast_stock_rows,
)
from shelfline.sources.tables import read_flat_products
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store, Transaction
from shelfline.streaming.runner import (
    TriggerConfig,
    consume_stream,
    read_landing_stream,
)


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load incoming stock sheets with their upload time as the ingestion timestamp, and quarantine rejected ones."""

    def process_batch(objects: DataFrame, transaction: Transaction) -> None:
        sheets = validate_and_materialize_sheets(
            repartition_small_scan(objects, "object_id")
        )
        timestamped = sheets.withColumn(
            INGESTION_TIMESTAMP_COLUMN, format_timestamp_column(col("uploaded_at"))
        )
        rows = get_accepted_rows(timestamped, ["object_id", INGESTION_TIMESTAMP_COLUMN])
        transaction.append(
            "stock",
            rows.select(
                *rows.drop(INGESTION_TIMESTAMP_COLUMN).columns,
                INGESTION_TIMESTAMP_COLUMN
            ),
        )
        transaction.append("quarantine", get_rejected_sheets(sheets))

    store = Store.at(spark, output, "sheet-stream")
    consume_stream(
        read_landing_stream(spark, data_dir, "csv_objects", pace),
        store,
        process_batch,
        pace,
    )
    return store.read("stock")


def stream_catalog_curation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Curate each incoming API page independently into a date-partitioned table, and quarantine invalid pages."""

    def process_batch(responses: DataFrame, transaction: Transaction) -> None:
        is_invalid = ~col("is_good")
        parsed = parse_products(
            repartition_small_scan(responses, "response_id")
        ).withColumn("body", when(is_invalid, col("body")))
        pages = materialize(
            parsed.select(*responses.columns, "is_good", "has_flat_rate", "products")
        )
        dated_pages = pages.withColumn("night", col("started_at").cast("date"))
        products = complete_products(
            explode_products(dated_pages, ["response_id", "feed_id", "night"])
        )
        key_columns = ["response_id", "record_no"]
        transaction.append(
            "products",
            products.select(*key_columns, *products.drop(*key_columns).columns),
            "night",
        )
        transaction.append(
            "quarantine", pages.filter(is_invalid).select(*responses.columns)
        )

    store = Store.at(spark, output, "curation-stream")
    consume_stream(
        read_landing_stream(spark, data_dir, "api_responses", pace),
        store,
        process_batch,
        pace,
    )
    return store.read("products")


def get_cheapest_offers(records: DataFrame) -> DataFrame:
    """Return the lowest-priced offer per SKU among current products with complete records."""
    products = complete_products(current_products(records)).withColumn(
        "sku", strip_to_null(col("sku"))
    )
    cheapest = F.min(struct("price", *PRODUCT_KEY, "category", "price_tier")).alias(
        "offer"
    )
    return (
        products.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(cheapest)
        .select("sku", "offer.*")
    )


def stream_stock_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich each incoming stock count with the cheapest offer for its SKU.

    The offers are computed once, when the stream starts.
    """
    store = Store.at(spark, output, "enriched-stock")
    stock_counts = cast_stock_rows(
        read_landing_stream(spark, data_dir, "stock_rows", pace)
    )
    with cleaned_up(spark):
        offers = Dimension(
            get_cheapest_offers(read_flat_products(spark, data_dir)), ["sku"]
        )

        def process_batch(batch: DataFrame, transaction: Transaction) -> None:
            enriched = offers.join_to(batch, "left")
            transaction.append(
                "stock",
                enriched.select(
                    *batch.columns, *PRODUCT_KEY, "category", "price", "price_tier"
                ),
            )

        consume_stream(
            stock_counts.select("row_id", "sku", "warehouse", "quantity"),
            store,
            process_batch,
            pace,
        )
    return store.read("stock")
