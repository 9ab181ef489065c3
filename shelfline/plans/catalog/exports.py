"""Curation and export jobs for decoded records of either dialect."""

from datetime import datetime
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, posexplode
from pyspark.sql.types import StructType

from shelfline.config import Config
from shelfline.functions.columns import exact_column, join_matching_names, nan_to_null
from shelfline.operators.cleaning import has_value
from shelfline.operators.curation import (
    REQUIRED_COLUMNS,
    complete_products,
    curate_products,
    is_complete,
    label_products,
)
from shelfline.operators.frames import write_with_counts
from shelfline.operators.nested import flatten
from shelfline.operators.ordered import with_row_number
from shelfline.operators.snapshots import PRODUCT_KEY, current_products
from shelfline.plans.runs import DEFAULT_INGESTION_TIME, RunReport, log
from shelfline.sinks.csv_export import write_csv, write_csv_file
from shelfline.sources.csv_file import read_exported_csv
from shelfline.sources.tables import read_all_products, read_flat_products, read_table
from shelfline.storage import files
from shelfline.storage.scratch import cleaned_up, materialize, new_folder
from shelfline.storage.store import Store

# Maps each array column to the struct field used as its child table's text_value (None for string arrays).
CHILD_LISTS = {"tags": None, "images": None, "reviews": "remark"}

CATALOG_COLUMNS = """
    feed_id bigint, product_id bigint, price double, category string, rating_rate double,
    price_tier string, rating_label string"""


def export_to_folder(
    records: DataFrame, output_dir: str, at: datetime | None = None
) -> tuple[DataFrame, RunReport]:
    """Flatten and curate records, and write them as CSV files in one pass without a shuffle.

    Raises ``ValueError`` before overwriting anything if the input is empty or lacks a required column.
    """
    products, rows_in = _validate_and_curate(records, at)
    _, write_counts = write_with_counts(products, lambda df: write_csv(df, output_dir))
    return (
        products,
        RunReport(rows_in, write_counts["rows"], products.columns, output_dir).logged(),
    )


def export_to_file(
    records: DataFrame, uri: str, order_by: list[str], at: datetime | None = None
) -> tuple[DataFrame, RunReport]:
    """Like ``export_to_folder``, but write a single sorted file. The returned rows include ``position``."""
    products, rows_in = _validate_and_curate(records, at)
    numbered = with_row_number(products, order_by, "position").select(
        "position", *map(exact_column, products.columns)
    )
    write_csv_file(numbered, uri, position="position")
    return (
        numbered,
        RunReport(rows_in, numbered.count(), products.columns, uri).logged(),
    )


def _validate_and_curate(
    records: DataFrame, at: datetime | None
) -> tuple[DataFrame, int]:
    products = curate_products(flatten(records), at)
    rows_in = records.count()
    if not rows_in:
        raise ValueError("There are no records; the earlier export stays")
    return products, rows_in


def flat_feed_export_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Export curated flat-dialect records as CSV, and return them with dots in column names replaced by underscores."""
    records = read_table(spark, data_dir, "product_records")
    products, _ = export_to_folder(
        records, output or new_folder(spark, "flat-export"), at
    )
    return products.toDF(*[name.replace(".", "_") for name in products.columns])


def nested_feed_export_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
    prefix: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Export curated nested-dialect records as a single CSV file in landing order, and return them."""
    output_key = Config(
        {"OUTPUT_PREFIX": prefix, "OUTPUT_FILE_NAME": file_name}
    ).output_key
    uri = files.join(output or new_folder(spark, "nested-export"), output_key)
    products, _ = export_to_file(
        read_table(spark, data_dir, "legacy_products"), uri, ["record_id"], at
    )
    return products


def build_current_catalog(records: DataFrame) -> DataFrame:
    """Select the latest record per product, then drop incomplete records and add labels."""
    return complete_products(current_products(records)).select(
        *StructType.fromDDL(CATALOG_COLUMNS).names
    )


def publish_catalog(catalog: DataFrame, output_dir: str) -> RunReport:
    """Overwrite the CSV files in ``output_dir`` with the catalog. On failure, existing files are left intact."""
    try:
        _, write_counts = write_with_counts(
            catalog, lambda df: write_csv(df, output_dir)
        )
    except PySparkException as error:
        log.error(
            "%s keeps its earlier catalog, as the export failed: %s",
            output_dir,
            error.getCondition() or error,
        )
        raise
    return RunReport(
        write_counts["rows"], write_counts["rows"], catalog.columns, output_dir
    ).logged()


def read_published_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_exported_csv(spark, catalog_dir, StructType.fromDDL(CATALOG_COLUMNS))


def harmonize_feed_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled records from both dialects in a common schema, including incomplete records."""
    products = read_all_products(spark, data_dir).select(
        "dialect",
        "record_id",
        *PRODUCT_KEY,
        "title",
        nan_to_null(col("price")).alias("price"),
        "category",
        nan_to_null(col("rating_rate")).alias("rating_rate"),
        "rating_count",
    )
    return label_products(products)


def incomplete_products_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and quarantine the full records that curation rejects, listing the missing fields of each."""
    records = read_all_products(spark, data_dir)
    missing_fields = join_matching_names(
        {name: ~has_value(records, name) for name in REQUIRED_COLUMNS}
    )
    rejected = (
        records.filter(~is_complete(records))
        .distinct()
        .withColumn("missing", missing_fields)
    )
    quarantined = Store.at(spark, output, "product-quarantine").replace(
        "quarantine", rejected
    )
    return quarantined.select(
        "dialect", "record_id", *PRODUCT_KEY, "fetched_at", "title", "missing"
    )


def csv_sink_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the columns most prone to serialization issues as CSV, then read them back."""
    columns = ["record_id", "title", "description", "category", "price", "stock"]
    records = read_table(spark, data_dir, "product_records").select(*columns, "tags")
    output_dir = output or new_folder(spark, "csv-files")
    _, write_counts = write_with_counts(records, lambda df: write_csv(df, output_dir))
    RunReport(
        write_counts["rows"], write_counts["rows"], records.columns, output_dir
    ).logged()
    read_back = read_exported_csv(spark, output_dir, records.schema)
    return read_back.select(*columns, array_size("tags").cast("bigint").alias("n_tags"))


def catalog_child_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tags, images and reviews of the current products as child tables, and return their union."""
    store = Store.at(spark, output, "child-tables")
    with cleaned_up(spark), store.transaction() as transaction:
        products = materialize(
            current_products(read_flat_products(spark, data_dir)).select(
                *PRODUCT_KEY, *CHILD_LISTS
            )
        )
        for array_column, text_field in CHILD_LISTS.items():
            transaction.replace(
                array_column, _explode_child_rows(products, array_column, text_field)
            )
    child_tables = [
        store.read(array_column).withColumn("field", lit(array_column))
        for array_column in CHILD_LISTS
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        child_tables,
    )
    return unioned.select(
        *PRODUCT_KEY, "field", "position", "text_value", "stars", "posted_at"
    )


def _explode_child_rows(
    products: DataFrame, array_column: str, text_field: str | None
) -> DataFrame:
    exploded = products.select(
        *PRODUCT_KEY, posexplode(array_column).alias("position", "text_value")
    )
    exploded = exploded.withColumn("position", col("position").cast("bigint"))
    if text_field is None:
        return exploded
    return exploded.select(*PRODUCT_KEY, "position", "text_value.*").withColumnRenamed(
        text_field, "text_value"
    )
