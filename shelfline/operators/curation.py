"""Product catalog curation: standardise column names, drop incomplete rows and add business labels.

Feeds come in two dialects. The flat one has a numeric ``rating`` and a ``stock`` level, which
is published as ``rating_count``. The nested one has ``rating.rate`` and ``rating.count``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfline.functions.headers import deduplicate_names
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN
from shelfline.functions.labels import price_tier, rating_label
from shelfline.functions.text import normalize_label
from shelfline.operators.cleaning import (
    drop_columns_if_present,
    has_values,
    drop_incomplete_rows,
    stamp,
)
from shelfline.operators.frames import set_column

# Mappings from feed field names to catalog column names: common and per dialect.
COMMON_NAMES = {"id": "product_id", "stock": "rating_count"}
FLAT_NAMES = {"rating": "rating_rate"}
NESTED_NAMES = {"rating.rate": "rating_rate", "rating.count": "rating_count"}

# Fields excluded from the catalog. Matched by exact name, so nested fields like meta.barcode are kept.
DROPPED_FIELDS = (
    "thumbnail",
    "images",
    "image",
    "reviews",
    "meta",
    "dimensions",
    "tags",
    "warrantyInformation",
    "shippingInformation",
    "returnPolicy",
    "availabilityStatus",
    "minimumOrderQuantity",
    "sku",
    "weight",
)

# A product is complete if it has a value in each of these columns.
REQUIRED_COLUMNS = ("price", "category", "rating_rate")

# The columns that curation appends, in order.
ADDED_COLUMNS = ("price_tier", "rating_label", INGESTION_TIMESTAMP_COLUMN)


def harmonize_products(df: DataFrame) -> DataFrame:
    """Rename flattened feed columns to catalog names. A flat ``rating`` takes precedence over a nested one."""
    column_mapping = dict(COMMON_NAMES)
    if "rating" in df.columns:
        column_mapping |= FLAT_NAMES
    elif "rating.rate" in df.columns:
        column_mapping |= NESTED_NAMES
    return df.toDF(
        *deduplicate_names([column_mapping.get(name, name) for name in df.columns])
    )


def is_complete(products: DataFrame) -> Column:
    return has_values(products, REQUIRED_COLUMNS)


def normalize_category(products: DataFrame) -> DataFrame:
    return set_column(products, "category", normalize_label(col("category")))


def label_products(products: DataFrame) -> DataFrame:
    """Normalise the category and add ``price_tier`` and ``rating_label``."""
    return (
        normalize_category(products)
        .transform(set_column, "price_tier", price_tier(col("price")))
        .transform(set_column, "rating_label", rating_label(col("rating_rate")))
    )


def complete_products(products: DataFrame) -> DataFrame:
    """Drop incomplete rows from harmonised products and label the rest."""
    return label_products(drop_incomplete_rows(products, REQUIRED_COLUMNS))


def curate_products(
    df: DataFrame, ingested_at: datetime | None = None, include_nested: bool = False
) -> DataFrame:
    """Convert flattened records of either dialect to catalog rows with one filter and one projection.

    With ``include_nested``, nested fields of dropped objects, such as ``meta.barcode``, are also dropped.
    Raises ``ValueError`` if the price, category or rating column is missing.
    """
    products = drop_columns_if_present(
        harmonize_products(df), DROPPED_FIELDS, include_nested
    )
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in products.columns
    ]
    if missing_columns:
        raise ValueError(f"The records have no column for {', '.join(missing_columns)}")
    return stamp(complete_products(products), ingested_at)
