"""Readers for the landed source tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfline.operators.frames import repartition_small_scan
from shelfline.storage import files

# Schemas for the tables that can also be streamed, since streaming reads require an explicit schema.
_COMMON_RECORD_DDL = "record_id bigint, feed_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz, id bigint"
SCHEMAS = {
    "csv_objects": "object_id bigint, bucket string, object_key string, uploaded_at timestamp_ntz, content string",
    "api_responses": """
        response_id bigint, feed_id bigint, started_at timestamp_ntz, page_no bigint, url string,
        fetched_at timestamp_ntz, http_status int, body string""",
    "product_records": f"""
        {_COMMON_RECORD_DDL}, title string, price double, description string, category string, rating double,
        stock bigint, brand string, sku string, weight double, tags array<string>,
        dimensions struct<width: double, height: double, depth: double>,
        meta struct<barcode: string, created_at: timestamp_ntz>,
        reviews array<struct<stars: bigint, remark: string, posted_at: timestamp_ntz>>,
        images array<string>, thumbnail string""",
    "legacy_products": f"""
        {_COMMON_RECORD_DDL}, title string, price double, description string, category string, image string,
        rating struct<rate: double, count: bigint>""",
    "stock_rows": """
        row_id bigint, received_at timestamp_ntz, sku string, item_name string, warehouse string,
        unit_price string, quantity string, in_stock string, counted_on string, notes string""",
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a table that stores one entire file per row, identified by a unique ``key``."""
    return repartition_small_scan(spark.read.parquet(path), key)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``csv_objects``: one row per uploaded sheet, with the entire file in ``content``."""
    return read_documents(spark, table_path(data_dir, "csv_objects"), "object_id")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``api_responses``: one row per feed request, with the response in ``body``."""
    return read_documents(spark, table_path(data_dir, "api_responses"), "response_id")


def as_products(records: DataFrame, dialect: str) -> DataFrame:
    """Map decoded records of the ``flat`` or ``nested`` dialect to the catalog's column names.

    All rows and all other fields are preserved, and no values are changed.
    """
    if dialect == "flat":
        return records.withColumnsRenamed(
            {"id": "product_id", "rating": "rating_rate", "stock": "rating_count"}
        )
    rating_columns = {
        "rating_rate": col("rating.rate"),
        "rating_count": col("rating.count"),
    }
    return (
        records.withColumnRenamed("id", "product_id")
        .withColumns(rating_columns)
        .drop("rating")
    )


def read_flat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``product_records``: one row per product and fetch, from feeds with a numeric rating."""
    return as_products(read_table(spark, data_dir, "product_records"), "flat")


def read_nested_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``legacy_products``: one row per product and fetch, from feeds whose rating is a struct of rate and count."""
    return as_products(read_table(spark, data_dir, "legacy_products"), "nested")


def read_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both product tables, adding ``dialect``, which is part of both the record key and the product key."""
    flat = read_flat_products(spark, data_dir).withColumn("dialect", lit("flat"))
    nested = read_nested_products(spark, data_dir).withColumn("dialect", lit("nested"))
    return flat.unionByName(nested, allowMissingColumns=True)
