"""Column and row helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def nest_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that their names cannot collide with ``extra_columns``."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unnest_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    return df.select("row.*", *extra_columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
