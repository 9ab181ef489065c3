"""CSV load with schema evolution for drifting headers: each new name adds a string column to a single table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from shelfline.functions.cells import clean_cell, nullify_missing
from shelfline.functions.headers import header_to_column_names
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN
from shelfline.operators.cleaning import stamp
from shelfline.plans.runs import DEFAULT_INGESTION_TIME
from shelfline.plans.sheets.inspection import report_unreadable
from shelfline.sinks.column_families import WideTable
from shelfline.sources.sheets import parse_sheets
from shelfline.sources.tables import read_uploads
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store

# Normalised column names never contain spaces, so no header can collide with these key columns.
ROWS = WideTable("rows", ["object id", "row no"])


def load_with_schema_evolution(
    objects: DataFrame, store: Store, at: datetime | None = None
) -> None:
    """Append all readable sheets to ``ROWS`` by column name, adding a column for every new name, without limit.

    Existing files are not rewritten; their rows read as null in the new columns. Objects that are already
    loaded are skipped. Column usage statistics are written to ``columns``, and unreadable sheets are
    recorded in ``unreadable``.
    """
    with cleaned_up(store.spark), store.transaction() as transaction:
        if ROWS.name in transaction.tables:
            loaded_ids = (
                transaction.read(ROWS.name)
                .select(col("object id").alias("object_id"))
                .distinct()
            )
            objects = objects.join(loaded_ids, "object_id", "anti")
        with_names = parse_sheets(objects).withColumn(
            "names", header_to_column_names(col("header"))
        )
        parsed = materialize(with_names.drop("content", "header"))
        report_unreadable(parsed, transaction)
        sheets = parsed.filter(col("fault").isNull() & (size("rows") > 0))
        transaction.append("columns", _column_usage(sheets))
        string_field_spec = {"field": col("column_name"), "column_type": lit("string")}
        ROWS.append(
            transaction,
            stamp(_clean_rows(sheets), at),
            transaction.written("columns").withColumns(string_field_spec),
        )


def _column_usage(sheets: DataFrame) -> DataFrame:
    def count_non_missing(_: Column, index: Column) -> Column:
        return size(
            F.filter(
                "rows", lambda cells: nullify_missing(get(cells, index)).isNotNull()
            )
        )

    columns = sheets.select(
        "uploaded_at",
        "object_id",
        posexplode(
            arrays_zip("names", transform("names", count_non_missing).alias("n_values"))
        ).alias("place", "column"),
    )
    return (
        columns.filter(col("column.names") != INGESTION_TIMESTAMP_COLUMN)
        .groupBy(col("column.names").alias("column_name"))
        .agg(
            count(lit(1)).alias("n_objects"),
            F.sum("column.n_values").alias("n_values"),
            F.min(struct("uploaded_at", "object_id", "place")).alias("first_seen"),
        )
    )


def _clean_rows(sheets: DataFrame) -> DataFrame:
    rows = sheets.select(
        "object_id", "names", posexplode("rows").alias("index", "cells")
    )
    cleaned = rows.select(
        "object_id",
        (col("index") + 1).cast("bigint"),
        "names",
        transform("cells", clean_cell),
    )
    return cleaned.toDF(*ROWS.key, "fields", "values")


def describe_evolved_schema(store: Store) -> DataFrame:
    """Return each column's sheet count, value count and the sheet that introduced it."""
    return (
        store.read("columns")
        .groupBy("column_name")
        .agg(
            F.sum("n_objects").alias("n_objects"),
            F.sum("n_values").alias("n_values"),
            F.min("first_seen")["object_id"].alias("first_object_id"),
        )
    )


def csv_load_evolving_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Load all sheets into one table with schema evolution and return a summary of its columns."""
    store = Store.at(spark, output, "evolving-load")
    load_with_schema_evolution(read_uploads(spark, data_dir), store, at)
    return describe_evolved_schema(store)
