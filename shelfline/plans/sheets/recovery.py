"""Reprocess sheets rejected by the main load, after applying header mapping and row repair."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    struct,
)

from shelfline.operators.cleaning import stamp
from shelfline.plans.runs import DEFAULT_INGESTION_TIME
from shelfline.plans.sheets.mapping import suggest_columns
from shelfline.plans.sheets.repair import repair_rows, with_separator
from shelfline.sources.sheets import validate_sheets, parse_sheets
from shelfline.sources.tables import read_table, read_uploads
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store


def load_recovered(
    objects: DataFrame,
    loaded_stock: DataFrame,
    store: Store,
    at: datetime | None = None,
) -> None:
    """Write the rows of recoverable rejected sheets to ``stock``, and all recovery results to ``objects``.

    Each sheet is still loaded atomically. It stays rejected if a type mismatch remains after repair,
    if it has an unclosed quote, or if no row has a SKU. Repairs are heuristic, so recovered rows are
    stored in a separate table, each with the list of repairs applied to it.
    """
    with cleaned_up(store.spark), store.transaction() as transaction:
        validation_failures = validate_sheets(objects).filter(col("reason").isNotNull())
        rejected = materialize(
            validation_failures.select("object_id", "content", "reason")
        )
        sheets = with_separator(parse_sheets(rejected)).join(
            _build_rename_maps(rejected, loaded_stock), "object_id", "left"
        )
        rows = materialize(repair_rows(sheets))

        is_invalid = col("rejected_for").isNotNull() | col("repairs").contains(
            "closed_quote"
        )
        counts = rows.groupBy("object_id").agg(
            count(lit(1)).alias("n_rows"),
            count("repairs").alias("n_repaired_rows"),
            count_if(is_invalid).alias("n_bad_rows"),
            ((count_if(is_invalid) == 0) & (count("sku") > 0)).alias("is_recovered"),
        )
        recovery_results = (
            rejected.drop("content")
            .join(counts, "object_id", "left")
            .na.fill(0)
            .na.fill(False)
        )
        transaction.replace("objects", recovery_results)
        recovered = rows.join(
            transaction.read("objects").filter("is_recovered"), "object_id", "semi"
        )
        transaction.replace("stock", stamp(recovered.drop("rejected_for"), at))


def _build_rename_maps(objects: DataFrame, loaded_stock: DataFrame) -> DataFrame:
    """Build a map from column number to stock column for each sheet with suggestions."""
    suggestions = suggest_columns(objects, loaded_stock).filter(
        col("suggested_column").isNotNull()
    )
    renames = map_from_entries(collect_list(struct("column_no", "suggested_column")))
    return suggestions.groupBy("object_id").agg(renames.alias("renames"))


def csv_load_recovered(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Load the rejected sheets that mapping and repair can recover, and report on every rejected sheet."""
    store = Store.at(spark, output, "recovered-sheets")
    load_recovered(
        read_uploads(spark, data_dir),
        read_table(spark, data_dir, "loaded_stock"),
        store,
        at,
    )
    return store.read("objects")
