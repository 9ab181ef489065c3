"""Validate or run many config-driven CSV loads as a single Spark job.

Configs are DataFrame rows joined to the uploads they reference. There is no driver-side loop, so
the number of Spark jobs does not grow with the number of configs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    array_union,
    col,
    count_if,
    format_string,
    get,
    lit,
    size,
    struct,
    transform,
    url_encode,
    when,
    zip_with,
)

from shelfline.config import resolve_load_configs
from shelfline.functions.cells import clean_cell
from shelfline.functions.headers import header_to_column_names
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN, format_timestamp
from shelfline.operators.frames import compute_once
from shelfline.operators.joins import Dimension, join_dimension
from shelfline.operators.snapshots import get_latest_per_key
from shelfline.plans.runs import DEFAULT_INGESTION_TIME
from shelfline.sinks.many_tables import read_table_stats, publish_tables, stage_tables
from shelfline.sources.sheets import parse_sheets
from shelfline.sources.tables import read_table, read_uploads
from shelfline.storage import files
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store

OBJECT_KEY = ["bucket", "object_key"]
TARGET_KEY = ["db_name", "db_table"]
TABLES = "tables"


def csv_load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each load config and report its status, target table and row count."""
    configs = resolve_load_configs(read_table(spark, data_dir, "load_configs"))
    sheets = parse_sheets(read_uploads(spark, data_dir))
    sheets = sheets.select(
        *OBJECT_KEY,
        "uploaded_at",
        "object_id",
        "fault",
        array_size("rows").alias("n_rows"),
    )
    status = (
        when(~col("is_valid"), "bad_config")
        .when(col("object_id").isNull(), "no_object")
        .when(col("fault").isNotNull(), "unreadable")
        .when(col("n_rows") == 0, "empty")
        .otherwise("ready")
    )
    return join_dimension(
        configs, _get_latest_uploads(sheets), OBJECT_KEY, "left"
    ).select(
        "config_id",
        status.alias("status"),
        "object_id",
        "db_address",
        col("db_table").alias("target_table"),
        when(status == "ready", col("n_rows"))
        .otherwise(0)
        .cast("bigint")
        .alias("rows_to_load"),
    )


def load_by_config(
    configs: DataFrame, objects: DataFrame, store: Store, at: datetime | None = None
) -> None:
    """Run the configs not yet recorded in the store, with the same result as running them in ID order.

    The first load into a target defines its schema, and a later load with any unknown column is rejected
    entirely. Nothing else depends on order, so the loads can run in parallel. The store records table
    definitions in ``targets``, load results in ``loads`` and output file names in ``files``.
    Each target is a plain Parquet table with its own schema, in a directory under ``tables``.
    """
    staging_dir = files.join(store.root, "_staged_files")
    with cleaned_up(store.spark), store.transaction() as transaction:
        pending_configs = resolve_load_configs(configs).filter("is_valid")
        if "loads" in transaction.tables:
            pending_configs = pending_configs.join(
                transaction.read("loads"), "config_id", "anti"
            )
        sheets = _parse_requested_sheets(pending_configs, objects)
        loadable_sheets = _get_latest_uploads(sheets.drop("rows")).filter("has_rows")
        loads = materialize(
            join_dimension(pending_configs, loadable_sheets, OBJECT_KEY).select(
                "config_id", *TARGET_KEY, "object_id", "columns"
            )
        )

        first_load = F.min(struct("config_id", "columns"))
        new_targets = loads.groupBy(*TARGET_KEY).agg(
            first_load["config_id"].alias("created_by"),
            array_union(
                first_load["columns"], array(lit(INGESTION_TIMESTAMP_COLUMN))
            ).alias("table_columns"),
        )
        if "targets" in transaction.tables:
            new_targets = new_targets.join(
                transaction.read("targets"), TARGET_KEY, "anti"
            )
        transaction.append("targets", new_targets)

        unknown_columns = array_except("columns", "table_columns")
        validation_columns = [
            (size(unknown_columns) == 0).alias("accepted"),
            unknown_columns.alias("unknown_columns"),
        ]
        loads_with_schema = join_dimension(
            loads, transaction.read("targets"), TARGET_KEY
        )
        load_results = loads_with_schema.select(
            "config_id", *TARGET_KEY, "object_id", "table_columns", *validation_columns
        )
        transaction.append("loads", load_results)
        accepted_loads = transaction.written("loads").filter("accepted")
        transaction.append(
            "files",
            stage_tables(
                _align_to_target_columns(accepted_loads, sheets, at), staging_dir
            ),
        )
    publish_tables(store.read("files"), staging_dir, files.join(store.root, TABLES))


def _parse_requested_sheets(configs: DataFrame, objects: DataFrame) -> DataFrame:
    requested_keys = Dimension(configs.select(*OBJECT_KEY).distinct(), OBJECT_KEY)
    # Filter out unreferenced objects only if the keys can be broadcast; it is not worth shuffling every file.
    sheets = parse_sheets(
        requested_keys.join_to(objects, "semi") if requested_keys.is_small else objects
    )
    has_rows = col("fault").isNull() & (size("rows") > 0)
    columns = header_to_column_names(col("header")).alias("columns")
    return materialize(
        sheets.select(
            *OBJECT_KEY,
            "uploaded_at",
            "object_id",
            has_rows.alias("has_rows"),
            columns,
            "rows",
        )
    )


def _align_to_target_columns(
    loads: DataFrame, sheets: DataFrame, at: datetime | None
) -> DataFrame:
    """Clean each load's rows, add the ingestion timestamp and reorder the cells to match the target schema."""
    # Repartition before the join, since each small config row can expand into a whole sheet.
    repartitioned = loads.repartition(
        loads.sparkSession.sparkContext.defaultParallelism, "config_id"
    )
    joined = join_dimension(
        repartitioned,
        sheets.filter("has_rows").select("object_id", "columns", "rows"),
        ["object_id"],
    )
    source_indices = transform(
        "table_columns", lambda name: array_position("columns", name).cast("int") - 1
    )

    def align_row(row: Column) -> Column:
        def get_cell_value(name: Column, index: Column) -> Column:
            return when(
                name == INGESTION_TIMESTAMP_COLUMN, format_timestamp(at)
            ).otherwise(clean_cell(get(row, index)))

        return zip_with("table_columns", "places", get_cell_value)

    aligned = compute_once(joined, places=source_indices).select(
        _folder_name(), "table_columns", transform("rows", align_row)
    )
    return aligned.toDF("table", "columns", "rows")


def read_target(store: Store, db_name: str, db_table: str) -> DataFrame:
    """Read a target table. Any Parquet reader returns the same data from its directory."""
    targets = store.read("targets").filter(
        (col("db_name") == db_name) & (col("db_table") == db_table)
    )
    target_row = targets.select(_folder_name()).first()
    if target_row is None:
        raise KeyError(f"No load has created {db_name}.{db_table}")
    return store.spark.read.parquet(
        files.escape_glob(files.join(store.root, TABLES, target_row[0]))
    )


def summarize_targets(store: Store) -> DataFrame:
    """Return one row per target with its load counts and its stored row and column counts."""
    snapshot = store.snapshot()
    load_counts = (
        snapshot.read("loads")
        .groupBy(*TARGET_KEY)
        .agg(
            count_if("accepted").alias("n_loads"),
            count_if(~col("accepted")).alias("n_refused"),
        )
    )
    table_stats = (
        read_table_stats(snapshot.read("files"), files.join(store.root, TABLES))
        .groupBy("table")
        .agg(F.max("n_columns").alias("n_columns"), F.sum("n_rows").alias("n_rows"))
    )
    targets = snapshot.read("targets").withColumn("table", _folder_name())
    return (
        targets.join(load_counts, TARGET_KEY)
        .join(table_stats, "table")
        .select(
            *TARGET_KEY, "created_by", "n_columns", "n_loads", "n_refused", "n_rows"
        )
    )


def csv_load_by_config(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Run every load config against its target table and return a summary of each table."""
    store = Store.at(spark, output, "loads-by-config")
    load_by_config(
        read_table(spark, data_dir, "load_configs"),
        read_uploads(spark, data_dir),
        store,
        at,
    )
    return summarize_targets(store)


def _get_latest_uploads(sheets: DataFrame) -> DataFrame:
    """Return the latest upload per object key, since uploading to an existing key overwrites the object."""
    return get_latest_per_key(sheets, OBJECT_KEY, ["uploaded_at", "object_id"])


def _folder_name() -> Column:
    return format_string("table=%s@%s", url_encode("db_table"), url_encode("db_name"))
