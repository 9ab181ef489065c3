"""Load, upsert and deduplication jobs for a large stock sheet."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType

from shelfline.functions.cells import clean_cell, is_type_mismatch, parse_as
from shelfline.functions.columns import exact_column, join_matching_names, nan_to_null
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN
from shelfline.operators.cleaning import clean_table, stamp
from shelfline.operators.frames import compute_once, write_with_counts
from shelfline.operators.joins import join_dimension
from shelfline.operators.snapshots import get_latest_per_key
from shelfline.plans.runs import DEFAULT_INGESTION_TIME, RunReport, log
from shelfline.sources.sheets import STOCK_COLUMNS, cast_stock_rows
from shelfline.sources.tables import read_table
from shelfline.storage import files
from shelfline.storage.scratch import cleaned_up, materialize
from shelfline.storage.store import Store

STOCK_KEY = ["sku", "warehouse"]
_UPSERT_COLUMNS = ("quantity", "unit_price", INGESTION_TIMESTAMP_COLUMN)

# Split each row's SHA-256 digest into 60-bit chunks, which are summed to form the load fingerprint.
_HEX_DIGITS_PER_PIECE, _PIECES = 15, 4


def clean_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "stock_rows",
    at: datetime = DEFAULT_INGESTION_TIME + timedelta(milliseconds=250),
    null_text: str | None = None,
) -> DataFrame:
    """Normalize column names, trim strings and add an ingestion timestamp to any landed table."""
    return clean_table(read_table(spark, data_dir, table), at, null_text)


def load_with_quarantine(
    raw_df: DataFrame, store: Store, at: datetime | None = None
) -> RunReport:
    """Append rows that pass type validation to ``stock`` and the rest to ``quarantine`` in one transaction.

    Rejected rows keep their original values in ``raw`` and list the invalid columns in ``rejected_for``.
    """
    cleaned_cols = [clean_cell(col(name)).alias(name) for name in STOCK_COLUMNS]
    cleaned_df = raw_df.select(
        "row_id", struct(*STOCK_COLUMNS).alias("raw"), *cleaned_cols
    )
    typed_columns = {
        name: cell_type
        for name, cell_type in STOCK_COLUMNS.items()
        if cell_type != "string"
    }
    type_mismatches = {
        name: is_type_mismatch(col(name), cell_type)
        for name, cell_type in typed_columns.items()
    }
    validated_df = compute_once(
        cleaned_df, rejected_for=join_matching_names(type_mismatches)
    )
    typed_df = stamp(
        validated_df.withColumns(
            {
                name: parse_as(col(name), cell_type)
                for name, cell_type in typed_columns.items()
            }
        ),
        at,
    )
    is_valid = col("rejected_for").isNull()
    valid_df = typed_df.filter(is_valid).drop("raw", "rejected_for")
    with store.transaction() as transaction:
        _, loaded_counts = write_with_counts(
            valid_df, lambda df: transaction.append("stock", df)
        )
        _, rejected_counts = write_with_counts(
            typed_df.filter(~is_valid), lambda df: transaction.append("quarantine", df)
        )
    rows_in = loaded_counts["rows"] + rejected_counts["rows"]
    destination = files.join(store.root, "stock")
    return RunReport(
        rows_in,
        loaded_counts["rows"],
        valid_df.columns,
        destination,
        rejected_counts["rows"],
    ).logged()


def stock_load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Load the stock sheet with type validation and return the union of loaded and quarantined rows."""
    store = Store.at(spark, output, "stock-load")
    load_with_quarantine(read_table(spark, data_dir, "stock_rows"), store, at)
    snapshot = store.snapshot()
    combined_df = snapshot.read("stock").unionByName(
        snapshot.read("quarantine"), allowMissingColumns=True
    )
    return combined_df.select(
        "row_id", *STOCK_COLUMNS, "rejected_for", INGESTION_TIMESTAMP_COLUMN
    )


def seed_stock_levels(loaded_df: DataFrame, store: Store) -> int:
    """Seed ``levels`` with the latest row per key of an append-only table. Return the number of null-key rows."""
    stock_df = loaded_df.withColumn(
        "unit_price", nan_to_null(col("unit_price"))
    ).select(*STOCK_KEY, *_UPSERT_COLUMNS)
    latest_df = get_latest_per_key(
        stock_df.filter(_has_key()),
        STOCK_KEY,
        [INGESTION_TIMESTAMP_COLUMN, "quantity", "unit_price"],
    )
    store.replace("levels", latest_df.withColumn("action", lit("kept")))
    return stock_df.filter(~_has_key()).count()


def merge_stock_levels(
    raw_df: DataFrame, store: Store, at: datetime | None = None
) -> dict[str, int]:
    """Atomically upsert a raw sheet into ``levels``. Return row counts per action and for skipped null keys.

    The sheet's latest row per key overwrites the stored values, even with nulls. ``action`` records
    what the latest merge did to each row. The merge is idempotent, including the ``action`` column.
    """
    with cleaned_up(store.spark), store.transaction() as transaction:
        typed_df = cast_stock_rows(raw_df).select(
            *STOCK_KEY, "quantity", "unit_price", "received_at", "row_id"
        )
        source_df, source_counts = write_with_counts(
            typed_df, materialize, left_out=~_has_key()
        )
        updates_df = stamp(
            get_latest_per_key(
                source_df.filter(_has_key()), STOCK_KEY, ["received_at", "row_id"]
            ),
            at,
        )
        joined_df = (
            transaction.read("levels")
            .select(*STOCK_KEY, struct(*_UPSERT_COLUMNS, "action").alias("old"))
            .join(
                updates_df.select(*STOCK_KEY, struct(*_UPSERT_COLUMNS).alias("new")),
                STOCK_KEY,
                "full",
            )
        )
        old, new = col("old"), col("new")
        is_replayed_insert = (old["action"] == "inserted") & (
            old[INGESTION_TIMESTAMP_COLUMN] == new[INGESTION_TIMESTAMP_COLUMN]
        )
        action = (
            when(new.isNull(), "kept")
            .when(old.isNull() | is_replayed_insert, "inserted")
            .otherwise("updated")
        )
        merged_cols = [
            when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
            for name in _UPSERT_COLUMNS
        ]
        action_conditions = {
            name: col("action") == name for name in ("inserted", "updated", "kept")
        }
        levels_df = joined_df.select(*STOCK_KEY, *merged_cols, action.alias("action"))
        _, merge_counts = write_with_counts(
            levels_df, lambda df: transaction.replace("levels", df), **action_conditions
        )
    return {
        **{name: merge_counts[name] for name in action_conditions},
        "left_out": source_counts["left_out"],
    }


def stock_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Upsert the new stock sheet into the loaded table, keeping one current row per SKU and warehouse."""
    store = Store.at(spark, output, "stock-levels")
    n_skipped = 0
    if "levels" not in store.snapshot().tables:
        n_skipped = seed_stock_levels(
            read_table(spark, data_dir, "loaded_stock"), store
        )
    counts = merge_stock_levels(read_table(spark, data_dir, "stock_rows"), store, at)
    log.info(
        "Merged stock levels: %s",
        {**counts, "left_out": counts["left_out"] + n_skipped},
    )
    return store.read("levels")


def find_duplicate_loads(table: DataFrame) -> DataFrame:
    """Return one row per load of an append-only table, identifying the earliest load with identical rows.

    A load's fingerprint is the sum of its rows' SHA-256 digests. The sum is order-independent, accounts for
    duplicate rows and aggregates in parallel, so loads are never collected or compared pairwise.
    """

    def normalize_for_hash(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return (
            exact_column(name) + 0.0
            if isinstance(table.schema[name].dataType, DoubleType)
            else exact_column(name)
        )

    row_struct = struct(
        *[
            normalize_for_hash(name).alias(name)
            for name in table.columns
            if name != INGESTION_TIMESTAMP_COLUMN
        ]
    )
    hashed_df = compute_once(table, _digest=sha2(to_json(row_struct), 256))
    digest_chunks = [
        substring("_digest", 1 + i * _HEX_DIGITS_PER_PIECE, _HEX_DIGITS_PER_PIECE)
        for i in range(_PIECES)
    ]
    fingerprint = array(
        *[F.sum(conv(chunk, 16, 10).cast("decimal(28,0)")) for chunk in digest_chunks]
    )
    n_rows = count(lit(1))
    loads_df = materialize(
        hashed_df.groupBy(INGESTION_TIMESTAMP_COLUMN).agg(
            n_rows.alias("n_rows"), fingerprint.alias("fingerprint")
        )
    )
    original_loads_df = loads_df.groupBy("n_rows", "fingerprint").agg(
        F.min(INGESTION_TIMESTAMP_COLUMN).alias("original_load")
    )
    return join_dimension(
        loads_df, original_loads_df, ["n_rows", "fingerprint"]
    ).select(
        INGESTION_TIMESTAMP_COLUMN,
        "n_rows",
        "original_load",
        (col("original_load") != col(INGESTION_TIMESTAMP_COLUMN)).alias("is_rerun"),
    )


def rerun_duplicate_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the loaded table with duplicate loads removed and return a per-load summary."""
    loaded_df = read_table(spark, data_dir, "loaded_stock")
    store = Store.at(spark, output, "stock-without-reruns")
    with cleaned_up(spark), store.transaction() as transaction:
        transaction.replace("loads", find_duplicate_loads(loaded_df))
        reruns_df = (
            transaction.read("loads")
            .filter("is_rerun")
            .select(INGESTION_TIMESTAMP_COLUMN)
        )
        transaction.replace(
            "stock",
            join_dimension(
                loaded_df, reruns_df, [INGESTION_TIMESTAMP_COLUMN], "anti"
            ).select(*loaded_df.columns),
        )
    retained_counts_df = (
        store.read("stock")
        .groupBy(INGESTION_TIMESTAMP_COLUMN)
        .agg(count(lit(1)).alias("rows_kept"))
    )
    return (
        store.read("loads")
        .join(retained_counts_df, INGESTION_TIMESTAMP_COLUMN, "left")
        .na.fill({"rows_kept": 0})
    )


def _has_key() -> Column:
    return col("sku").isNotNull() & col("warehouse").isNotNull()
