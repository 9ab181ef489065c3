"""Load large stock sheets stored as blocks, producing the same result as a sequential reader."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfline.operators.cleaning import stamp
from shelfline.operators.frames import write_with_counts
from shelfline.operators.joins import join_dimension
from shelfline.operators.ordered import with_running_sum
from shelfline.plans.runs import DEFAULT_INGESTION_TIME, RunReport
from shelfline.sources.csv_blocks import CHUNK_ORDER, blocks_to_sheets
from shelfline.sources.sheets import get_accepted_rows, validate_and_materialize_sheets
from shelfline.sources.tables import read_documents, table_path
from shelfline.storage import files
from shelfline.storage.scratch import cleaned_up
from shelfline.storage.store import Store


def load_blocks(
    blocks: DataFrame, store: Store, ingestion_time: datetime | None = None
) -> RunReport:
    """Atomically append each file to ``stock``, with its ``file_id`` and each row's ``row_no``.

    A file's chunks are validated in parallel, using the same rules as uploaded sheets. A file that is unreadable,
    has an unknown header or contains an invalid value is recorded in ``refused`` with its first failure ``reason``.
    """
    chunk_key = ["file_id", *CHUNK_ORDER]
    with cleaned_up(store.spark), store.transaction() as transaction:
        chunks = validate_and_materialize_sheets(blocks_to_sheets(blocks))
        first_error = F.min(
            when(col("reason").isNotNull(), struct(*CHUNK_ORDER, "reason"))
        )["reason"]
        validation_results = chunks.groupBy("file_id").agg(
            first_error.alias("reason"), F.sum("n_rows").alias("n_rows")
        )
        reason = (
            when(col("n_rows").isNull(), "no_header")
            .otherwise(col("reason"))
            .alias("reason")
        )
        file_statuses = (
            blocks.select("file_id")
            .distinct()
            .join(validation_results, "file_id", "left")
            .select("file_id", reason)
        )
        _, rejected_counts = write_with_counts(
            file_statuses.filter("reason IS NOT NULL"),
            lambda df: transaction.append("refused", df),
        )

        chunk_sizes = join_dimension(
            chunks.select(*chunk_key, "n_rows"),
            transaction.written("refused"),
            ["file_id"],
            "anti",
        )
        end_offsets = with_running_sum(
            chunk_sizes, ["file_id"], CHUNK_ORDER, col("n_rows"), "end"
        )
        chunks_with_offsets = chunks.join(
            end_offsets.select(
                *chunk_key, (col("end") - col("n_rows")).alias("before")
            ),
            chunk_key,
        )
        rows = get_accepted_rows(chunks_with_offsets, ["file_id", "before"]).withColumn(
            "row_no", col("before") + col("row_no")
        )
        rows = stamp(rows.drop("before"), ingestion_time)
        _, loaded_counts = write_with_counts(
            rows, lambda df: transaction.append("stock", df)
        )
        rows_in = chunks.agg(F.sum("n_rows")).first()[0] or 0
    return RunReport(
        rows_in,
        loaded_counts["rows"],
        rows.columns,
        files.join(store.root, "stock"),
        rejected_counts["rows"],
    ).logged()


def large_multiline_csv_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ingestion_time: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Load large sheets from their blocks in parallel, regardless of quoting and line endings, and return the table."""
    store = Store.at(spark, output, "block-load")
    load_blocks(
        read_documents(spark, table_path(data_dir, "csv_blocks"), "block_id"),
        store,
        ingestion_time,
    )
    return store.read("stock")
