"""Write a file stream to a store with exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.tables import SCHEMAS, table_path
from shelfline.storage import files
from shelfline.storage.scratch import cleaned_up
from shelfline.storage.store import Store, Transaction


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings. Without an ``interval``, the stream processes all available files and stops."""

    files_per_batch: int = 1_000
    interval: str | None = None


def read_landing_stream(
    spark: SparkSession, data_dir: str, table: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a landing table as a file stream, using its declared schema."""
    path = table_path(data_dir, table)
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob pattern, so match a single file with a glob.
        path = files.join(data_dir, f"{{{table}}}.parquet")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", trigger.files_per_batch)
        .parquet(path)
    )


def consume_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Transaction], None],
    trigger: TriggerConfig,
) -> None:
    """Call ``process_batch`` for each micro-batch, in a transaction that also records the batch ID.

    On restart, Spark replays the interrupted batch. If it was already committed, it is skipped;
    otherwise, it left no visible changes. The stream's checkpoint is kept in the store, so the two
    stay in sync. All state is held in tables with no watermark, so late data is never dropped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cleaned_up(spark), Store(spark, store.root).transaction() as transaction:
            if batch_id > transaction.progress.get("batch", -1):
                process_batch(batch, transaction)
                transaction.progress["batch"] = batch_id

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", files.join(store.root, "_stream")
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.snapshot().tables:
        with cleaned_up(store.spark), store.transaction() as transaction:
            process_batch(store.spark.createDataFrame([], stream.schema), transaction)
