"""CSV load: read, clean, add the ingestion timestamp and append to a table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfline.config import Config, ConfigSource, save_config
from shelfline.operators.cleaning import clean_table, stamp
from shelfline.operators.days import DateIndex
from shelfline.operators.frames import write_with_counts
from shelfline.operators.joins import join_dimension
from shelfline.plans.runs import DEFAULT_INGESTION_TIME, RunReport, log
from shelfline.sinks.targets import open_target, local_target_config
from shelfline.sources.csv_file import read_csv
from shelfline.sources.sheets import (
    get_accepted_rows,
    get_rejected_sheets,
    validate_and_materialize_sheets,
)
from shelfline.sources.tables import read_documents, read_uploads, table_path
from shelfline.storage import files
from shelfline.storage.scratch import cleaned_up, new_folder
from shelfline.storage.store import Store, Transaction


def run_csv_load(
    spark: SparkSession, config: ConfigSource, at: datetime | None = None
) -> RunReport:
    """Atomically load one CSV file of any size and schema into a table.

    The config specifies the file with ``INPUT_BUCKET_NAME`` and ``INPUT_KEY_NAME``; see ``open_target``
    for the table settings. Types are inferred unless ``INPUT_SCHEMA`` is set. A file without data
    rows leaves the target unchanged, to avoid creating a table from its raw headers.
    """
    config = Config.load(spark, config)
    source_uri = config.object_uri("INPUT_BUCKET_NAME", config["INPUT_KEY_NAME"])
    target = open_target(spark, config)
    with cleaned_up(spark):
        df = read_csv(spark, source_uri, config.get("INPUT_SCHEMA"))
        if df.isEmpty():
            return RunReport(0, 0, df.columns, target.address).logged()
        cleaned = clean_table(df, at, passthrough_empty=False)
        n_rows = target.append(cleaned)
    return RunReport(n_rows, n_rows, cleaned.columns, target.address).logged()


def run_sheet_load(
    spark: SparkSession, config: ConfigSource, at: datetime | None = None
) -> RunReport:
    """Load every uploaded stock sheet in the table at ``INPUT_OBJECTS_PATH``, each atomically.

    A rejected sheet does not block the others. It is written to the store at ``QUARANTINE_PATH`` with the
    rejection reason. ``rows_in`` counts the data rows of all sheets, as far as row boundaries can be parsed.
    """
    config = Config.load(spark, config)
    objects = read_documents(spark, config["INPUT_OBJECTS_PATH"], "object_id")
    target = open_target(spark, config)
    quarantine = Store.at(spark, config.get("QUARANTINE_PATH"), "quarantine")
    with cleaned_up(spark), quarantine.transaction() as transaction:
        sheets = validate_and_materialize_sheets(objects)
        _, rejected_counts = write_with_counts(
            get_rejected_sheets(sheets), lambda df: transaction.append("quarantine", df)
        )
        rows = stamp(get_accepted_rows(sheets).drop("row_no"), at)
        rows_in = sheets.agg(F.sum("n_rows")).first()[0] or 0
        rows_out = target.append(rows)
    if rejected_counts["rows"]:
        log.warning(
            "Refused %d sheets; they are in %s",
            rejected_counts["rows"],
            quarantine.root,
        )
    return RunReport(
        rows_in, rows_out, rows.columns, target.address, rejected_counts["rows"]
    ).logged()


def csv_load_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Load all uploaded stock sheets into a table, and return that table."""
    output = output or new_folder(spark, "csv-load")
    settings = {
        "INPUT_OBJECTS_PATH": table_path(data_dir, "csv_objects"),
        "QUARANTINE_PATH": files.join(output, "refused"),
        **local_target_config(spark, output),
    }
    run_sheet_load(spark, save_config(spark, output, settings), at)
    return open_target(spark, Config(settings)).read()


def load_new_sheets(
    objects: DataFrame,
    store: Store,
    at: datetime | None = None,
    days_per_commit: int = 7,
    max_commits: int | None = None,
) -> int:
    """Incrementally load unprocessed sheets exactly once and return the number of commits.

    Each commit covers a batch of upload dates and atomically appends their rows to ``stock`` and their
    statuses to ``objects``. An interruption loses at most one commit's work and exposes no partial writes.
    """
    uploads = objects.select("object_id", "uploaded_at")
    snapshot = store.snapshot()
    if "objects" in snapshot.tables:
        uploads = uploads.join(snapshot.read("objects"), "object_id", "anti")
    date_index = DateIndex(uploads, "uploaded_at", "object_id")
    date_batches = date_index.unfinished({}, days_per_commit)[:max_commits]
    if not date_batches and "objects" not in snapshot.tables:
        date_batches = [()]
    for days in date_batches:
        with cleaned_up(store.spark), store.transaction() as transaction:
            batch = objects.filter(date_index.on(days))
            if "objects" in snapshot.tables:
                processed_ids = (
                    snapshot.read("objects")
                    .filter(date_index.on(days))
                    .select("object_id")
                )
                batch = join_dimension(batch, processed_ids, ["object_id"], "anti")
            _load_batch(transaction, batch, at)
    return len(date_batches)


def _load_batch(
    transaction: Transaction, objects: DataFrame, at: datetime | None
) -> None:
    sheets = validate_and_materialize_sheets(objects)
    status = when(col("reason").isNull(), "loaded").otherwise("refused")
    transaction.append("stock", stamp(get_accepted_rows(sheets, ["object_id"]), at))
    transaction.append(
        "objects",
        sheets.select("object_id", "uploaded_at", status.alias("status"), "reason"),
    )


def get_sheet_load_status(store: Store) -> DataFrame:
    """Return the load status and target row counts of each processed object."""
    snapshot = store.snapshot()
    counts = (
        snapshot.read("stock")
        .groupBy("object_id")
        .agg(
            count(lit(1)).alias("rows_in_target"),
            count("quantity").alias("rows_with_quantity"),
        )
    )
    return (
        snapshot.read("objects")
        .select("object_id", "status")
        .join(counts, "object_id", "left")
        .na.fill(0)
    )


def csv_load_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DEFAULT_INGESTION_TIME,
) -> DataFrame:
    """Load all sheets in three runs: one that stops after a single commit, a restart and a no-op rerun."""
    objects = read_uploads(spark, data_dir)
    store = Store.at(spark, output, "resumable-load")
    load_new_sheets(objects, store, at, max_commits=1)
    load_new_sheets(objects, store, at)
    load_new_sheets(objects, store, at)
    return get_sheet_load_status(store)
